"""Skew-resistant window functions for groups that may be too large for a single task.

Rows are range-partitioned into chunks by key and sort order, so a hot key spans many chunks.
Each function is evaluated per key within a chunk, then combined with a single carry value
aggregated from that key's other chunks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from casetrack.sources.scratch import materialize

_CHUNK_COLUMN = "_chunk"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function with a per-chunk aggregate and a step to merge in other chunks' carry."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def chunked_lag(value: Column) -> ChunkedWindowFunction:
    """Build a `lag` over each key's rows. `value` must not be null."""
    return ChunkedWindowFunction(
        value, lambda v, window: lag(v).over(window), max_by, coalesce
    )


def chunked_lead(value: Column) -> ChunkedWindowFunction:
    """Build a `lead` over each key's rows. `value` must not be null."""
    return ChunkedWindowFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def chunked_sum_before(value: Column) -> ChunkedWindowFunction:
    """Build a running sum of `value` per key, excluding the current row."""
    return ChunkedWindowFunction(
        value,
        over=lambda v, window: F.sum(v).over(window) - v,
        summarize=lambda v, _sort_key: F.sum(v),
        combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


@dataclass(frozen=True)
class ChunkedRows:
    """A range-partitioned DataFrame. Keys must be non-null and the sort order unique per key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    border_keys: DataFrame

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_chunks: int | None = None,
    ) -> "ChunkedRows":
        """Range-partition `df` into `num_chunks`, defaulting to the shuffle partition count."""
        partitioned_df = df.repartitionByRange(
            *([num_chunks] if num_chunks else []), *keys, *order_by
        )
        # Range boundaries come from sampling, so materialize to keep chunk IDs stable downstream.
        chunked_df = materialize(
            partitioned_df.withColumn(_CHUNK_COLUMN, spark_partition_id())
        )
        # Any key that spans multiple chunks is the first key of at least one of them.
        first_keys_df = chunked_df.groupBy(_CHUNK_COLUMN).agg(
            F.min(struct(*keys)).alias("first")
        )
        return cls(
            chunked_df, keys, order_by, materialize(first_keys_df.select("first.*"))
        )

    def where(self, condition: Column) -> "ChunkedRows":
        """Filter rows by `condition`, preserving their chunk assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **functions: ChunkedWindowFunction) -> "ChunkedRows":
        """Add a column per window function. Both broadcasts have at most two rows per chunk."""
        cross_chunk_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        local_window = Window.partitionBy(*self.keys, _CHUNK_COLUMN).orderBy(
            *self.order
        )
        sort_key = struct(*self.order)
        carry_functions = {
            f"_carried_{name}": function for name, function in functions.items()
        }
        carries_df = (
            self.rows.join(broadcast(self.border_keys), list(self.keys), "left_semi")
            .groupBy(*self.keys, _CHUNK_COLUMN)
            .agg(
                *[
                    f.summarize(f.value, sort_key).alias(carry_col)
                    for carry_col, f in carry_functions.items()
                ]
            )
            .withColumns(
                {
                    carry_col: f.over(col(carry_col), cross_chunk_window)
                    for carry_col, f in carry_functions.items()
                }
            )
        )
        columns = {
            name: f.combine(f.over(f.value, local_window), col(carry_col))
            for name, (carry_col, f) in zip(functions, carry_functions.items())
        }
        joined_df = self.rows.join(
            broadcast(carries_df), [*self.keys, _CHUNK_COLUMN], "left"
        )
        return replace(self, rows=joined_df.withColumns(columns).drop(*carry_functions))
