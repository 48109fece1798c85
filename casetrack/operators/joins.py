"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from casetrack.functions.text import quoted
from casetrack.session import (
    get_byte_setting,
    create_literal_df,
    get_shuffle_partitions,
)
from casetrack.sources.scratch import materialize

# Hot key splits target a quarter of an average partition, but no fewer rows than this.
MIN_PART_ROWS = 1_000
SPLITS_PER_PARTITION = 4
# Key frequencies are estimated from a sample with about this many rows per minimum-size split.
SAMPLE_ROWS_PER_SPLIT = 100
# Spark compares its broadcast threshold to file sizes. In-memory rows may be this many times larger.
COMPRESSION_RATIO = 8
# A hash table cannot spill, so a lookup with more bytes per partition uses a sort-merge join.
HASHED_PARTITION_BYTES = 32 * 2**20
# Parquet dictionary-encodes a column only while its distinct values fit in this many bytes.
DICTIONARY_BYTES = 2**20

_HASH = "_key_hash"
_PARTS = "_parts"
_SALT = "_salt"
_FIELD_BYTES = 16


class PreparedLookup:
    """A lookup table that is materialized and sized once, for reuse across a stream's joins."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.size = _estimate_table_bytes(self.rows)
        self.is_small = fits_broadcast(self.rows, self.size)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | PreparedLookup,
    keys: Sequence[str],
    how: str = "left",
    reduced: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join `rows` to a lookup table that has few rows per key.

    The lookup grows with the data, so its size is estimated and it is broadcast only if it fits
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides are shuffled with hot keys salted,
    using a shuffle hash join unless a lookup partition is too large to hold in memory.
    Callers that aggregate the result can pass `reduced`, the input pre-aggregated to a few rows
    per key, to be shuffled instead of `rows`.
    """
    if isinstance(lookup, PreparedLookup):
        lookup, size_bytes, can_broadcast = lookup.rows, lookup.size, lookup.is_small
    else:
        size_bytes = _estimate_table_bytes(lookup)
        can_broadcast = fits_broadcast(lookup, size_bytes)
    if can_broadcast:
        return rows.join(broadcast(lookup), list(keys), how)
    if reduced is not None:
        return reduced.join(lookup, list(keys), how)
    use_shuffle_hash = size_bytes <= HASHED_PARTITION_BYTES * get_shuffle_partitions(
        rows.sparkSession
    )
    return salted_join(
        rows, lookup, keys, find_hot_keys(rows, keys), how, use_shuffle_hash
    )


def join_clustered_by_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Left sort-merge join into `num_partitions` partitions, each clustered by join key."""
    rows, lookup, keys = _salt_if_skewed(
        rows, lookup, keys, find_hot_keys(rows, keys, num_partitions)
    )
    lookup = lookup.repartition(num_partitions, *keys).hint("merge")
    return (
        rows.repartition(num_partitions, *keys).join(lookup, keys, "left").drop(_SALT)
    )


def fits_dictionary_encoding(lookup: DataFrame) -> bool:
    """Return whether a table fits a Parquet dictionary, and so stays compact in any row order."""
    return _estimate_table_bytes(lookup) <= DICTIONARY_BYTES


def fits_broadcast(lookup: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether a table's uncompressed size, estimated unless given, allows a broadcast."""
    threshold = _get_broadcast_threshold(lookup.sparkSession)
    return (
        threshold >= 0
        and (_estimate_table_bytes(lookup) if size_bytes is None else size_bytes)
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """The key columns and the number of splits for each hot key, indexed by key hash."""

    columns: Sequence[str]
    parts: Mapping[int, int]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> HotKeys:
    """Find keys too large for one split, given `num_partitions` or the session's partition count.

    The split size is a minimum fraction of the rows, so there are at most four hot keys per
    partition. Key counts are sampled estimates that affect a join's distribution, never its result.
    """
    max_splits = SPLITS_PER_PARTITION * (
        num_partitions or get_shuffle_partitions(rows.sparkSession)
    )
    sample_fraction = min(1.0, SAMPLE_ROWS_PER_SPLIT / MIN_PART_ROWS)
    sample_df = rows.select(xxhash64(*keys).alias(_HASH)).sample(
        fraction=sample_fraction, seed=0
    )
    top_counts = dict(
        sample_df.rollup(_HASH).count().orderBy(desc("count")).take(max_splits + 1)
    )
    rows_per_split = max(
        MIN_PART_ROWS * sample_fraction, top_counts.pop(None, 0) / max_splits
    )
    split_counts = {
        key: math.ceil(n / rows_per_split)
        for key, n in top_counts.items()
        if n > rows_per_split
    }
    return HotKeys(keys, split_counts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
    use_shuffle_hash: bool = False,
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows for each salt value.

    The salt is derived from row values, so `rows` must be deterministic when recomputed.
    With `use_shuffle_hash`, each task holds its lookup partition in memory and avoids a sort.
    """
    rows, lookup, keys = _salt_if_skewed(rows, lookup, keys, hot_keys)
    return rows.join(
        lookup.hint("shuffle_hash") if use_shuffle_hash else lookup, keys, how
    ).drop(_SALT)


def _salt_if_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding a salt column if any key is hot."""
    if not hot_keys.parts:
        return rows, lookup, list(keys)
    return *_add_salt(
        _with_split_counts(rows, hot_keys), _with_split_counts(lookup, hot_keys)
    ), [*keys, _SALT]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return (
        get_byte_setting(spark, "spark.sql.autoBroadcastJoinThreshold")
        * COMPRESSION_RATIO
    )


def _estimate_table_bytes(rows: DataFrame) -> int:
    row_bytes = sum(
        _estimate_value_bytes(col(quoted(field.name)), field.dataType)
        for field in rows.schema
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value, in bytes."""
    content_bytes = lit(0).cast("bigint")
    match data_type:
        case StringType():
            content_bytes = octet_length(value)
        case ArrayType(elementType=element_type):
            content_bytes = aggregate(
                value,
                content_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case StructType():
            content_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
    return zeroifnull(content_bytes) + _FIELD_BYTES


def _with_split_counts(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    schema = f"{_HASH} bigint, {_PARTS} int"
    split_counts_df = create_literal_df(
        df.sparkSession, list(hot_keys.parts.items()), schema
    )
    hashed_df = df.withColumn(_HASH, xxhash64(*hot_keys.columns))
    return (
        hashed_df.join(broadcast(split_counts_df), _HASH, "left")
        .fillna({_PARTS: 1})
        .drop(_HASH)
    )


def _add_salt(rows: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    # The partition ID also spreads duplicate rows; unlike a random salt, it is stable on task retry.
    row_hash = xxhash64(spark_partition_id(), *map(quoted, rows.columns))
    salted_df = rows.withColumn(_SALT, pmod(row_hash, col(_PARTS)).cast("int"))
    replicated_df = lookup.withColumn(_SALT, explode(sequence(lit(0), col(_PARTS) - 1)))
    return salted_df.drop(_PARTS), replicated_df.drop(_PARTS)
