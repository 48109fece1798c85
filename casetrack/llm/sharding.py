"""Contiguous shards of nearly equal size, based on a distributed prefix sum of row sizes.

Rows are range-partitioned by the sort key, and only per-partition totals are collected to the
driver. Their running sum gives each partition's starting offset, and so each row's global offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from casetrack.functions.text import quoted
from casetrack.llm.frames import checkpoint, text_or_empty
from casetrack.session import create_literal_df

ID_BYTES = 8
MAX_SHARDS = 1_000_000


def record_size() -> Column:
    """Return a document's size in bytes: its id plus its UTF-8 text, treating null text as empty."""
    return octet_length(text_or_empty()).cast("bigint") + ID_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within that shard to each row.

    Shards and slots follow `order_by`, nulls first. A row is assigned to the shard containing its
    middle byte, so a shard deviates from the target size by at most the largest row, and a row
    larger than the target can leave shards empty. Every row counts as at least one byte, even if its
    size is null. Tied and duplicate rows each get their own slot, in input order. Empty input gives
    empty output. Existing `shard` and `slot` columns are overwritten, and all others are preserved.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    sort_keys = [f"key_{index}" for index in range(len(order_by))] + ["arrival"]
    partitioned = checkpoint(
        df.select(
            *(col(quoted(name)).alias(key) for name, key in zip(order_by, sort_keys)),
            monotonically_increasing_id().alias("arrival"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
            struct("*").alias("row"),
        )
        .repartitionByRange(*sort_keys)
        .withColumn("range", spark_partition_id())
    )
    range_offsets, total_bytes = _compute_range_offsets(partitioned)
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = col("bytes_before") + F.sum("size").over(running_window)
    sharded = (
        partitioned.join(broadcast(range_offsets), "range")
        .withColumn("twice_middle", (2 * end_offset - col("size")).cast("decimal(28)"))
        .withColumn("number", col("rows_before") + row_number().over(running_window))
        .withColumn(
            "shard",
            expr(f"int(twice_middle * {num_shards} DIV {2 * max(total_bytes, 1)})"),
        )
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    slot = col("number") - col("first")
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to a new Parquet directory, with one `shard=N` partition per shard.

    Several tasks may write to one shard. Reading its files in name order gives rows in `slot` order.
    """
    sharded = checkpoint(assign_shards(documents, num_shards, record_size()))
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_range_offsets(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting row and byte offsets of each range partition, and the total byte count."""
    totals = partitioned.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
    offsets, rows_before, bytes_before = [], 0, 0
    for partition_id, count, size in sorted(totals):
        offsets.append((partition_id, rows_before, bytes_before))
        rows_before = rows_before + count
        bytes_before = bytes_before + size
    schema = "range int, rows_before bigint, bytes_before bigint"
    return create_literal_df(partitioned.sparkSession, offsets, schema), bytes_before
