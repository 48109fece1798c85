"""DataFrame helpers shared by the document operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from casetrack.session import configured
from casetrack.sources.scratch import materialize

# Rows with the same composite key have the same text, even when ids are null or duplicated.
ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id bigint, row_hash bigint"
ARROW_BATCH_BYTES = "4m"

_CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns.

    Also limits the session's Arrow batch size for Python workers, because texts are large.
    """
    documents.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def sort_deterministically(documents: DataFrame) -> DataFrame:
    """Sort ids and texts within partitions so that a retried task produces the same blocks."""
    return select_id_and_text(documents).sortWithinPartitions("doc_id", "text")


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY` columns, used to join results back to the source documents."""
    row_id = zeroifnull("doc_id").cast("bigint")
    return [row_id.alias("row_id"), xxhash64(text_or_empty()).alias("row_hash")]


def exclude_rows(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join the documents with `excluded_keys` on `ROW_KEY`, preserving all their columns."""
    keyed_documents = documents.select(
        *row_key_columns(), struct("*").alias("document")
    )
    return keyed_documents.join(
        excluded_keys.select(ROW_KEY), ROW_KEY, "left_anti"
    ).select("document.*")


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and clean up upstream shuffle files.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    with configured(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(df)


def estimate_num_partitions(documents: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions needed for each to hold about `partition_bytes` of text."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) ranges into sorted `spans` per `ROW_KEY`."""
    window_sql = "PARTITION BY row_id, row_hash ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
    prev_max_end = expr(f"max(end) OVER ({window_sql} AND 1 PRECEDING)")
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn(
            "span", expr(f"count_if(opens) OVER ({window_sql} AND CURRENT ROW)")
        )
        .groupBy(*ROW_KEY, "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "covered"
            )
        )
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_list("covered")).alias("spans"))
    )


def array_or_empty(col_name: str) -> Column:
    """Return an array column with nulls replaced by the empty array."""
    return coalesce(col_name, array())


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
