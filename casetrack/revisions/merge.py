"""Merge revisions into the stored monthly counts incrementally, avoiding a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from casetrack.operators.totals import filter_residents
from casetrack.revisions.feed import (
    COUNT_KEY,
    ISSUED_AT,
    OPERATION,
    REVISION,
    is_delete,
    last_revisions,
)
from casetrack.schema import CODE, DISEASE, MONTHLY_CASES, YEAR
from casetrack.session import bounded_tasks
from casetrack.sources.merge_table import MergeTable


class CurrentCounts:
    """Table of current monthly counts, each with the latest revision applied to it.

    Deletes are kept as tombstones and filtered out on read, so an older revision that arrives late
    cannot restore a deleted count. Merges are therefore idempotent and independent of how the feed
    is batched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = MergeTable(spark, path, COUNT_KEY, last_revisions)

    def create(self, revisions: DataFrame) -> None:
        """Create an empty table for the schema of `revisions` if the table does not exist."""
        self._table.create(revisions)

    def load(self, monthly: DataFrame) -> None:
        """Overwrite the table from bronze monthly rows. Any revision overrides these counts."""
        metadata_types = {
            ISSUED_AT: "timestamp",
            REVISION: "bigint",
            OPERATION: "string",
        }
        null_cols = [
            lit(None).cast(dtype).alias(name) for name, dtype in metadata_types.items()
        ]
        with bounded_tasks(self._spark, monthly.count()):
            self._table.replace(
                _sum_per_key(monthly).select(*COUNT_KEY, *null_cols, MONTHLY_CASES)
            )

    def merge(self, revisions: DataFrame, batch: int | None = None) -> None:
        """Upsert and delete counts. Readers see the previous snapshot until the merge commits."""
        with bounded_tasks(self._spark):
            self._table.merge(revisions, batch)

    def read(self) -> DataFrame:
        """Return the current counts, excluding tombstones."""
        active_df = self._table.read().where(~is_delete())
        return active_df.select(*COUNT_KEY, MONTHLY_CASES, REVISION, ISSUED_AT)


def compute_revision_impact(monthly: DataFrame, revisions: DataFrame) -> DataFrame:
    """Summarize changes to resident counts for each affected disease, municipality and year."""
    before, after = col("before"), col("after")
    # Revisions only affect recent years, so filter by year to avoid scanning most of the history.
    (min_year,) = revisions.agg(F.min(YEAR)).first()
    recent_df = filter_residents(monthly).where(col(YEAR) >= lit(min_year))
    baseline_df = _sum_per_key(recent_df).withColumnRenamed(MONTHLY_CASES, "before")
    new_count = when(col(REVISION).isNull(), before).when(
        ~is_delete(), col(MONTHLY_CASES)
    )
    return (
        baseline_df.join(
            last_revisions(filter_residents(revisions)), list(COUNT_KEY), "full"
        )
        .withColumn("after", new_count)
        .groupBy(DISEASE, CODE, YEAR)
        .agg(
            count_if(before.isNull() & after.isNotNull()).alias("inseridas"),
            count_if(before != after).alias("alteradas"),
            count_if(before.isNotNull() & after.isNull()).alias("removidas"),
            zeroifnull(F.sum(before)).alias("casos_antes"),
            zeroifnull(F.sum(after)).alias("casos_depois"),
        )
        .where("inseridas + alteradas + removidas > 0")
    )


def _sum_per_key(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(*COUNT_KEY).agg(F.sum(MONTHLY_CASES).alias(MONTHLY_CASES))
