"""Streaming jobs over the revision feed, whose records can be late, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    month,
    struct,
    unix_micros,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from casetrack.functions.dates import to_utc_date
from casetrack.functions.numbers import incidence_rate
from casetrack.operators.cleaning import clean_code
from casetrack.operators.geography import with_geography
from casetrack.operators.joins import PreparedLookup, join_lookup
from casetrack.operators.population import population_by_year
from casetrack.revisions.feed import (
    CELL_KEY,
    ISSUED_AT,
    RECEIVED_AT,
    REVISION,
    clean_revisions,
    filter_dated_revisions,
    is_delete,
)
from casetrack.revisions.merge import CurrentCounts
from casetrack.schema import (
    CODE,
    DEFAULT_PERIOD,
    INHABITANTS,
    MONTHLY_CASES,
    STATE,
    YEAR,
    Period,
)
from casetrack.sources.merge_table import MergeTable, month_partition
from casetrack.streaming.runner import start, state_on_disk

LATE_AFTER_HOURS = 168
ALERT_MIN_CASES = 5
ALERT_MIN_INCIDENCE = 30

_MICROS_PER_HOUR = 3_600_000_000


class CountStream:
    """Upserts revisions into a table of current monthly counts."""

    def __init__(self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD):
        self.path = path
        self.period = period
        self._counts = CurrentCounts(spark, path)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query."""
        revisions = clean_revisions(feed, self.period)
        self._counts.create(revisions)
        return start(
            revisions.writeStream.foreachBatch(self._counts.merge), self.path, every
        )

    def read(self) -> DataFrame:
        """Return the current counts, each with the revision that set it."""
        return self._counts.read()


class VolumeStream:
    """Counts revisions, deletes and late arrivals per issue date and state.

    A revision can be redelivered at any time, so the deduplication state keeps every revision ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        partition_key = month_partition(year("dia"), month("dia"))
        self._daily = MergeTable(spark, path, ["dia", STATE], partition=partition_key)

    def start(
        self, feed: DataFrame, states: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query."""
        delay_micros = unix_micros(RECEIVED_AT) - unix_micros(ISSUED_AT)
        revisions = with_geography(feed.withColumn(CODE, clean_code()), states).select(
            REVISION,
            to_utc_date(ISSUED_AT).alias("dia"),
            STATE,
            lit(1).alias("revisoes"),
            is_delete().cast("int").alias("exclusoes"),
            (delay_micros > LATE_AFTER_HOURS * _MICROS_PER_HOUR)
            .cast("int")
            .alias("atrasadas"),
        )
        self._daily.create(revisions.drop(REVISION))
        writer = (
            _deduplicate_stream(revisions)
            .drop(REVISION)
            .writeStream.outputMode("update")
        )
        with state_on_disk(self.spark):
            return start(writer.foreachBatch(self._add), self.path, every)

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._daily.read()

    def _add(self, revisions: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's deduplication state only after all its rows are consumed, so
        # force full evaluation even for a replayed batch that the merge will skip.
        revisions.persist()
        try:
            revisions.count()
            self._daily.merge(revisions, batch_id)
        finally:
            revisions.unpersist()


class AlertStream:
    """Emits one alert per municipality, disease and month whose incidence reaches the threshold.

    Each alert records the earliest revision that reached the threshold and is never retracted.
    """

    def __init__(self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD):
        self.path = path
        self.period = period
        self._alerts = MergeTable(spark, path, CELL_KEY, _get_earliest_trigger)

    def start(
        self, feed: DataFrame, estimates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, using `estimates` as the population table."""
        population = PreparedLookup(population_by_year(estimates, self.period.years))

        def merge_alerts(revisions: DataFrame, batch_id: int) -> None:
            rate = incidence_rate(col(MONTHLY_CASES), col(INHABITANTS))
            earliest_per_count = _get_earliest_revision(
                revisions, [*CELL_KEY, MONTHLY_CASES]
            )
            enriched = join_lookup(
                revisions, population, [CODE, YEAR], "inner", reduced=earliest_per_count
            )
            self._alerts.merge(enriched.where(rate >= ALERT_MIN_INCIDENCE), batch_id)

        candidates = feed.where(~is_delete() & (col(MONTHLY_CASES) >= ALERT_MIN_CASES))
        dated_candidates = filter_dated_revisions(candidates, self.period)
        self._alerts.create(
            dated_candidates.withColumn(INHABITANTS, lit(None).cast("bigint"))
        )
        return start(
            dated_candidates.writeStream.foreachBatch(merge_alerts), self.path, every
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike `dropDuplicates`, an aggregation collapses duplicates map-side, before the shuffle.
    `current_timestamp` identifies the micro-batch: it is constant within one, even on replay.
    """
    grouped = df.withColumn("batch", current_timestamp()).groupBy(*df.columns)
    flagged = grouped.agg((F.min("batch") == F.max("batch")).alias("new"))
    return flagged.where("new").drop("new")


def _get_earliest_trigger(triggers: DataFrame, keys: Sequence[str]) -> DataFrame:
    alerts = _get_earliest_revision(triggers, keys, MONTHLY_CASES, INHABITANTS)
    return alerts.select(*keys, REVISION, MONTHLY_CASES, INHABITANTS, RECEIVED_AT)


def _get_earliest_revision(
    revisions: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    earliest = F.min(struct(RECEIVED_AT, REVISION, *value_cols)).alias("earliest")
    return revisions.groupBy(*keys).agg(earliest).select(*keys, "earliest.*")
