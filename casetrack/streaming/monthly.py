"""Streaming jobs over the monthly feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, desc, lit
from pyspark.sql.streaming import StreamingQuery

from casetrack.operators.cases import select_case_rows
from casetrack.operators.cleaning import clean_facts
from casetrack.operators.conform import (
    truncate_keys,
    conform_monthly,
    with_municipality_names,
)
from casetrack.operators.joins import PreparedLookup
from casetrack.operators.ranking import top_rows_per_group
from casetrack.operators.totals import cases_monthly, filter_residents
from casetrack.schema import (
    CASES,
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    NAME,
    RANK,
    TOTAL_CASES,
    YEAR,
    Grain,
    Period,
)
from casetrack.session import create_empty_df
from casetrack.sources.merge_table import MergeTable
from casetrack.sources.table import Table
from casetrack.streaming.runner import start

BATCH_ID = "lote"


class SilverStream:
    """Cleans monthly rows, adds municipality names, and appends exactly once to a Parquet table.

    Writes are idempotent: each micro-batch has its own partition, which is overwritten if the batch
    is replayed after a crash. Skewed codes are detected per micro-batch, and only those keys are
    split in the join.
    """

    def __init__(self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD):
        self.path = path
        self.period = period
        self._table = Table(spark, path, BATCH_ID)

    def start(
        self, feed: DataFrame, names: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, using `names` as the bronze dimension table."""
        dimension = PreparedLookup(names)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            silver = truncate_keys(
                with_municipality_names(batch_df, dimension)
            ).withColumn(BATCH_ID, lit(batch_id))
            self._table.replace_partitions(silver, [str(batch_id)])

        cleaned_df = conform_monthly(clean_facts(feed, self.period))
        self._table.finish_swap()
        if not self._table.receipt():
            write_batch(create_empty_df(feed.sparkSession, cleaned_df.schema), 0)
        return start(cleaned_df.writeStream.foreachBatch(write_batch), self.path, every)

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self._table.read().drop(BATCH_ID)


class GoldStream:
    """Incrementally maintains the monthly gold series.

    The stored sums are the stream's only state: each micro-batch is aggregated and added to them.
    """

    def __init__(self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD):
        self.path = path
        self.period = period
        self._sums = MergeTable(spark, path, [CODE, NAME, YEAR, MONTH, DISEASE])

    def start(
        self, feed: DataFrame, names: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, using `names` as the bronze dimension table."""
        dimension = PreparedLookup(names)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._sums.merge(cases_monthly(batch_df, dimension), batch_id)

        cleaned_df = clean_facts(conform_monthly(filter_residents(feed)), self.period)
        self._sums.create(cases_monthly(cleaned_df, dimension))
        return start(cleaned_df.writeStream.foreachBatch(merge_batch), self.path, every)

    def read(self) -> DataFrame:
        """Return the current series."""
        return self._sums.read()


class RankingStream:
    """Maintains a live ranking of municipalities per disease and year.

    Totals are stored for every code, so one that drops out of the ranking can re-enter with its
    full case count. Only the disease-year partitions affected by a micro-batch are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period = DEFAULT_PERIOD,
        size: int = 10,
    ):
        self.path = path
        self.period = period
        self.size = size
        partition_key = concat_ws("_", DISEASE, YEAR)
        self._totals = MergeTable(
            spark, f"{path}/totals", [DISEASE, YEAR, CODE], partition=partition_key
        )
        self._ranking = MergeTable(
            spark, f"{path}/ranking", [DISEASE, YEAR], self._rerank, partition_key
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query."""

        def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
            affected_partitions = self._totals.merge(batch_df, batch_id)
            self._ranking.merge(
                self._leaders(self._totals.read(affected_partitions)), batch_id
            )

        cases = select_case_rows(feed, Grain.MONTHLY, self.period).select(
            DISEASE, YEAR, CODE, CASES
        )
        self._totals.create(cases)
        self._ranking.create(cases)
        return start(cases.writeStream.foreachBatch(update_ranking), self.path, every)

    def read(self) -> DataFrame:
        """Return the current ranking."""
        total = col(CASES).alias(TOTAL_CASES)
        return self._ranking.read().select(DISEASE, YEAR, RANK, CODE, total)

    def _leaders(self, totals: DataFrame) -> DataFrame:
        return top_rows_per_group(
            totals, [DISEASE, YEAR], [desc(CASES), asc(CODE)], self.size
        )

    def _rerank(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Totals never decrease, so the max of a code's stored and incoming totals is the latest.
        return self._leaders(
            candidates.groupBy(*keys, CODE).agg(F.max(CASES).alias(CASES))
        )
