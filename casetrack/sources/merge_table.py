"""A keyed table that merges changes by rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, substring, xxhash64, zeroifnull

from casetrack.operators.joins import fits_broadcast
from casetrack.schema import MONTH, YEAR
from casetrack.session import create_empty_df
from casetrack.sources.table import Table

PARTITION = "particao"
UNDATED_PARTITION = "0_0"

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns. This is the default combine function."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def month_partition(year: Column | str = YEAR, month: Column | str = MONTH) -> Column:
    """Build a `<year>_<month>` partition value from the column prefixes, using 0 if unparseable."""
    prefixes = substring(year, 1, 4), substring(month, 1, 2)
    return concat_ws("_", *(zeroifnull(prefix.try_cast("int")) for prefix in prefixes))


class MergeTable:
    """A stored table whose `partition`, by default the month, is derived from each row's key.

    `combine` defines the merge semantics: it reduces each key's existing and incoming rows to the
    rows to store, for example by summing them or by keeping the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: CombineFn = add_up,
        partition: Column | None = None,
    ):
        self.table = Table(spark, path, PARTITION)
        self._keys = keys
        self._combine = lambda rows: combine(rows, keys)
        self._partition = month_partition() if partition is None else partition

    def create(self, changes: DataFrame) -> None:
        """Create an empty table with a schema derived from `changes`, if none exists."""
        self.table.finish_swap()
        if not self.table.receipt():
            empty_df = self._combine(create_empty_df(self.table.spark, changes.schema))
            self.table.replace_partitions(
                self._partitioned(empty_df), [UNDATED_PARTITION]
            )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self.table.read(partitions).drop(PARTITION)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with rows that are already combined."""
        self.table.replace(self._partitioned(rows), [UNDATED_PARTITION])

    def merge(self, changes: DataFrame, batch: int | None = None) -> list[str]:
        """Merge changes atomically and return the partitions that may have been affected.

        The micro-batch ID is committed together with its rows, which makes streaming writes
        idempotent: a batch replayed after a restart is detected and skipped.
        """
        self.create(changes)
        last_batch = self.table.published().batch
        if batch is None:
            batch = last_batch
        elif last_batch is not None and batch <= last_batch:
            return self.table.partitions()
        changes = self._combine(changes).persist()
        try:
            affected_partitions = [
                value
                for (value,) in changes.select(self._partition).distinct().collect()
            ]
            all_partitions_new = set(affected_partitions).isdisjoint(
                self.table.partitions()
            )
            merged_df = (
                changes
                if all_partitions_new
                else self._merged(self.read(affected_partitions), changes)
            )
            self.table.replace_partitions(
                self._partitioned(merged_df), affected_partitions, batch
            )
            return affected_partitions
        finally:
            changes.unpersist()

    def _merged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge changes into the already combined existing rows, recombining only changed keys."""
        # Hash collisions are harmless: they only cause an unchanged key to be recombined.
        key_hash = xxhash64(*self._keys).alias("_key")
        changed_keys = changes.select(key_hash)
        changed_keys = changed_keys.hint(
            "broadcast" if fits_broadcast(changed_keys) else "shuffle_hash"
        )
        matched_df, unmatched_df = (
            existing_df.select("*", key_hash)
            .join(changed_keys, "_key", how)
            .drop("_key")
            for how in ("left_semi", "left_anti")
        )
        return self._combine(matched_df.unionByName(changes)).unionByName(unmatched_df)

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, so small partitions get one file and large ones split."""
        return rows.withColumn(PARTITION, self._partition).hint("rebalance", PARTITION)
