"""Build the silver layer: all diseases in one schema per grain, with municipality names."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from casetrack.operators.conform import (
    truncate_keys,
    conform_annual,
    conform_monthly,
    with_names_for_storage,
    union_tables,
)
from casetrack.plans.report import (
    TABLE_ERRORS,
    Outcome,
    Report,
    Status,
    count_by_disease,
    run_steps,
)
from casetrack.plans.warehouse import MUNICIPALITY_TABLE, Layer, StoredBronze, Warehouse
from casetrack.schema import CODE, Grain
from casetrack.sources.base import Source, group_by_scan

log = logging.getLogger(__name__)


def build_silver(
    warehouse: Warehouse,
    bronze: Source | None = None,
    *,
    grains: Sequence[Grain] = tuple(Grain),
    diseases: Sequence[str] | None = None,
    strict: bool = False,
    stale: Collection[str] = (),
) -> Report:
    """Overwrite the silver partitions of `diseases` (default: all) from `bronze` or stored bronze.

    A disease fails if its bronze table is missing, unreadable or lacks a required column, and is
    skipped if it depends on a `stale` bronze table. In both cases its existing silver rows are kept
    and the other diseases are still processed. In `strict` mode, every standard counter is required
    and keys are not truncated.
    """
    job = _SilverJob(warehouse, bronze or StoredBronze(warehouse), strict, set(stale))
    selected_diseases = warehouse.diseases if diseases is None else diseases
    steps = [partial(job.build, grain, selected_diseases) for grain in grains]
    return run_steps(warehouse.spark, [*steps, job.warn_of_repeated_codes])


@dataclass(frozen=True)
class _SilverJob:
    warehouse: Warehouse
    bronze: Source
    strict: bool
    stale: set[str]

    def build(self, grain: Grain, diseases: Sequence[str]) -> list[Outcome]:
        """Validate each disease's input, then write all valid inputs together."""
        skipped = [
            d
            for d in diseases
            if self.stale & {MUNICIPALITY_TABLE, grain.table_name(d)}
        ]
        outcomes = [
            Outcome(
                Layer.SILVER,
                grain.table_name(name),
                Status.SKIPPED,
                detail="bronze is stale",
            )
            for name in skipped
        ]
        valid, dfs = [], []
        for group in group_by_scan(
            self.bronze, grain, [d for d in diseases if d not in skipped]
        ):
            try:
                dfs.append(self._conform(grain, self.bronze.facts(grain, group)))
                valid += group
            except TABLE_ERRORS as error:
                outcomes += self._blame(grain, group, error)
        try:
            return outcomes + (
                self._write(grain, union_tables(dfs), valid) if valid else []
            )
        except TABLE_ERRORS as error:
            return outcomes + self._blame(grain, valid, error)

    def warn_of_repeated_codes(self) -> list[Outcome]:
        """Warn about duplicate dimension codes, which fan out the join and inflate totals."""
        try:
            code_counts = (
                self.bronze.municipalities().groupBy(CODE).agg(count(CODE).alias("n"))
            )
            if num_duplicates := code_counts.where(col("n") > 1).count():
                log.warning(
                    "%d codes are listed more than once; their cases repeat too",
                    num_duplicates,
                )
        except TABLE_ERRORS as error:
            log.warning("could not check the dimension for repeated codes: %s", error)
        return []

    def _conform(self, grain: Grain, facts: DataFrame) -> DataFrame:
        if grain is Grain.ANNUAL:
            return conform_annual(facts, strict=self.strict)
        return conform_monthly(facts)

    def _write(
        self, grain: Grain, facts: DataFrame, diseases: Sequence[str]
    ) -> list[Outcome]:
        silver_df = with_names_for_storage(facts, self.bronze.municipalities())
        if grain is Grain.MONTHLY and not self.strict:
            silver_df = truncate_keys(silver_df)
        self.warehouse.store(self.warehouse.silver(grain), silver_df, diseases)
        written_df = self.warehouse.read_silver(grain, diseases)
        return count_by_disease(written_df, Layer.SILVER, grain, diseases)

    def _blame(
        self, grain: Grain, diseases: Sequence[str], error: Exception
    ) -> list[Outcome]:
        """Isolate the failing tables by retrying each disease of a failed group individually."""
        if len(diseases) == 1:
            return [Outcome.failure(Layer.SILVER, grain.table_name(diseases[0]), error)]
        return [
            outcome for disease in diseases for outcome in self.build(grain, [disease])
        ]
