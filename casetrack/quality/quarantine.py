"""Validate raw monthly rows and quarantine the invalid ones with a reason."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, rint, when

from casetrack.functions.dates import is_valid_month
from casetrack.functions.text import strip
from casetrack.operators.joins import join_lookup
from casetrack.schema import CODE, MONTH, MONTHLY_CASES, ROLE, ROLES, YEAR
from casetrack.sources.table import Table

log = logging.getLogger(__name__)

REASON = "motivo"
DESTINATION = "destino"
ACCEPTED, QUARANTINED = "aceitas", "quarentena"


def with_quarantine_reason(monthly: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add `motivo`: the first check a row fails, or null if valid. NaN case counts become null."""
    known_codes = municipalities.select(
        strip(CODE).alias("_code"), lit(True).alias("_listed")
    )
    case_count = col(MONTHLY_CASES)
    checks = {
        "ano": col(YEAR).rlike(r"\A[0-9]{4}\z"),
        "mes": is_valid_month(col(MONTH)),
        "tipo": col(ROLE).isin(list(ROLES)),
        "casos": (case_count >= 0) & (case_count == rint(case_count)),
        "codigo": col("_listed"),
    }
    reasons = [
        when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in checks.items()
    ]
    normalized_count = when(~isnan(case_count), case_count)
    normalized_df = monthly.withColumns(
        {"_code": strip(CODE), MONTHLY_CASES: normalized_count}
    )
    return (
        join_lookup(normalized_df, known_codes.distinct(), ["_code"])
        .withColumn(REASON, coalesce(*reasons))
        .drop("_code", "_listed")
    )


class ValidatedTable:
    """Table of accepted and quarantined rows, written in one pass and published together."""

    def __init__(self, table: Table):
        self._table = table

    @classmethod
    def write(
        cls, monthly: DataFrame, municipalities: DataFrame, path: str
    ) -> "ValidatedTable":
        """Validate and write all rows, and log the quarantined row count for each reason."""
        destination = when(col(REASON).isNull(), ACCEPTED).otherwise(QUARANTINED)
        table = Table(monthly.sparkSession, path, DESTINATION)
        labeled_df = with_quarantine_reason(monthly, municipalities).withColumn(
            DESTINATION, destination
        )
        table.replace(labeled_df, [ACCEPTED, QUARANTINED])
        validated = cls(table)
        log.info("quarantined rows by reason: %s", validated.counts_by_reason())
        return validated

    def accepted(self) -> DataFrame:
        """Return the rows that passed every check."""
        return self._part(ACCEPTED).drop(REASON)

    def quarantined(self) -> DataFrame:
        """Return the rows that failed a check, each with its reason."""
        return self._part(QUARANTINED)

    def counts_by_reason(self) -> dict[str, int]:
        """Return the number of quarantined rows for each reason."""
        return dict(self.quarantined().groupBy(REASON).count().collect())

    def _part(self, destination: str) -> DataFrame:
        return (
            self._table.read().where(col(DESTINATION) == destination).drop(DESTINATION)
        )
