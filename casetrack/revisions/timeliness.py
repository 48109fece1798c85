"""Reporting timeliness: as-of totals, reporting delays and nowcasting."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_diff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    make_date,
    sequence,
    struct,
    when,
    zeroifnull,
)

from casetrack.functions.dates import (
    month_index_to_date,
    to_month_index,
    to_utc_date,
    to_utc_month_index,
)
from casetrack.functions.numbers import safe_divide, sum_where
from casetrack.operators.geography import with_geography
from casetrack.operators.ranking import FREQUENCY, histogram, holds_quantile
from casetrack.operators.totals import filter_residents
from casetrack.revisions.feed import (
    CELL_KEY,
    RECEIVED_AT,
    filter_dated_revisions,
    issue_order_struct,
    is_delete,
    last_revisions,
)
from casetrack.schema import CASES, DISEASE, MONTH, MONTHLY_CASES, STATE, YEAR, Period

_KNOWN_BY = "known_by"
_ACTIVE_KEYS = "chaves"


def compute_totals_at_cutoffs(
    revisions: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Compute yearly resident totals as of the start (UTC) of each month in the inclusive range."""
    as_of_range = [
        to_month_index(cutoff.year, cutoff.month) - 1
        for cutoff in (first_cutoff, last_cutoff)
    ]
    return (
        _compute_as_of_totals(
            filter_residents(revisions), [DISEASE, YEAR], *as_of_range
        )
        .where(col(_ACTIVE_KEYS) > 0)
        .select(
            month_index_to_date(col(_KNOWN_BY) + 1).alias("corte"),
            DISEASE,
            YEAR,
            _ACTIVE_KEYS,
            CASES,
        )
    )


def nowcast(
    revisions: DataFrame, period: Period, maturity_months: int = 6
) -> DataFrame:
    """Estimate final counts for the period's last months from the data received by its end.

    A month is considered mature after `maturity_months` months. More recent months are scaled by
    the growth that mature months showed from the same age to maturity (the chain-ladder method).
    """
    as_of_month = to_month_index(period.last, 12)
    as_of_totals = _compute_as_of_totals(
        filter_dated_revisions(revisions, period),
        [DISEASE, YEAR, MONTH],
        to_month_index(period.first, 1),
        as_of_month,
    )
    month = to_month_index(col(YEAR), col(MONTH))
    age = col(_KNOWN_BY) - month
    is_mature = month <= as_of_month - maturity_months
    mature_cases = sum_where(is_mature & (age == maturity_months), CASES)
    open_months = [
        struct(
            lit((as_of_month - lag) % 12 + 1).alias(MONTH),
            sum_where((month == as_of_month - lag) & (age == lag), CASES).alias(
                "conhecidos"
            ),
            safe_divide(mature_cases, sum_where(is_mature & (age == lag), CASES)).alias(
                "fator"
            ),
        )
        for lag in range(maturity_months)
    ]
    return (
        as_of_totals.groupBy(DISEASE)
        .agg(array(*open_months).alias("open_months"))
        .select(DISEASE, inline("open_months"))
        .withColumn("estimados", col("conhecidos") * col("fator"))
    )


def summarize_reporting_delays(revisions: DataFrame, states: DataFrame) -> DataFrame:
    """Summarize the days from the start of a month to its first report, per disease, state and year."""
    month_start = make_date(YEAR, MONTH, lit(1))
    cell_delays = (
        filter_dated_revisions(revisions.where(~is_delete()))
        .groupBy(*CELL_KEY)
        .agg(date_diff(to_utc_date(F.min(RECEIVED_AT)), month_start).alias("days"))
    )
    keys, days = [DISEASE, STATE, YEAR], col("days")
    return (
        histogram(with_geography(cell_delays, states), keys, "days")
        .groupBy(*keys)
        .agg(
            F.sum(FREQUENCY).alias("celulas"),
            F.min(when(holds_quantile(Fraction(1, 2)), days)).alias("dias_p50"),
            F.min(when(holds_quantile(Fraction(9, 10)), days)).alias("dias_p90"),
            sum_where(days <= 60, FREQUENCY).alias("ate_60_dias"),
        )
    )


def _compute_as_of_totals(
    revisions: DataFrame, keys: Sequence[str], first_month: int, last_month: int
) -> DataFrame:
    """Count active cells and sum their cases per key, as of the end of each month index in a range.

    Each cell is reduced to one version per month in which a revision arrived, valid until the next
    such month. Versions are aggregated per validity interval first, so only the aggregates are
    exploded into one row per month.
    """
    arrivals = revisions.withColumn(
        "since", greatest(to_utc_month_index(RECEIVED_AT), lit(first_month))
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("since")
    versions = last_revisions(
        arrivals.where(col("since") <= last_month), [*CELL_KEY, "since"]
    ).select(
        *keys,
        "since",
        (lead("since", 1, last_month + 1).over(cell_window) - 1).alias("until"),
        F.max(issue_order_struct()).over(cell_window).alias("state"),
    )
    return (
        versions.select(*keys, "since", "until", "state.*")
        .groupBy(*keys, "since", "until")
        .agg(
            count_if(~is_delete()).alias(_ACTIVE_KEYS),
            sum_where(~is_delete(), zeroifnull(MONTHLY_CASES)).alias(CASES),
        )
        .withColumn(_KNOWN_BY, explode(sequence("since", "until")))
        .groupBy(_KNOWN_BY, *keys)
        .agg(F.sum(_ACTIVE_KEYS).alias(_ACTIVE_KEYS), F.sum(CASES).alias(CASES))
    )
