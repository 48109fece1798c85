"""Filter and aggregate case counts for analysis.

The warehouse retains invalid years, months and counts as received. Analyses use only rows with a
valid date and at least one case, with the year and month cast to integers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from casetrack.functions.dates import is_valid_month, is_year_in_period
from casetrack.functions.numbers import sum_where, cast_to_count
from casetrack.operators.cleaning import clean_code, require_columns
from casetrack.schema import (
    CASES,
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    RESIDENCE,
    ROLE,
    SOURCES_WITHOUT_OUTCOMES,
    YEAR,
    Grain,
    Period,
)


def filter_valid_dates(
    facts: DataFrame, grain: Grain, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Keep rows with a valid date in the period, cleaning the code and casting dates to int."""
    is_valid = is_year_in_period(col(YEAR), period)
    typed_columns = {CODE: clean_code(), YEAR: col(YEAR).try_cast("int")}
    if grain is Grain.MONTHLY:
        is_valid &= is_valid_month(col(MONTH))
        typed_columns[MONTH] = col(MONTH).try_cast("int")
    return facts.where(is_valid).withColumns(typed_columns)


def select_case_rows(
    facts: DataFrame,
    grain: Grain,
    period: Period = DEFAULT_PERIOD,
    roles: Sequence[str] = (RESIDENCE,),
) -> DataFrame:
    """Select rows for `roles` with a valid date and an integer count (`casos`) of at least 1."""
    count_field = require_columns(facts, [grain.cases])[grain.cases]
    return (
        filter_valid_dates(facts.where(col(ROLE).isin(list(roles))), grain, period)
        .withColumn(CASES, cast_to_count(count_field))
        .where(col(CASES) >= 1)
        .drop(count_field.name)
    )


def filter_diseases_with_outcomes(cases: DataFrame) -> DataFrame:
    """Keep rows for diseases whose source records case outcomes."""
    return cases.where(~col(DISEASE).isin(list(SOURCES_WITHOUT_OUTCOMES)))


def sum_cases(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `casos` grouped by `keys`."""
    return df.groupBy(*keys).agg(F.sum(CASES).alias(CASES))


def pivot_cases_to_array(pivot_col: str, values: Sequence[str | int]) -> Column:
    """Build an aggregate expression: an array with the sum of `casos` for each pivot value."""
    pivot_key, cases = col(pivot_col), col(CASES)
    return array(*[sum_where(pivot_key == value, cases) for value in values])
