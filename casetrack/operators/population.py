"""As-of population lookup: each municipality's latest positive estimate up to a given year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, posexplode

from casetrack.schema import CODE, INHABITANTS, YEAR


def build_population_history(estimates: DataFrame, years: range) -> DataFrame:
    """Return one row per code, with `habitantes` as a forward-filled array of yearly estimates.

    Elements are null for years before the code's first estimate.
    """
    as_of_exprs = [
        f"max_by({INHABITANTS}, if({YEAR} <= {year}, {YEAR}, NULL))" for year in years
    ]
    return (
        estimates.where((col(INHABITANTS) > 0) & (col(YEAR) <= years[-1]))
        .groupBy(CODE)
        .agg(expr(f"array({', '.join(as_of_exprs)})").alias(INHABITANTS))
    )


def population_by_year(estimates: DataFrame, years: range) -> DataFrame:
    """Return one row per code and year for which an estimate is available.

    Resolving all years in one aggregation turns the as-of lookup into an equi-join on code and year.
    """
    return (
        build_population_history(estimates, years)
        .select(CODE, posexplode(INHABITANTS).alias(YEAR, INHABITANTS))
        .withColumn(YEAR, col(YEAR) + years[0])
        .where(col(INHABITANTS).isNotNull())
    )


def with_population(rows: DataFrame, estimates: DataFrame, years: range) -> DataFrame:
    """Add `habitantes`, null if unknown, to rows within `years`.

    The join does not handle skew, so each code must have few rows.
    """
    joined_df = rows.join(build_population_history(estimates, years), CODE, "left")
    return joined_df.withColumn(INHABITANTS, get(INHABITANTS, col(YEAR) - years[0]))
