"""Incidence, case fatality and demographic indicators."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline

from casetrack.functions.numbers import incidence_rate, safe_divide, sum_where
from casetrack.operators.cases import sum_cases
from casetrack.operators.geography import with_geography
from casetrack.operators.population import with_population
from casetrack.operators.ranking import exact_quantiles
from casetrack.schema import (
    CASES,
    CODE,
    COUNTERS_BY_DIMENSION,
    DEATHS,
    DEATHS_UNDER_INVESTIGATION,
    DEFAULT_PERIOD,
    DISEASE,
    INHABITANTS,
    NOTIFICATION,
    RESIDENCE,
    ROLE,
    STATE,
    YEAR,
    Period,
    silver_name,
)
from casetrack.sources.scratch import materialize


def compute_incidence_quintiles(
    cases: DataFrame, estimates: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute yearly cases per 100,000 inhabitants and their quintile within each disease and year.

    Equal rates share a quintile. Municipalities with no population estimate are kept, with nulls.
    Rows are bucketed by four exact cut points, which avoids a full sort of each disease and year.
    """
    rate = col("taxa")
    rates = materialize(
        sum_cases(cases, DISEASE, CODE, YEAR)
        .transform(with_population, estimates, period.years)
        .withColumn("taxa", incidence_rate(col(CASES), col(INHABITANTS)))
    )
    probabilities = {f"cut_{k}": Fraction(k, 5) for k in range(1, 5)}
    cut_points = exact_quantiles(
        rates.where(rate.isNotNull()), [DISEASE, YEAR], "taxa", probabilities
    )
    quintile = 1 + sum((rate > col(cut_col)).cast("int") for cut_col in probabilities)
    return rates.join(broadcast(cut_points), [DISEASE, YEAR], "left").select(
        DISEASE, CODE, YEAR, CASES, INHABITANTS, rate, quintile.alias("quintil")
    )


def compute_fatality_by_state(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Compute case fatality per disease, state and year, and its ratio to the national rate."""
    national_window = Window.partitionBy(DISEASE, YEAR)
    national_rate = F.sum("obitos").over(national_window) / F.sum(CASES).over(
        national_window
    )
    return (
        with_geography(cases, states)
        .groupBy(DISEASE, STATE, YEAR)
        .agg(
            F.sum(CASES).alias(CASES),
            F.sum(silver_name(DEATHS)).alias("obitos"),
            F.sum(silver_name(DEATHS_UNDER_INVESTIGATION)).alias("em_investigacao"),
        )
        .withColumn("letalidade", col("obitos") / col(CASES))
        .withColumn("razao_nacional", safe_divide(col("letalidade"), national_rate))
    )


def compute_demographics_by_state(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per disease, state, year and counter, with its share of the dimension total.

    The counters are aggregated in wide format and only then unpivoted into rows.
    """
    struct_exprs = []
    for dimension, counters in COUNTERS_BY_DIMENSION.items():
        col_names = [silver_name(counter) for counter in counters]
        total_expr = " + ".join(f"sum({name})" for name in col_names)
        struct_exprs += [
            f"struct('{dimension}' AS dimensao, '{name}' AS contador, "
            f"sum({name}) AS {CASES}, {total_expr} AS whole)"
            for name in col_names
        ]
    return (
        with_geography(cases, states)
        .groupBy(DISEASE, STATE, YEAR)
        .agg(expr(f"array({', '.join(struct_exprs)})").alias("counters"))
        .select(DISEASE, STATE, YEAR, inline("counters"))
        .withColumn("proporcao", safe_divide(col(CASES), col("whole")))
        .drop("whole")
    )


def compare_residence_and_notification(cases: DataFrame) -> DataFrame:
    """Compare cases by residence and by notification; a surplus indicates non-resident patients."""
    resident_cases = col("casos_residencia")
    notified_cases = col("casos_notificacao")
    agg_exprs = [
        sum_where(col(ROLE) == role, CASES).alias(f"casos_{role}")
        for role in (RESIDENCE, NOTIFICATION)
    ]
    totals = cases.groupBy(DISEASE, CODE, YEAR).agg(*agg_exprs)
    return totals.withColumns(
        {
            "saldo": notified_cases - resident_cases,
            "razao": safe_divide(notified_cases, resident_cases),
        }
    )
