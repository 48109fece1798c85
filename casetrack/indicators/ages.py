"""Direct age standardization, for comparing rates across states with different age structures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    zeroifnull,
)

from casetrack.functions.numbers import incidence_rate, safe_divide, sum_where
from casetrack.operators.geography import with_geography
from casetrack.schema import (
    AGE_BAND,
    AGE_BANDS,
    CASES,
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    INHABITANTS,
    STATE,
    YEAR,
    Period,
    silver_name,
)


def compute_age_standardized_rates(
    cases: DataFrame,
    estimates: DataFrame,
    states: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute every state's crude and age-standardized rates for each disease and year with cases.

    Only cases and population in the standard age bands are included. The standard population is
    the total across all states for that year. The standardized rate is null if a state has no
    population in at least one band.
    """
    case_exprs = {
        f"sick_{band}": greatest(silver_name(band), lit(0)) for band in AGE_BANDS
    }
    case_counts = (
        with_geography(cases, states)
        .dropna(subset=STATE)
        .groupBy(DISEASE, STATE, YEAR)
        .agg(
            struct(
                *[F.sum(expr).alias(name) for name, expr in case_exprs.items()]
            ).alias("sick")
        )
        .groupBy(DISEASE, YEAR)
        .agg(map_from_entries(collect_list(struct(STATE, "sick"))).alias("sick"))
    )
    exploded_states = explode(
        lit([state for (state,) in states.select(STATE).collect()])
    )
    band_pops = [zeroifnull(band) for band in AGE_BANDS]
    standard_pops = [
        F.sum(pop).over(Window.partitionBy(DISEASE, YEAR)) for pop in band_pops
    ]
    band_cases = [zeroifnull(col("sick")[col(STATE)][name]) for name in case_exprs]
    weighted_sum = sum(
        incidence_rate(n, pop) * weight
        for n, pop, weight in zip(band_cases, band_pops, standard_pops)
    )
    return (
        case_counts.withColumn(STATE, exploded_states)
        # Safe to broadcast: one row per state and year.
        .join(
            broadcast(_aggregate_population_by_state(estimates, states, period)),
            [STATE, YEAR],
            "left",
        ).select(
            DISEASE,
            STATE,
            YEAR,
            sum(band_cases).alias(CASES),
            sum(band_pops).alias(INHABITANTS),
            incidence_rate(sum(band_cases), sum(band_pops)).alias("taxa_bruta"),
            safe_divide(weighted_sum, sum(standard_pops)).alias("taxa_padronizada"),
        )
    )


def _aggregate_population_by_state(
    estimates: DataFrame, states: DataFrame, period: Period
) -> DataFrame:
    """Sum forward-filled municipal estimates by state and year, with one column per age band.

    Each estimate is converted to a delta from the previous one. Deltas are summed by state before
    being exploded across later years, which avoids row fan-out at the municipality level.
    """
    previous_estimate = lag(INHABITANTS, default=0).over(
        Window.partitionBy(CODE, AGE_BAND).orderBy(YEAR)
    )
    deltas = (
        estimates.where((col(INHABITANTS) > 0) & (col(YEAR) <= period.last))
        .where(col(AGE_BAND).isin(*AGE_BANDS))
        .withColumn("change", col(INHABITANTS) - previous_estimate)
    )
    effective_years = sequence(greatest(YEAR, lit(period.first)), lit(period.last))
    return (
        with_geography(deltas, states)
        .groupBy(STATE, YEAR)
        .agg(
            *[
                sum_where(col(AGE_BAND) == band, "change").alias(band)
                for band in AGE_BANDS
            ]
        )
        .withColumn(YEAR, explode(effective_years))
        .groupBy(STATE, YEAR)
        .agg(*[F.sum(band).alias(band) for band in AGE_BANDS])
    )
