"""Relative risk per municipality and year, from a hierarchical Poisson-gamma model.

For small municipalities, the raw ratio of observed to expected cases is mostly noise. Risk is
instead modeled as the product of three gamma-distributed factors, each with mean 1:

1. a spatial effect for the year, estimated from neighboring municipalities' cases;
2. a persistent municipality effect relative to its neighbors, estimated from adjacent years;
3. a residual effect specific to the municipality and year.

Each factor's variance is fitted per disease by maximum likelihood (empirical Bayes). The first two
factors exclude the count being modeled, so they form a leave-one-out prior for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    log1p,
    log2,
    max_by,
    rint,
    struct,
    when,
    zeroifnull,
)

from casetrack.functions.gamma import gamma_quantile, log_gamma
from casetrack.schema import CASES, CODE, DISEASE, INHABITANTS, YEAR
from casetrack.sources.scratch import materialize
from casetrack.spatial.areas import POOL_CASES, POOL_INHABITANTS, AreaTable
from casetrack.spatial.borders import NEIGHBOURS, BorderGraph

EXPECTED_CASES = "esperados"

# Number of years on either side used to estimate the municipality effect.
ADJACENT_YEARS = 2
# Candidate variances for the grid search. With much larger values in all three factors, the
# posterior would be so skewed that its mean would fall outside its credible interval.
VARIANCE_GRID = [2.0 ** (step / 2) for step in range(-20, 12)]
_STEPS_PER_DOUBLING = 16


def estimate_relative_risks(
    areas: AreaTable, graph: BorderGraph, credible_level: float = 0.95
) -> DataFrame:
    """Estimate each area's posterior risk relative to the national rate.

    Includes an equal-tailed credible interval. Years in which a disease had no cases are omitted.
    """
    observed = col(CASES)
    predicted = col(EXPECTED_CASES) * col("prior")
    df = _add_adjacent_year_totals(areas, graph)
    known_variance = col("doubt")
    df = _update_prior(df, _fit_factor_variances(df))
    df = _add_prior_strength(
        df, _fit_variances(df, observed, predicted, known_variance), known_variance
    )

    shape = col("shape")
    rate = col("strength") / col("prior") + col(EXPECTED_CASES)
    tail_probability = (1 - credible_level) / 2
    return df.withColumn("shape", col("strength") + observed).select(
        DISEASE,
        CODE,
        YEAR,
        CASES,
        EXPECTED_CASES,
        (observed / col(EXPECTED_CASES)).alias("razao_bruta"),
        (shape / rate).alias("risco_relativo"),
        (gamma_quantile(shape, tail_probability) / rate).alias("limite_inferior"),
        (gamma_quantile(shape, 1 - tail_probability) / rate).alias("limite_superior"),
    )


def _add_adjacent_year_totals(areas: AreaTable, graph: BorderGraph) -> DataFrame:
    """Add the spatial `prior` and adjacent years' observed (`seen`) and expected (`foreseen`) sums.

    Floats compress poorly, so those derivable from the materialized counts are recomputed.
    """
    national_rates_df = _compute_national_rates(areas)
    pooled_df = areas.pooled_by_code(graph).drop(NEIGHBOURS)
    df = _add_neighbor_totals(pooled_df, national_rates_df)
    variances_df = _fit_factor_variances(df)
    adjacent_totals = struct(
        _sum_adjacent_years(col(CASES)).alias("seen"),
        _sum_adjacent_years(col(EXPECTED_CASES) * col("prior")).alias("foreseen"),
    ).alias("adjacent")
    materialized_df = materialize(
        _update_prior(df, variances_df).select(*pooled_df.columns, adjacent_totals)
    )
    df = _update_prior(
        _add_neighbor_totals(materialized_df, national_rates_df), variances_df
    )
    return df.withColumns(
        {name: col("adjacent")[name] for name in ("seen", "foreseen")}
    )


def _compute_national_rates(areas: AreaTable) -> DataFrame:
    return materialize(
        areas.alone()
        .groupBy(DISEASE, YEAR)
        .agg((F.sum(CASES) / F.sum(INHABITANTS)).alias("rate"))
        .where(col("rate") > 0)
    )


def _add_neighbor_totals(
    pooled_df: DataFrame, national_rates_df: DataFrame
) -> DataFrame:
    """Add expected cases and the neighbors' observed (`seen`) and expected (`foreseen`) totals."""
    rate = col("rate")
    # Safe to broadcast: one row per disease and year.
    return pooled_df.join(broadcast(national_rates_df), [DISEASE, YEAR]).withColumns(
        {
            EXPECTED_CASES: col(INHABITANTS) * rate,
            "seen": col(POOL_CASES) - col(CASES),
            "foreseen": (col(POOL_INHABITANTS) - col(INHABITANTS)) * rate,
            "prior": lit(1.0),
            "doubt": lit(0.0),
        }
    )


def _update_prior(df: DataFrame, variances_df: DataFrame) -> DataFrame:
    """Scale `prior` by the factor's posterior mean and add its relative variance to `doubt`."""
    observed = col("seen")
    expected = col("foreseen")
    prior_strength = col("strength")
    updates = {
        "prior": col("prior")
        * (prior_strength + observed)
        / (prior_strength + expected),
        "doubt": col("doubt") + 1 / (prior_strength + observed),
    }
    return (
        _add_prior_strength(df, variances_df, lit(0.0))
        .withColumns(updates)
        .drop("strength")
    )


def _fit_factor_variances(df: DataFrame) -> DataFrame:
    return _fit_variances(df, col("seen"), col("foreseen"), lit(0.0))


def _fit_variances(
    df: DataFrame, observed: Column, expected: Column, known_variance: Column
) -> DataFrame:
    """Grid-search the maximum likelihood `variance` of the gamma prior for each disease.

    Under this prior, counts are negative binomial. `known_variance` is added to each candidate.
    """
    k, n, m = col("k"), col("n"), col("m")
    nonzero_term = log_gamma(n + k) - log_gamma(k) + n * log(m / (m + k))
    log_likelihood = when(n > 0, nonzero_term).otherwise(0) - k * log1p(m / k)
    return materialize(
        df.where(expected > 0)
        .groupBy(
            DISEASE,
            observed.alias("n"),
            _quantize_log_scale(expected).alias("m"),
            _quantize_log_scale(known_variance).alias("known"),
        )
        .count()
        .withColumn("variance", explode(lit(VARIANCE_GRID)))
        .withColumn("k", 1 / (col("variance") + col("known")))
        .groupBy(DISEASE, "variance")
        .agg(F.sum(col("count") * log_likelihood).alias("likelihood"))
        .groupBy(DISEASE)
        .agg(max_by("variance", "likelihood").alias("variance"))
    )


def _add_prior_strength(
    df: DataFrame, variances_df: DataFrame, known_variance: Column
) -> DataFrame:
    """Add `strength`, the gamma prior's shape: 1 / (disease variance + `known_variance`)."""
    # Safe to broadcast: one row per disease. If no area has data for a factor, it stays at 1.
    joined_df = df.join(broadcast(variances_df), DISEASE, "left")
    variance = coalesce("variance", lit(VARIANCE_GRID[0]))
    return joined_df.withColumn("strength", 1 / (variance + known_variance)).drop(
        "variance"
    )


def _quantize_log_scale(value: Column) -> Column:
    """Round to within about 2%, so that similar areas share one likelihood evaluation."""
    bucket = rint(log2(value) * _STEPS_PER_DOUBLING)
    return zeroifnull(F.pow(2.0, bucket / _STEPS_PER_DOUBLING))


def _sum_adjacent_years(value: Column) -> Column:
    window = Window.partitionBy(DISEASE, CODE).orderBy(YEAR)
    return (
        F.sum(value).over(window.rangeBetween(-ADJACENT_YEARS, ADJACENT_YEARS)) - value
    )
