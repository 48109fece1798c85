"""Spatial statistics on incidence: smoothing, autocorrelation and hot spot detection."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    log2,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from casetrack.functions.numbers import incidence_rate, safe_divide, snap_to_zero
from casetrack.schema import CASES, CODE, DISEASE, INHABITANTS, YEAR
from casetrack.sources.scratch import materialize
from casetrack.spatial.areas import POOL_CASES, POOL_INHABITANTS, AreaTable
from casetrack.spatial.borders import NEIGHBOURS, BorderGraph

# Two-tailed critical value of the standard normal distribution at the 1% significance level.
HOT_SPOT_Z_THRESHOLD = 2.576
FALSE_DISCOVERY_RATE = 0.05
_STEPS_PER_DOUBLING = 16


def compute_pooled_rates(areas: AreaTable, graph: BorderGraph) -> DataFrame:
    """Compute the incidence of each pool (an area plus its neighbours) that has cases.

    The pooled rate is more stable than the raw rate of a small municipality.
    """
    rate = incidence_rate(col(POOL_CASES), col(POOL_INHABITANTS)).alias(
        "taxa_suavizada"
    )
    pools = areas.pooled(graph).where(col(POOL_CASES) > 0)
    return pools.select(
        DISEASE, CODE, YEAR, CASES, NEIGHBOURS, POOL_CASES, POOL_INHABITANTS, rate
    )


def compute_morans_i(areas: AreaTable, graph: BorderGraph) -> DataFrame:
    """Compute Moran's I of incidence per disease and year; it is near 0 under spatial randomness.

    The product of deviations from the mean is expanded algebraically, so areas and edges are each
    aggregated in a single pass.
    """
    a, b, mean = col("a"), col("b"), col("mean")
    edge_stats = (
        areas.adjoining(graph, _incidence_rate)
        .groupBy(DISEASE, YEAR)
        .agg(
            F.count("*").alias("pares"),
            avg(a * b).alias("product"),
            avg(a + b).alias("sum"),
        )
    )
    covariance = col("product") - mean * col("sum") + mean * mean
    morans_i = snap_to_zero(safe_divide(covariance, col("variance"))).alias("moran_i")
    return (
        _compute_national_stats(areas)
        .join(edge_stats, [DISEASE, YEAR], "left")
        .select(
            DISEASE, YEAR, "municipios", zeroifnull("pares").alias("pares"), morans_i
        )
    )


def find_hot_and_cold_spots(
    areas: AreaTable,
    graph: BorderGraph,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Compare the mean incidence of each area's pool with the national mean (Getis-Ord Gi*).

    `escore_z` is the z-score, or null if all rates are equal or the pool covers every area.
    A single case in a small population can inflate it, so a pool is labelled `quente` (hot) or
    `frio` (cold) only if a Poisson test of its case count against the national rate is also
    significant in the same direction. The false discovery rate is controlled across all pools of
    each disease and year.
    """
    pool_size = col(NEIGHBOURS) + 1
    num_areas = col("municipios")
    z_score = col("escore_z")
    std_error = sqrt(
        col("variance") / pool_size * safe_divide(num_areas - pool_size, num_areas - 1)
    )
    observed = col("pool.cases")
    expected = col(POOL_INHABITANTS) * col("per_inhabitant")
    is_candidate = (F.abs(z_score) > HOT_SPOT_Z_THRESHOLD) & (
        z_score * (observed - expected) > 0
    )

    def aggregate_pool(cases: Column) -> Column:
        return struct(
            avg(_incidence_rate(cases)).alias("taxa_media"), F.sum(cases).alias("cases")
        )

    pools = materialize(
        areas.pooled(graph, "pool", aggregate_pool)
        # Safe to broadcast: one row per disease and year.
        .join(broadcast(_compute_national_stats(areas)), [DISEASE, YEAR])
        .withColumn(
            "escore_z", safe_divide(col("pool.taxa_media") - col("mean"), std_error)
        )
        .withColumn(
            "p", when(is_candidate, 2 * _poisson_tail_bound(observed, expected))
        )
    )
    pools = _apply_benjamini_hochberg(
        pools, col("p") * num_areas / false_discovery_rate
    )
    label = (
        when(~col("discovered"), "neutro").when(z_score > 0, "quente").otherwise("frio")
    )
    output_cols = NEIGHBOURS, "pool.taxa_media", z_score, label.alias("classe")
    return pools.select(DISEASE, CODE, YEAR, *output_cols)


def _poisson_tail_bound(count: Column, mean: Column) -> Column:
    """Return a tight upper bound on the one-sided Poisson tail probability of `count`.

    Stirling's formula bounds the PMF at `count`, and a geometric series bounds the remaining tail.
    """
    pmf_bound = exp(count - mean - count * log(count / mean)) / sqrt(
        2 * math.pi * count
    )
    decay_ratio = when(count > mean, mean / (count + 1)).otherwise(count / mean)
    return when(count == 0, exp(-mean)).otherwise(pmf_bound / (1 - decay_ratio))


def _apply_benjamini_hochberg(tests: DataFrame, min_rank: Column) -> DataFrame:
    """Add a `discovered` flag using the Benjamini-Hochberg procedure per disease and year.

    A test is significant if at least `min_rank` tests in total are. `min_rank` is rounded up by at
    most 5% into log-scale buckets, so a small histogram can replace a full sort of the tests.
    """
    bucket = ceil(log2(greatest(min_rank, lit(1))) * _STEPS_PER_DOUBLING)
    tests = tests.withColumn("step", when(min_rank.isNotNull(), bucket))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(DISEASE, YEAR).orderBy("step")
    )
    cutoffs = (
        tests.dropna(subset="step")
        .groupBy(DISEASE, YEAR, "step")
        .count()
        .withColumn(
            "enough", cumulative_count >= F.pow(2, col("step") / _STEPS_PER_DOUBLING)
        )
        .where("enough")
        .groupBy(DISEASE, YEAR)
        .agg(F.max("step").alias("last_step"))
    )
    # Safe to broadcast: one row per disease and year.
    tests = tests.join(broadcast(cutoffs), [DISEASE, YEAR], "left")
    return tests.withColumn("discovered", expr("(step <= last_step) IS TRUE"))


def _compute_national_stats(areas: AreaTable) -> DataFrame:
    """Compute the area count and incidence statistics for each disease and year with cases."""
    rate = _incidence_rate(col(CASES))
    return (
        areas.alone()
        .groupBy(DISEASE, YEAR)
        .agg(
            F.count("*").alias("municipios"),
            avg(rate).alias("mean"),
            (F.sum(CASES) / F.sum(INHABITANTS)).alias("per_inhabitant"),
            when(F.min(rate) < F.max(rate), var_pop(rate)).alias("variance"),
        )
        .where(col("mean") > 0)
    )


def _incidence_rate(cases: Column) -> Column:
    return incidence_rate(cases, col(INHABITANTS))
