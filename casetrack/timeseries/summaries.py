"""Approximate aggregates computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from casetrack.operators.cases import sum_cases
from casetrack.operators.geography import (
    explode_area_levels,
    explode_with_rollup,
    with_geography,
)
from casetrack.schema import CASES, CODE, DISEASE, MONTH, REGION, YEAR

# A HyperLogLog sketch with 2**14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_municipality_sketches(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Sum cases and build an HLL sketch of affected municipalities per disease, year and region."""
    return (
        with_geography(sum_cases(cases, DISEASE, YEAR, CODE), states)
        # Hash first: the sketch ignores empty strings, but a blank code counts as a municipality.
        .withColumn("member", xxhash64(CODE))
        .groupBy(DISEASE, YEAR, REGION)
        .agg(
            F.sum(CASES).alias(CASES),
            hll_sketch_agg("member", SKETCH_BITS).alias("esboco"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Sum cases and estimate distinct municipalities over a cube of disease, year and region."""
    return (
        sketches.withColumn(DISEASE, explode_with_rollup(DISEASE))
        .withColumn(YEAR, explode_with_rollup(YEAR))
        .withColumn("area", explode_area_levels(REGION))
        .groupBy(DISEASE, YEAR, "area")
        .agg(
            F.sum(CASES).alias(CASES),
            hll_sketch_estimate(hll_union_agg("esboco")).alias("municipios"),
        )
    )


def compute_monthly_percentiles(
    cases: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of non-zero monthly municipal case counts per disease and year."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        sum_cases(cases, DISEASE, CODE, YEAR, MONTH)
        .groupBy(DISEASE, YEAR)
        .agg(
            count("*").alias("n"),
            percentile_approx(CASES, quantiles, PERCENTILE_ACCURACY).alias("values"),
        )
        .withColumn("by_percentile", map_from_arrays(lit(list(percentiles)), "values"))
        .select("*", explode("by_percentile").alias("percentil", "valor"))
        .select(DISEASE, YEAR, "percentil", "n", "valor")
    )
