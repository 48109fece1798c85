"""Trend estimates that are robust to outliers such as a single epidemic year."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sort_array

from casetrack.operators.cases import pivot_cases_to_array
from casetrack.schema import CODE, DISEASE, YEAR, Period


def compute_robust_trends(cases: DataFrame, period: Period) -> DataFrame:
    """Compute the Theil-Sen slope and Mann-Kendall S of yearly cases per disease and municipality.

    The period must span at least two years, and years without cases count as 0. All pairwise
    slopes of a series are computed within a single row.
    """
    pairs = list(combinations(range(len(period.years)), 2))
    pairs_sql = ", ".join(
        f"struct({early} AS early, {late} AS late)" for early, late in pairs
    )
    slopes_sql = f"transform(array({pairs_sql}), p -> (y[p.late] - y[p.early]) / (p.late - p.early))"
    lower_mid = (len(pairs) - 1) // 2
    upper_mid = len(pairs) // 2
    return (
        cases.where(col(YEAR).between(period.first, period.last))
        .groupBy(DISEASE, CODE)
        .agg(pivot_cases_to_array(YEAR, period.years).alias("y"))
        .withColumn("slopes", sort_array(expr(slopes_sql)))
        .selectExpr(
            DISEASE,
            CODE,
            "size(array_remove(y, 0)) AS anos_com_casos",
            f"(slopes[{lower_mid}] + slopes[{upper_mid}]) / 2 AS inclinacao",
            "aggregate(slopes, 0, (total, slope) -> total + int(sign(slope))) AS kendall_s",
        )
    )
