"""Cross-disease comparisons at the municipality level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    covar_pop,
    get,
    inline,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    struct,
    transform,
    when,
)

from casetrack.functions.numbers import safe_divide, snap_to_zero
from casetrack.functions.text import quoted
from casetrack.operators.cases import pivot_cases_to_array
from casetrack.schema import CODE, DENGUE_SOURCES, DISEASE, DISEASES, YEAR


def pivot_by_disease(cases: DataFrame) -> DataFrame:
    """Pivot to one row per municipality and year, with a case count column per monitored disease."""
    pivoted = cases.groupBy(CODE, YEAR).agg(
        pivot_cases_to_array(DISEASE, DISEASES).alias("counts")
    )
    return pivoted.selectExpr(
        CODE,
        YEAR,
        *[
            f"counts[{index}] AS {quoted(disease)}"
            for index, disease in enumerate(DISEASES)
        ],
        f"{' + '.join(map(quoted, DENGUE_SOURCES))} AS dengue_total",
        "size(array_remove(counts, 0)) AS presentes",
    )


def compute_disease_correlations(
    cases: DataFrame, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Compute pairwise Pearson correlations of ln(1 + cases) across municipalities.

    The covariance matrix is built in a single pass, with one row per disease. Diseases without
    cases are excluded, and the coefficient is null if either disease has zero variance.
    """
    log_cases_a = col("own")
    disease_a = col("doenca_a")
    disease_b = col("doenca_b")
    pair_stats = [
        struct(
            lit(disease).alias("doenca_b"),
            count_if((log_cases_a > 0) & (col("logs")[index] > 0)).alias(
                "municipios_ambas"
            ),
            covar_pop(log_cases_a, col("logs")[index]).alias("covariance"),
        )
        for index, disease in enumerate(diseases)
    ]
    # 0 if the disease has the same count in every municipality, and null if it has no cases.
    stddev_a = when(
        F.min(log_cases_a) < F.max(log_cases_a), stddev_pop(log_cases_a)
    ).when(F.max(log_cases_a) > 0, 0.0)
    stddev_b = F.max(when(disease_a == disease_b, col("deviation"))).over(
        Window.partitionBy(disease_b)
    )
    correlation = snap_to_zero(safe_divide(col("covariance"), col("scale")))
    return (
        cases.groupBy(CODE)
        .agg(
            transform(
                pivot_cases_to_array(DISEASE, diseases), lambda n: log1p(n)
            ).alias("logs")
        )
        .select("logs", posexplode("logs").alias("index", "own"))
        .groupBy(get(lit(list(diseases)), col("index")).alias("doenca_a"))
        .agg(stddev_a.alias("deviation"), array(*pair_stats).alias("with_each"))
        .select(disease_a, "deviation", inline("with_each"))
        .withColumn("scale", col("deviation") * stddev_b)
        .where((disease_a < disease_b) & col("scale").isNotNull())
        .select(
            disease_a, disease_b, "municipios_ambas", correlation.alias("correlacao")
        )
    )
