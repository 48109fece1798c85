"""Municipality reporting checks: incomplete breakdowns, reporting gaps and data entry errors."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from casetrack.functions.dates import month_index_to_date, to_month_index
from casetrack.operators.series import (
    SERIES,
    SERIES_KEYS,
    dense_series,
    each_month,
    months_ago,
)
from casetrack.schema import (
    CASES,
    CODE,
    COUNTERS_BY_DIMENSION,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    YEAR,
    Period,
    silver_name,
)


def completeness(cases: DataFrame) -> DataFrame:
    """Return the share of annual cases classified by each dimension, per disease and year."""
    measures = []
    for dimension, counters in COUNTERS_BY_DIMENSION.items():
        classified = expr(" + ".join(map(silver_name, counters)))
        unclassified = col(CASES) - classified
        measures.append(
            struct(
                lit(dimension).alias("dimensao"),
                F.sum(CASES).alias(CASES),
                F.sum(classified).alias("informados"),
                F.sum(greatest(unclassified, lit(0))).alias("sem_informacao"),
                count_if(unclassified < 0).alias("linhas_excedentes"),
            )
        )
    return (
        cases.groupBy(DISEASE, YEAR)
        .agg(array(*measures).alias("dimensions"))
        .select(DISEASE, YEAR, inline("dimensions"))
        .withColumn("completude", (col(CASES) - col("sem_informacao")) / col(CASES))
    )


def find_reporting_gaps(
    reports: DataFrame, period: Period = DEFAULT_PERIOD, min_months: int = 6
) -> DataFrame:
    """Return runs of unreported months between a code's first report and the end of the period.

    `reports` must be monthly rows with valid dates. Each code is aggregated into a bitmap with one
    bit per month, so the shuffle size does not depend on its row count.
    """
    first_month = to_month_index(period.first, 1)
    num_months = 12 * len(period.years)
    bitmap_words = [
        bit_or(expr(f"if(step div 64 = {word_index}, shiftleft(1L, step % 64), 0)"))
        for word_index in range(math.ceil(num_months / 64))
    ]
    reported_sql = f"filter(sequence(0, {num_months - 1}), n -> bit_get(bits[n div 64], n % 64) = 1)"
    next_report = coalesce(get("reported", col("index") + 1), lit(num_months))
    gap_start = col("step") + 1
    gap_end = next_report - 1
    return (
        reports.withColumn("step", to_month_index(col(YEAR), col(MONTH)) - first_month)
        .groupBy(CODE)
        .agg(array(*bitmap_words).alias("bits"))
        .withColumn("reported", expr(reported_sql))
        .select("*", posexplode("reported").alias("index", "step"))
        .select(
            CODE,
            month_index_to_date(first_month + gap_start).alias("inicio"),
            month_index_to_date(first_month + gap_end).alias("fim"),
            (gap_end - gap_start + 1).alias("meses"),
            (next_report == num_months).alias("em_aberto"),
        )
        .where(col("meses") >= min_months)
    )


def find_isolated_spikes(
    cases: DataFrame,
    period: Period = DEFAULT_PERIOD,
    min_cases: int = 50,
    factor: int = 10,
) -> DataFrame:
    """Return months above `factor` times both the series' nonzero median and the adjacent months.

    Outbreaks rise and fall gradually, so an isolated spike is more likely a data entry error.
    """
    sorted_nonzero_counts = sort_array(array_remove(SERIES, 0))
    median = get("sorted", ((size("sorted") - 1) / 2).cast("int"))
    series = (
        dense_series(cases, period)
        .withColumn("sorted", sorted_nonzero_counts)
        .withColumn("mediana", median)
    )
    return (
        each_month(series, period)
        .where(col(CASES) >= min_cases)
        .withColumn("adjacente", greatest(months_ago(1), months_ago(-1)))
        .where(col(CASES) > factor * greatest("mediana", "adjacente"))
        .select(*SERIES_KEYS, YEAR, MONTH, CASES, "mediana", "adjacente")
    )
