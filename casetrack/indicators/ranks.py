"""Municipality ranking and concentration indicators, computed from a histogram of case counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, least, when

from casetrack.functions.numbers import safe_divide
from casetrack.operators.cases import sum_cases
from casetrack.operators.joins import join_lookup
from casetrack.operators.ranking import BELOW, FREQUENCY, GROUP_SIZE, histogram
from casetrack.schema import CASES, CODE, DISEASE, RANK, YEAR
from casetrack.sources.scratch import materialize


def compute_yearly_ranks(cases: DataFrame) -> DataFrame:
    """Return each municipality's cases and national rank, with the prior calendar year's values."""
    yearly_cases = materialize(sum_cases(cases, DISEASE, CODE, YEAR))
    num_above = col(GROUP_SIZE) - col(BELOW) - col(FREQUENCY)
    ranks = histogram(yearly_cases, [DISEASE, YEAR], CASES).select(
        DISEASE, YEAR, CASES, (num_above + 1).alias(RANK)
    )
    year_window = Window.partitionBy(DISEASE, CODE).orderBy(YEAR)
    has_prev_year = lag(YEAR).over(year_window) == col(YEAR) - 1
    prev_cases = col("casos_anterior")
    return (
        join_lookup(yearly_cases, materialize(ranks), [DISEASE, YEAR, CASES], "inner")
        .select(
            DISEASE,
            CODE,
            YEAR,
            CASES,
            RANK,
            when(has_prev_year, lag(CASES).over(year_window))
            .otherwise(0)
            .alias("casos_anterior"),
            when(has_prev_year, lag(RANK).over(year_window)).alias("posicao_anterior"),
        )
        .withColumn("variacao", safe_divide(col(CASES) - prev_cases, prev_cases))
    )


def compute_concentration(cases: DataFrame) -> DataFrame:
    """Compute the Gini index and fewest municipalities with 80% of cases, per disease and year."""
    group_window = Window.partitionBy(DISEASE, YEAR)
    case_count = col(CASES)
    frequency = col(FREQUENCY)
    group_size = col(GROUP_SIZE)
    cases_above = (
        F.sum(case_count * frequency).over(group_window.orderBy(desc(CASES)))
        - case_count * frequency
    )
    # 80% of the total, rounded up, minus the cases in higher-ranked municipalities.
    remaining_cases = expr("total - total div 5") - cases_above
    num_selected = least(
        frequency, expr(f"(greatest(still_needed, 0) + {CASES} - 1) div {CASES}")
    )
    # In the sum of pairwise differences, a value is added once per smaller value and subtracted
    # once per larger value.
    pairwise_diffs = (
        case_count.cast("double")
        * frequency
        * (2 * col(BELOW) + frequency - group_size)
    )
    return (
        histogram(sum_cases(cases, DISEASE, CODE, YEAR), [DISEASE, YEAR], CASES)
        .withColumn("total", F.sum(case_count * frequency).over(group_window))
        .withColumn("still_needed", remaining_cases)
        .groupBy(DISEASE, YEAR)
        .agg(
            F.sum(frequency).alias("municipios"),
            F.sum(case_count * frequency).alias(CASES),
            F.sum(num_selected).alias("municipios_80"),
            (
                F.sum(pairwise_diffs) / F.sum(frequency) / F.sum(case_count * frequency)
            ).alias("gini"),
        )
    )
