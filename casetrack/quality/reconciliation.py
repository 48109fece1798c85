"""Reconcile totals across sources and across layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    when,
    zeroifnull,
)

from casetrack.functions.numbers import sum_where
from casetrack.operators.cleaning import in_period, cast_columns
from casetrack.operators.conform import GRAIN, union_grains
from casetrack.operators.totals import filter_residents
from casetrack.schema import (
    CASES,
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    RESIDENCE,
    ROLE,
    YEAR,
    Grain,
    Period,
)


def compare_grains(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return bronze annual vs. monthly resident case mismatches per disease, code and year.

    Both sides are summed in a single aggregation to avoid a full outer join.
    """
    annual_total = col("casos_anual")
    monthly_total = col("casos_mensal")
    agg_exprs = [
        F.sum(when(col(GRAIN) == grain.value, col(CASES))).alias(f"casos_{grain}")
        for grain in Grain
    ]
    mismatch_type = (
        when(monthly_total.isNull(), "so_anual")
        .when(annual_total.isNull(), "so_mensal")
        .otherwise("diverge")
    )
    return (
        filter_residents(union_grains(annual, monthly))
        .groupBy(DISEASE, CODE, YEAR)
        .agg(*agg_exprs)
        .where(~annual_total.eqNullSafe(monthly_total))
        .withColumn("diferenca", zeroifnull(annual_total) - zeroifnull(monthly_total))
        .withColumn("situacao", mismatch_type)
    )


def find_source_overlap(
    cases: DataFrame, old_source: str, new_source: str
) -> DataFrame:
    """Return the months in which a municipality has cases in both a source and its replacement.

    Summing the two sources may double-count up to `casos_duplicaveis` patients.
    """
    old_total, new_total = (
        sum_where(col(DISEASE) == source, CASES) for source in (old_source, new_source)
    )
    return (
        cases.where(col(DISEASE).isin(old_source, new_source))
        .groupBy(CODE, YEAR, MONTH)
        .agg(old_total.alias("casos_fonte_antiga"), new_total.alias("casos_fonte_nova"))
        .withColumn(
            "casos_duplicaveis", least("casos_fonte_antiga", "casos_fonte_nova")
        )
        .where(col("casos_duplicaveis") > 0)
    )


def reconcile_layers(
    annual: DataFrame,
    monthly: DataFrame,
    municipalities: DataFrame,
    registry: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Reconcile row and case counts per disease and grain, from conformed source rows to gold.

    The year filter drops `casos_fora`, fan-out in the municipality join adds `casos_repetidos`, and
    the residence filter drops `casos_outros`. The remainder is `casos_gold`.
    """
    is_in_period = in_period(col(YEAR), period)
    totals_by_code = (
        union_grains(cast_columns(annual), cast_columns(monthly))
        .groupBy(DISEASE, GRAIN, CODE)
        .agg(
            count("*").alias("rows"),
            count_if(is_in_period).alias("kept_rows"),
            F.sum(CASES).alias("cases"),
            sum_where(is_in_period, CASES).alias("kept"),
            sum_where(is_in_period & (col(ROLE) == RESIDENCE), CASES).alias("resident"),
        )
    )
    code_counts = municipalities.groupBy(CODE).agg(count("*").alias("copies"))
    measures = {
        "linhas_fonte": "rows",
        "linhas_bronze": "kept_rows",
        "linhas_silver": "kept_rows * copies",
        "casos_fonte": "cases",
        "casos_fora": "cases - kept",
        "casos_repetidos": "kept * (copies - 1)",
        "casos_outros": "(kept - resident) * copies",
        "casos_gold": "resident * copies",
    }
    totals_df = (
        totals_by_code.join(code_counts, CODE, "left")
        .fillna({"copies": 1})
        .groupBy(DISEASE, GRAIN)
        .agg(*[F.sum(expr(measure)).alias(name) for name, measure in measures.items()])
    )
    grains = explode(lit([grain.value for grain in Grain])).alias(GRAIN)
    return (
        registry.select(DISEASE, grains)
        .join(totals_df, [DISEASE, GRAIN], "left")
        .fillna(0)
    )
