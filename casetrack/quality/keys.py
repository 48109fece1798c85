"""Checks for duplicate, unmatched and truncated codes and keys.

Facts are aggregated by code before they are joined to the dimension, which avoids join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    substring,
)

from casetrack.functions.numbers import sum_where
from casetrack.operators.conform import GRAIN, union_grains
from casetrack.operators.geography import with_geography
from casetrack.operators.totals import filter_residents
from casetrack.schema import (
    ANNUAL_CASES,
    CASES,
    CODE,
    DISEASE,
    KEY_WIDTHS,
    MONTHLY_CASES,
    NAME,
    RESIDENCE,
    ROLE,
    STATE,
    YEAR,
    Grain,
)


def find_duplicate_codes(annual: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return duplicate codes in the bronze dimension, with the excess cases they add to gold."""
    duplicates_df = (
        municipalities.where(col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(count("*").alias("linhas"), count_distinct(NAME).alias("nomes"))
        .where(col("linhas") > 1)
    )
    cases_by_code = (
        filter_residents(annual).groupBy(CODE).agg(F.sum(ANNUAL_CASES).alias(CASES))
    )
    return (
        duplicates_df.join(cases_by_code, CODE, "left")
        .fillna({CASES: 0})
        .withColumn("casos_excedentes", (col("linhas") - 1) * col(CASES))
    )


def find_unmatched_codes(
    annual: DataFrame, monthly: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Return bronze fact codes missing from the dimension, with counts of the affected rows."""
    is_annual = col(GRAIN) == Grain.ANNUAL.value
    measures = {
        "linhas_anual": count_if(is_annual),
        "linhas_mensal": count_if(~is_annual),
        "casos_residencia": sum_where(is_annual & (col(ROLE) == RESIDENCE), CASES),
    }
    # Group by year first to keep the large aggregation numeric; min/max on strings needs a sort.
    unmatched_df = (
        union_grains(annual, monthly)
        .groupBy(CODE, YEAR)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(
            municipalities.select(CODE, lit(True).alias("listed")).distinct(),
            CODE,
            "left",
        )
        .where(col("listed").isNull())
        .groupBy(CODE)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.min(YEAR).alias("primeiro_ano"),
            F.max(YEAR).alias("ultimo_ano"),
        )
    )
    return with_geography(unmatched_df, states).select(
        CODE, STATE, *unmatched_df.columns[1:]
    )


def find_truncated_codes(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return truncated codes, with the number of fact codes and cases that map to each.

    `codigos` above 1 is a collision: monthly silver and gold can no longer distinguish those
    municipalities.
    """
    width = KEY_WIDTHS[CODE]
    is_monthly = col(GRAIN) == Grain.MONTHLY.value
    return (
        filter_residents(union_grains(annual, monthly))
        .where(length(CODE) >= width)
        .groupBy(substring(CODE, 1, width).alias("codigo_cortado"))
        .agg(
            count_distinct(CODE).alias("codigos"),
            sum_where(~is_monthly, CASES).alias("casos_anual"),
            sum_where(is_monthly, CASES).alias("casos_mensal"),
            F.max(length(CODE)).alias("longest"),
        )
        .where(col("longest") > width)
        .drop("longest")
    )


def find_duplicate_keys(monthly: DataFrame) -> DataFrame:
    """Return duplicate bronze monthly keys, with totals including and excluding identical rows."""
    row_count = col("count")
    case_count = col(MONTHLY_CASES)
    return (
        monthly.groupBy(*monthly.columns)
        .count()
        .groupBy(DISEASE, *Grain.MONTHLY.keys)
        .agg(
            F.sum(row_count).alias("linhas"),
            F.sum(row_count * case_count).alias(CASES),
            count("*").alias("linhas_distintas"),
            F.sum(case_count).alias("casos_distintos"),
        )
        .where(col("linhas") > 1)
    )
