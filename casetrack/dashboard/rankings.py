"""Municipality rankings by case count. Ties are broken by code, then name, both ascending."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, desc

from casetrack.dashboard.filters import Filters
from casetrack.operators.geography import explode_area_levels, explode_with_rollup
from casetrack.operators.ranking import top_rows, top_rows_per_group
from casetrack.schema import (
    ANNUAL_CASES,
    CODE,
    DISEASE,
    NAME,
    RANK,
    REGION,
    STATE,
    TOTAL_CASES,
    YEAR,
)

CHART_SIZE = 10
TABLE_SIZE = 50


def get_top_municipalities(
    geo_cases: DataFrame, filters: Filters, top_n: int = TABLE_SIZE
) -> DataFrame:
    """Return the top N municipalities by filtered case count, with state and region."""
    totals = (
        filters.apply(geo_cases)
        .groupBy(CODE, NAME, STATE, REGION)
        .agg(F.sum(ANNUAL_CASES).alias(TOTAL_CASES))
    )
    return top_rows(totals, _ranking_order(), top_n)


def compute_all_rankings(geo_cases: DataFrame, top_n: int = TABLE_SIZE) -> DataFrame:
    """Return the top N municipalities per disease, area and year, including an all-years rollup.

    A municipality in the regional or national top N is also in its state's top N. States are
    therefore ranked first, and only their top rows are used to rank the larger areas.
    """
    totals = (
        geo_cases.withColumn(YEAR, explode_with_rollup(YEAR))
        .groupBy(DISEASE, YEAR, REGION, STATE, CODE, NAME)
        .agg(F.sum(ANNUAL_CASES).alias(TOTAL_CASES))
    )
    top_per_state = top_rows_per_group(
        totals, [DISEASE, YEAR, STATE], _ranking_order(), top_n
    )
    candidates = top_per_state.withColumn("area", explode_area_levels(STATE, REGION))
    ranked = top_rows_per_group(
        candidates, [DISEASE, YEAR, "area"], _ranking_order(), top_n
    )
    return ranked.select(DISEASE, YEAR, "area", RANK, CODE, NAME, TOTAL_CASES)


def _ranking_order() -> list[Column]:
    return [desc(TOTAL_CASES), asc(CODE), asc_nulls_last(NAME)]
