"""Aggregations for the dashboard's KPI cards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from casetrack.operators.geography import explode_area_levels
from casetrack.schema import (
    ALL,
    ANNUAL_CASES,
    CODE,
    DISEASE,
    RANK,
    REGION,
    STATE,
    TOTAL_CASES,
    YEAR,
)
from casetrack.session import estimate_partitions
from casetrack.sources.scratch import materialize


def build_disease_cards(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each monitored disease's label, total and bar chart rank, plus the disease count.

    Both inputs must have one row per disease.
    """
    rank_window = Window.orderBy(desc_nulls_last(TOTAL_CASES), "ordem")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return registry.join(totals, DISEASE, "left").select(
        DISEASE,
        "rotulo",
        TOTAL_CASES,
        row_number().over(rank_window).alias(RANK),
        count("*").over(unbounded_window).alias("n_monitoradas"),
    )


def count_monitored_diseases(totals: DataFrame) -> DataFrame:
    """Count the monitored diseases, and those with cases, from the per-disease totals."""
    with_cases_count = count_if(col(TOTAL_CASES) > 0).alias("n_com_casos")
    return totals.agg(count("*").alias("n_doencas"), with_cases_count)


def aggregate_all_totals(geo_cases: DataFrame) -> DataFrame:
    """Count cases and affected municipalities for every combination of disease, year and area.

    Each municipality belongs to one state, so exact distinct counts per state can be summed to
    region and country level. Each has few rows, so the data is shuffled once by municipality code
    into partitions of bounded size, and only then exploded into grouping sets.
    """
    geo_cols = [CODE, STATE, REGION]
    filter_cols = [DISEASE, YEAR]
    grouping_sets = [
        struct(
            *[
                when(lit(name in group_cols), col(name)).alias(name)
                for name in filter_cols
            ]
        )
        for group_cols in ([DISEASE, YEAR], [DISEASE], [YEAR], [])
    ]
    cases = materialize(geo_cases.select(*geo_cols, *filter_cols, ANNUAL_CASES))
    municipality_totals = (
        cases.repartition(
            estimate_partitions(cases.sparkSession, cases.count() * len(grouping_sets)),
            CODE,
        )
        .select(
            *geo_cols,
            ANNUAL_CASES,
            posexplode(array(*grouping_sets)).alias("choice", "chosen")
        )
        .select(*geo_cols, ANNUAL_CASES, "choice", "chosen.*")
        .groupBy(*geo_cols, "choice", *filter_cols)
        .agg(
            F.sum(ANNUAL_CASES).alias(TOTAL_CASES),
            (F.max(ANNUAL_CASES) > 0).alias("affected"),
        )
    )
    state_totals = municipality_totals.groupBy(DISEASE, YEAR, STATE, REGION).agg(
        F.sum(TOTAL_CASES).alias(TOTAL_CASES), count_if("affected").alias("municipios")
    )
    return (
        state_totals.fillna(ALL, [DISEASE, YEAR])
        .withColumn("area", explode_area_levels(STATE, REGION))
        .groupBy(DISEASE, YEAR, "area")
        .agg(
            F.sum(TOTAL_CASES).alias(TOTAL_CASES),
            F.sum("municipios").alias("municipios"),
        )
    )
