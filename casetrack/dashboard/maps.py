"""Case aggregations for choropleth maps and heat maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from casetrack.dashboard.filters import Filters
from casetrack.operators.cases import sum_cases
from casetrack.schema import (
    ANNUAL_CASES,
    CASES,
    CODE,
    DISEASE,
    REGION,
    STATE,
    TOTAL_CASES,
)


def aggregate_by_area(geo_cases: DataFrame, filters: Filters) -> DataFrame:
    """Sum filtered cases by municipality, state and region. Unmatched states get a null area."""
    return (
        filters.apply(geo_cases)
        .withColumnRenamed(CODE, "municipio")
        .unpivot(ANNUAL_CASES, ["municipio", STATE, REGION], "nivel", "area")
        .groupBy("nivel", "area")
        .agg(F.sum(ANNUAL_CASES).alias(TOTAL_CASES))
    )


def aggregate_by_grid_cell(
    cases: DataFrame, coordinates: DataFrame, cell_degrees: float = 0.5
) -> DataFrame:
    """Count cases and municipalities per disease and grid cell, keyed by its south-west corner.

    Municipalities without coordinates are grouped into a null cell, so no cases are dropped.
    """

    def floor_to_grid(col_name: str) -> Column:
        return floor(col(col_name) / cell_degrees) * float(cell_degrees)

    return (
        sum_cases(cases, DISEASE, CODE)
        .join(coordinates, CODE, "left")
        .groupBy(
            DISEASE,
            floor_to_grid("latitude").alias("lat_sul"),
            floor_to_grid("longitude").alias("lon_oeste"),
        )
        .agg(F.sum(CASES).alias(CASES), count("*").alias("municipios"))
    )
