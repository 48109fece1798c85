"""Predefined spatial analysis queries over a delivery directory."""

from pyspark.sql import DataFrame, SparkSession

from casetrack.delivery import Delivery
from casetrack.operators.cases import select_case_rows
from casetrack.operators.geography import get_coordinates
from casetrack.schema import DEFAULT_PERIOD, YEAR, Grain, Period
from casetrack.session import run_concurrently
from casetrack.spatial.areas import AreaTable
from casetrack.spatial.borders import BorderGraph
from casetrack.spatial.clusters import find_contiguous_clusters
from casetrack.spatial.rates import (
    find_hot_and_cold_spots,
    compute_morans_i,
    compute_pooled_rates,
)
from casetrack.spatial.spread import compute_exposure, compute_buffer_rings
from casetrack.spatial.successors import total_by_current_code


def load_areas_and_borders(
    delivery: Delivery, period: Period = DEFAULT_PERIOD
) -> tuple[AreaTable, BorderGraph]:
    """Load a delivery's area table for `period` and its border graph concurrently."""
    loaders = [
        lambda: AreaTable(
            delivery.annual_cases(period), delivery.yearly_population(period)
        ),
        lambda: BorderGraph(delivery.borders()),
    ]
    return tuple(run_concurrently(delivery.spark, loaders))


def neighbour_smoothed_rates(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return a year's incidence, smoothed by pooling each municipality with its neighbours."""
    areas, graph = load_areas_and_borders(Delivery(spark, data_dir), Period(year, year))
    return compute_pooled_rates(areas, graph).drop(YEAR)


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of incidence per disease and year."""
    return compute_morans_i(*load_areas_and_borders(Delivery(spark, data_dir)))


def incidence_hot_spots(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Flag neighbourhoods with incidence significantly above or below the year's national level."""
    areas, graph = load_areas_and_borders(Delivery(spark, data_dir), Period(year, year))
    return find_hot_and_cold_spots(areas, graph).drop(YEAR)


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent municipalities with at least 20 cases, per disease and year."""
    delivery = Delivery(spark, data_dir)
    return find_contiguous_clusters(
        delivery.annual_cases(), BorderGraph(delivery.borders())
    )


def outbreak_buffer_rings(
    spark: SparkSession, data_dir: str, year: int = 2024, radius: int = 5
) -> DataFrame:
    """Return buffer rings around a year's large outbreaks and each municipality's nearest focus."""
    delivery = Delivery(spark, data_dir)
    cases = delivery.annual_cases(Period(year, year))
    return compute_buffer_rings(cases, BorderGraph(delivery.borders()), radius)


def spread_risk(
    spark: SparkSession, data_dir: str, disease: str = "dengue", year: int = 2024
) -> DataFrame:
    """Compute each municipality's exposure by diffusing a year's cases over the border graph."""
    delivery = Delivery(spark, data_dir)
    cases = select_case_rows(
        delivery.facts(Grain.ANNUAL, [disease]), Grain.ANNUAL, Period(year, year)
    )
    return compute_exposure(cases, BorderGraph(delivery.borders()))


def successor_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case totals with retired municipality codes mapped to their current codes."""
    delivery = Delivery(spark, data_dir)
    return total_by_current_code(delivery.annual_cases(), delivery.municipalities())
