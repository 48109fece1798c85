"""Built-in dashboard queries that run on a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from casetrack.dashboard.cards import (
    aggregate_all_totals,
    build_disease_cards,
    count_monitored_diseases,
)
from casetrack.dashboard.export import export_public, read_export
from casetrack.dashboard.filters import Filters, get_filter_values, get_states_by_region
from casetrack.dashboard.maps import aggregate_by_area, aggregate_by_grid_cell
from casetrack.dashboard.rankings import (
    CHART_SIZE,
    TABLE_SIZE,
    compute_all_rankings,
    get_top_municipalities,
)
from casetrack.delivery import Delivery
from casetrack.operators.geography import get_coordinates, with_geography
from casetrack.operators.totals import cases_by_municipality_year, total_by_disease
from casetrack.schema import (
    ANNUAL_CASES,
    CODE,
    DISEASE,
    NAME,
    REGION,
    STATE,
    YEAR,
    Grain,
)
from casetrack.sources.scratch import scratch_path


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cases per disease for the KPI cards and bar chart, plus the header count."""
    delivery = Delivery(spark, data_dir)
    totals = total_by_disease(
        delivery.resident(Grain.ANNUAL), delivery.diseases, delivery.names()
    )
    return build_disease_cards(totals, delivery.registry())


def monitored_disease_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monitored diseases, and those with resident cases in the period."""
    delivery = Delivery(spark, data_dir)
    return count_monitored_diseases(
        total_by_disease(delivery.resident(Grain.ANNUAL), delivery.diseases)
    )


def filter_cases(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters("dengue", 2024, "Sudeste"),
) -> DataFrame:
    """Return the annual gold rows that match the filters, with state and region."""
    filtered_cases = filters.apply(_located(spark, data_dir, filters))
    return filtered_cases.select(CODE, NAME, STATE, REGION, YEAR, DISEASE, ANNUAL_CASES)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for each of the four filters."""
    return get_filter_values(_located(spark, data_dir))


def states_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state filter options for each region."""
    return get_states_by_region(Delivery(spark, data_dir).states())


def cases_by_area(
    spark: SparkSession, data_dir: str, filters: Filters = Filters("malaria")
) -> DataFrame:
    """Sum filtered cases by municipality, state and region for the map."""
    return aggregate_by_area(_located(spark, data_dir, filters), filters)


def top_ten_municipalities(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters("dengue", 2024, "Sudeste", "SP"),
) -> DataFrame:
    """Return the top 10 municipalities by filtered case count for the chart."""
    geo_cases = _located(spark, data_dir, filters)
    return get_top_municipalities(geo_cases, filters, CHART_SIZE).drop(STATE, REGION)


def top_fifty_municipality_table(
    spark: SparkSession, data_dir: str, filters: Filters = Filters("dengue")
) -> DataFrame:
    """Return the top 50 municipalities by filtered case count, with state and region."""
    return get_top_municipalities(
        _located(spark, data_dir, filters), filters, TABLE_SIZE
    )


def rankings_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top 50 municipalities for every filter combination in one run."""
    return compute_all_rankings(_located(spark, data_dir))


def totals_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases and affected municipalities for every filter combination."""
    return aggregate_all_totals(_located(spark, data_dir))


def map_grid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum resident cases by disease and half-degree grid cell for a heat map."""
    delivery = Delivery(spark, data_dir)
    return aggregate_by_grid_cell(
        delivery.annual_cases(), get_coordinates(delivery.municipalities())
    )


def public_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export annual totals to CSV with small counts suppressed, and read the files back."""
    path = scratch_path(spark, "export")
    export_public(_located(spark, data_dir), path)
    return read_export(spark, path)


def _located(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    delivery = Delivery(spark, data_dir)
    facts = filters.narrow(delivery.resident(Grain.ANNUAL), delivery.states())
    return with_geography(
        cases_by_municipality_year(facts, delivery.names()), delivery.states()
    )
