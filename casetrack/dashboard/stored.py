"""Dashboard views backed by the warehouse's stored gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casetrack.dashboard.cards import build_disease_cards
from casetrack.dashboard.filters import Filters, get_filter_values, get_states_by_region
from casetrack.dashboard.maps import aggregate_by_area
from casetrack.dashboard.rankings import CHART_SIZE, TABLE_SIZE, get_top_municipalities
from casetrack.operators.geography import (
    in_official_area,
    build_official_states,
    with_geography,
)
from casetrack.plans.warehouse import GoldTable, Warehouse
from casetrack.schema import (
    ALL,
    ANNUAL_CASES,
    DISEASE_LABELS,
    REGION,
    STATE,
    TOTAL_CASES,
)
from casetrack.session import create_literal_df


class Dashboard:
    """Dashboard views for one filter selection. All four filters are pushed down to the scan."""

    def __init__(self, warehouse: Warehouse, filters: Filters = Filters()):
        self.warehouse = warehouse
        self.filters = filters
        self._states = build_official_states(warehouse.spark)

    def cards(self) -> DataFrame:
        """Return each disease's total and bar chart rank, ignoring the filters."""
        registry_rows = [
            (disease, DISEASE_LABELS.get(disease, disease), order)
            for order, disease in enumerate(self.warehouse.diseases)
        ]
        schema = "doenca string, rotulo string, ordem bigint"
        totals = self.warehouse.gold(GoldTable.TOTAL_BY_DISEASE).read()
        return build_disease_cards(
            totals, create_literal_df(self.warehouse.spark, registry_rows, schema)
        )

    def options(self) -> DataFrame:
        """Return the available values for each filter, ignoring the current selection."""
        return get_filter_values(Dashboard(self.warehouse).cases())

    def states(self) -> DataFrame:
        """Return the states in the selected region, or all states if no region is selected."""
        state_options = get_states_by_region(self._states)
        return state_options.where(col(REGION) == (self.filters.region or ALL)).select(
            STATE
        )

    def cases(self) -> DataFrame:
        """Return the annual rows that match the filters."""
        return self.filters.apply(self._located(GoldTable.BY_MUNICIPALITY_YEAR))

    def areas(self) -> DataFrame:
        """Return case totals by municipality, state and region for the map."""
        return aggregate_by_area(self._smallest_table(), self.filters)

    def chart(self) -> DataFrame:
        """Return the top 10 municipalities by case count."""
        return get_top_municipalities(self._smallest_table(), self.filters, CHART_SIZE)

    def table(self) -> DataFrame:
        """Return the top 50 municipalities by case count."""
        return get_top_municipalities(self._smallest_table(), self.filters, TABLE_SIZE)

    def _smallest_table(self) -> DataFrame:
        if self.filters.year is not None:
            return self._located(GoldTable.BY_MUNICIPALITY_YEAR)
        return self._located(GoldTable.BY_MUNICIPALITY).withColumnRenamed(
            TOTAL_CASES, ANNUAL_CASES
        )

    def _located(self, table: GoldTable) -> DataFrame:
        area_predicate = in_official_area(self.filters.region, self.filters.state)
        return with_geography(
            self.warehouse.gold(table).read().where(area_predicate), self._states
        )
