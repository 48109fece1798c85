"""Views over a delivery folder, used as inputs to the built-in queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casetrack.operators.cases import select_case_rows
from casetrack.operators.cleaning import clean_facts, clean_municipalities
from casetrack.operators.conform import conform_annual, conform_monthly, union_tables
from casetrack.operators.population import population_by_year
from casetrack.operators.totals import filter_residents
from casetrack.schema import DEFAULT_PERIOD, Grain, Period
from casetrack.sources.folder import FolderSource


class Delivery(FolderSource):
    """A delivery folder with lazy views that apply layer transformations without writing tables."""

    def conformed(self, grain: Grain, counters: Sequence[str] = ()) -> DataFrame:
        """Return all diseases' rows at a grain in one schema, with raw keys and integer counts."""
        if grain is Grain.MONTHLY:
            return conform_monthly(self.monthly())
        return union_tables(
            conform_annual(table, counters) for table in self.annual_tables()
        )

    def cleaned(self, grain: Grain) -> DataFrame:
        """Return the keys and case counts at a grain, with bronze cleaning rules applied."""
        return clean_facts(self.conformed(grain))

    def resident(self, grain: Grain, period: Period = DEFAULT_PERIOD) -> DataFrame:
        """Return the cleaned resident rows, with the role filter pushed down to the scan."""
        return clean_facts(filter_residents(self.conformed(grain)), period)

    def names(self) -> DataFrame:
        """Return the municipality dimension with bronze cleaning rules applied."""
        return clean_municipalities(self.municipalities())

    def annual_cases(
        self, period: Period = DEFAULT_PERIOD, counters: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid annual resident rows, with the requested counter columns."""
        return select_case_rows(
            self.conformed(Grain.ANNUAL, counters), Grain.ANNUAL, period
        )

    def monthly_cases(self, period: Period = DEFAULT_PERIOD) -> DataFrame:
        """Return the valid monthly resident rows."""
        return select_case_rows(self.monthly(), Grain.MONTHLY, period)

    def yearly_population(self, period: Period = DEFAULT_PERIOD) -> DataFrame:
        """Return each municipality's population for each year of the period."""
        return population_by_year(self.population(), period.years)
