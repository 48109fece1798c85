"""The four dashboard filters and their available values.

In this package, `geo_cases` is the annual gold table enriched with `uf` and `regiao`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, substring

from casetrack.operators.geography import STATE_CODE, explode_with_rollup
from casetrack.schema import CODE, DISEASE, REGION, STATE, YEAR


@dataclass(frozen=True)
class Filters:
    """The selected value of each dashboard filter. None means the filter is not applied."""

    disease: str | None = None
    year: int | str | None = None
    region: str | None = None
    state: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match every active filter."""
        filter_values = {
            DISEASE: self.disease,
            YEAR: self.year,
            REGION: self.region,
            STATE: self.state,
        }
        for column, value in filter_values.items():
            if value is not None:
                df = df.where(col(column) == str(value))
        return df

    def narrow(self, facts: DataFrame, states: DataFrame) -> DataFrame:
        """Push the filters down to the facts to avoid reading, summing or joining unneeded rows."""
        facts = Filters(self.disease).apply(facts)
        if self.year is not None:
            # Match by prefix because gold truncates years such as '2024.0' to four characters.
            facts = facts.where(col(YEAR).startswith(str(self.year)))
        if self.region is None and self.state is None:
            return facts
        # Safe to broadcast: at most one row per state.
        selected_states = broadcast(
            Filters(region=self.region, state=self.state).apply(states)
        )
        return facts.join(
            selected_states, substring(CODE, 1, 2) == col(STATE_CODE), "left_semi"
        )


def get_filter_values(geo_cases: DataFrame) -> DataFrame:
    """Return each filter's distinct non-null values as (`filtro`, `valor`) rows."""
    filter_cols = [DISEASE, YEAR, REGION, STATE]
    combinations = geo_cases.select(*filter_cols).distinct()
    return combinations.unpivot([], filter_cols, "filtro", "valor").dropna().distinct()


def get_states_by_region(states: DataFrame) -> DataFrame:
    """Return the state options for each region, with all states also listed under 'TODOS'."""
    return states.select(explode_with_rollup(REGION).alias(REGION), STATE)
