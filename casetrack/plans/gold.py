"""Build the gold layer: the resident case totals that the dashboard reads."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from casetrack.delivery import Delivery
from casetrack.errors import RunFailedError
from casetrack.operators import totals
from casetrack.operators.conform import union_tables
from casetrack.plans.report import TABLE_ERRORS, Outcome, Report, Status, run_steps
from casetrack.plans.warehouse import GoldTable, Layer, Warehouse
from casetrack.schema import CODE, DEFAULT_PERIOD, DISEASE, YEAR, Period
from casetrack.session import bounded_tasks

_CONTROL_TOTALS = {
    GoldTable.TOTAL_BY_DISEASE: "total_kpi",
    GoldTable.BY_MUNICIPALITY_YEAR: "total_municipio_ano",
    GoldTable.BY_MUNICIPALITY: "total_municipio",
    GoldTable.MONTHLY: "total_mensal",
}


def build_gold(
    warehouse: Warehouse,
    tables: Sequence[GoldTable] = tuple(GoldTable),
    *,
    diseases: Sequence[str] | None = None,
    strict: bool = False,
    stale: Collection[str] = (),
) -> Report:
    """Overwrite the gold rows for the given diseases (default: all) from stored silver tables.

    A table that depends on a `stale` silver table is skipped entirely, so that it never mixes
    fresh totals for some diseases with outdated totals for others.
    """
    selected_diseases = warehouse.diseases if diseases is None else diseases

    def build_table(table: GoldTable) -> list[Outcome]:
        if any(
            table.grain.table_name(disease) in stale for disease in selected_diseases
        ):
            return [
                Outcome(Layer.GOLD, table, Status.SKIPPED, detail="silver is stale")
            ]
        try:
            facts = warehouse.read_silver(table.grain, selected_diseases)
            gold_df = _aggregate_gold(table, facts, selected_diseases, strict)
            if table is not GoldTable.MONTHLY:
                return [write_gold(warehouse, table, gold_df, selected_diseases)]
            # Monthly grouping keys are nearly unique, so size the tasks by the input row count.
            with bounded_tasks(warehouse.spark, facts.count()):
                return [write_gold(warehouse, table, gold_df, selected_diseases)]
        except TABLE_ERRORS as error:
            return [Outcome.failure(Layer.GOLD, table, error)]

    with bounded_tasks(warehouse.spark):
        return run_steps(
            warehouse.spark, [partial(build_table, table) for table in tables]
        )


def publish_gold(
    warehouse: Warehouse,
    delivery: Delivery,
    period: Period = DEFAULT_PERIOD,
    tables: Sequence[GoldTable] = tuple(GoldTable),
) -> Report:
    """Overwrite gold tables directly from a delivery, for consumers that need only gold."""

    def publish_table(table: GoldTable) -> list[Outcome]:
        try:
            facts = delivery.resident(table.grain, period)
            facts = facts.where(col(DISEASE).isin(*warehouse.diseases))
            gold_df = _aggregate_gold(
                table, facts, warehouse.diseases, names=delivery.names()
            )
            return [write_gold(warehouse, table, gold_df, warehouse.diseases)]
        except TABLE_ERRORS as error:
            return [Outcome.failure(Layer.GOLD, table, error)]

    return run_steps(
        warehouse.spark, [partial(publish_table, table) for table in tables]
    )


def write_gold(
    warehouse: Warehouse, table: GoldTable, df: DataFrame, diseases: Sequence[str]
) -> Outcome:
    """Overwrite a gold table's rows for the given diseases, and report whole-table totals."""
    # This sort order lets the dashboard's year and area filters skip most Parquet pages.
    sort_cols = [column for column in (DISEASE, YEAR, CODE) if column in df.columns]
    if table is not GoldTable.MONTHLY:
        df = df.sortWithinPartitions(sort_cols)
    warehouse.store(warehouse.gold(table), df, diseases)
    return Outcome(Layer.GOLD, table, Status.OK, *read_gold_totals(warehouse, table))


def read_gold_totals(warehouse: Warehouse, table: GoldTable) -> tuple[int, int | None]:
    """Return the row count and total cases of a stored gold table."""
    return tuple(
        warehouse.gold(table).read().agg(count("*"), F.sum(table.cases)).first()
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each disease's case total in each of the four stored gold tables."""
    cases_df = union_tables(
        warehouse.gold(table).read().select(DISEASE, col(table.cases).alias(column))
        for table, column in _CONTROL_TOTALS.items()
    )
    sum_exprs = [F.sum(column).alias(column) for column in _CONTROL_TOTALS.values()]
    return cases_df.groupBy(DISEASE).agg(*sum_exprs)


def check_annual_totals(warehouse: Warehouse) -> None:
    """Raise unless the three gold tables built from annual facts reconcile for every disease.

    The monthly table has a separate source, so its totals may differ.
    """
    mismatched_diseases = [
        row[DISEASE]
        for row in compute_control_totals(warehouse).drop("total_mensal").collect()
        if not row["total_kpi"] == row["total_municipio_ano"] == row["total_municipio"]
    ]
    if mismatched_diseases:
        raise RunFailedError(
            f"the annual gold totals disagree for {', '.join(sorted(mismatched_diseases))}"
        )


def _aggregate_gold(
    table: GoldTable,
    facts: DataFrame,
    diseases: Sequence[str],
    strict: bool = False,
    names: DataFrame | None = None,
) -> DataFrame:
    """Compute a gold table from silver facts, or from bronze facts and the `names` dimension."""
    match table:
        case GoldTable.TOTAL_BY_DISEASE:
            return totals.total_by_disease(facts, diseases, names)
        case GoldTable.BY_MUNICIPALITY_YEAR:
            return totals.cases_by_municipality_year(
                facts, names, strict, gather=names is None
            )
        case GoldTable.MONTHLY:
            return totals.cases_monthly(facts, names, strict, gather=names is None)
        case GoldTable.BY_MUNICIPALITY:
            return totals.cases_by_municipality(facts, names)
