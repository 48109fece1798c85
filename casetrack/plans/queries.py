"""Query entry points that run the layer jobs on a delivery directory.

Each runs its job in a new warehouse under the shared scratch directory and returns the stored data.
Single-layer queries apply the upstream layers' transformations without persisting those layers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from casetrack.delivery import Delivery
from casetrack.operators import totals
from casetrack.plans.bronze import (
    CleanedSource,
    describe_bronze,
    load_bronze,
    read_bronze,
)
from casetrack.plans.gold import publish_gold
from casetrack.plans.refresh import refresh
from casetrack.plans.report import Status
from casetrack.plans.silver import build_silver
from casetrack.plans.warehouse import MUNICIPALITY_TABLE, GoldTable, Warehouse
from casetrack.schema import DISEASE, TOTAL_CASES, Grain
from casetrack.session import create_literal_df
from casetrack.sources.scratch import scratch_path


def create_scratch_warehouse(delivery: Delivery) -> Warehouse:
    """Create an empty warehouse for the diseases in the delivery's registry."""
    return Warehouse(
        delivery.spark, scratch_path(delivery.spark, "warehouse"), delivery.diseases
    )


def bronze_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the municipality dimension, with trimmed codes and title-cased names."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_bronze(
        warehouse, Delivery(spark, data_dir), tables=[MUNICIPALITY_TABLE]
    ).require_success()
    return warehouse.bronze(MUNICIPALITY_TABLE).read()


def bronze_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each disease's annual source into a typed table, preserving the source columns."""
    return _load_bronze_facts(Delivery(spark, data_dir), Grain.ANNUAL)


def bronze_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each disease's monthly source into a typed table."""
    return _load_bronze_facts(Delivery(spark, data_dir), Grain.MONTHLY)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and list its columns, to show how source schemas differ and what silver drops."""
    delivery = Delivery(spark, data_dir)
    warehouse = create_scratch_warehouse(delivery)
    load_bronze(warehouse, delivery).require_success()
    return describe_bronze(warehouse)


def silver_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the annual tables to one schema with municipality names; missing counters are 0."""
    return _build_and_read_silver(Delivery(spark, data_dir), Grain.ANNUAL)


def silver_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add municipality names to the monthly rows and truncate keys to their stored widths."""
    return _build_and_read_silver(Delivery(spark, data_dir), Grain.MONTHLY)


def silver_monthly_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add municipality names to the monthly rows without truncating codes, years or months."""
    return _build_and_read_silver(Delivery(spark, data_dir), Grain.MONTHLY, strict=True)


def silver_annual_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build annual silver for diseases with all standard counters; report each disease's status."""
    delivery = Delivery(spark, data_dir)
    grain = Grain.ANNUAL
    warehouse = create_scratch_warehouse(delivery)
    report = build_silver(
        warehouse, CleanedSource(delivery), grains=[grain], strict=True
    )
    outcomes_by_table = {outcome.table: outcome for outcome in report}
    disease_outcomes = [
        (name, outcomes_by_table[grain.table_name(name)]) for name in warehouse.diseases
    ]
    summary_df = create_literal_df(
        spark,
        [
            (name, outcome.status, outcome.missing_columns, outcome.rows)
            for name, outcome in disease_outcomes
        ],
        "doenca string, status string, colunas_ausentes string, linhas bigint",
    )
    built_diseases = [
        name for name, outcome in disease_outcomes if outcome.status is Status.OK
    ]
    if not built_diseases:
        return summary_df.withColumn("casos_residencia", lit(None).cast("bigint"))
    resident_totals_df = totals.total_by_disease(
        warehouse.read_silver(grain, built_diseases), built_diseases
    ).select(DISEASE, coalesce(TOTAL_CASES, lit(0)).alias("casos_residencia"))
    return summary_df.join(resident_totals_df, DISEASE, "left")


def gold_total_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum resident cases per disease over the whole period."""
    return _build_and_read_gold(Delivery(spark, data_dir), GoldTable.TOTAL_BY_DISEASE)


def gold_cases_by_municipality_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum resident cases per municipality, year and disease, for the rankings."""
    return _build_and_read_gold(
        Delivery(spark, data_dir), GoldTable.BY_MUNICIPALITY_YEAR
    )


def gold_cases_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly series of resident cases per municipality and disease."""
    return _build_and_read_gold(Delivery(spark, data_dir), GoldTable.MONTHLY)


def gold_cases_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum resident cases per municipality and disease over all years."""
    return _build_and_read_gold(Delivery(spark, data_dir), GoldTable.BY_MUNICIPALITY)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze, silver and gold in one run, and report each table's row and case counts."""
    delivery = Delivery(spark, data_dir)
    report = refresh(create_scratch_warehouse(delivery), delivery)
    return report.to_frame(spark).select(
        "camada", "tabela", "status", "linhas", "casos"
    )


def _load_bronze_facts(delivery: Delivery, grain: Grain) -> DataFrame:
    warehouse = create_scratch_warehouse(delivery)
    tables = [grain.table_name(disease) for disease in warehouse.diseases]
    load_bronze(warehouse, delivery, tables=tables).require_success()
    return read_bronze(warehouse, grain, warehouse.diseases)


def _build_and_read_silver(
    delivery: Delivery, grain: Grain, strict: bool = False
) -> DataFrame:
    warehouse = create_scratch_warehouse(delivery)
    bronze_source = CleanedSource(delivery)
    build_silver(
        warehouse, bronze_source, grains=[grain], strict=strict
    ).require_success()
    return warehouse.silver(grain).read()


def _build_and_read_gold(delivery: Delivery, table: GoldTable) -> DataFrame:
    warehouse = create_scratch_warehouse(delivery)
    publish_gold(warehouse, delivery, tables=[table]).require_success()
    return warehouse.gold(table).read()
