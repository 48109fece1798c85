"""Load, audit and resume the bronze layer: typed copies of the source tables."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from casetrack.errors import MissingTableError
from casetrack.operators.cleaning import (
    STRING_KEY_COLUMNS,
    clean_facts,
    clean_municipalities,
)
from casetrack.operators.conform import union_tables
from casetrack.plans.report import (
    TABLE_ERRORS,
    Outcome,
    Report,
    Status,
    count_by_disease,
    run_steps,
)
from casetrack.plans.warehouse import MUNICIPALITY_TABLE, Layer, StoredBronze, Warehouse
from casetrack.schema import (
    ANNUAL_CASES,
    COUNTERS,
    DEFAULT_PERIOD,
    DISEASE,
    MONTHLY_CASES,
    NAME,
    Grain,
    Period,
)
from casetrack.session import create_empty_df, create_literal_df
from casetrack.sources.base import Source, group_by_scan
from casetrack.sources.files import HadoopFiles
from casetrack.sources.table import CommitMetadata

_SILVER_INPUT_COLUMNS = {
    *STRING_KEY_COLUMNS,
    NAME,
    ANNUAL_CASES,
    MONTHLY_CASES,
    *COUNTERS,
}


class CleanedSource:
    """A source wrapper that applies the bronze cleaning rules on read."""

    def __init__(self, source: Source, period: Period = DEFAULT_PERIOD):
        self.source = source
        self.period = period

    def municipalities(self) -> DataFrame:
        """Return the municipality dimension with trimmed codes and title-cased names."""
        return clean_municipalities(self.source.municipalities())

    def scan_of(self, grain: Grain, disease: str) -> str:
        """Return the wrapped source's scan key, which groups diseases that are read together."""
        return self.source.scan_of(grain, disease)

    def facts(self, grain: Grain, diseases: Sequence[str]) -> DataFrame:
        """Return the typed fact rows within the configured period."""
        return clean_facts(self.source.facts(grain, diseases), self.period)


def load_bronze(
    warehouse: Warehouse,
    source: Source,
    period: Period = DEFAULT_PERIOD,
    tables: Collection[str] | None = None,
) -> Report:
    """Overwrite the given bronze tables (default: all). A table that fails is left unchanged."""
    requested_tables = set(warehouse.bronze_names() if tables is None else tables)
    if unknown_tables := requested_tables - set(warehouse.bronze_names()):
        raise ValueError(f"unknown bronze tables: {', '.join(sorted(unknown_tables))}")
    cleaned = CleanedSource(source, period)
    steps = []
    for grain in (Grain.MONTHLY, Grain.ANNUAL):
        diseases = [
            name
            for name in warehouse.diseases
            if grain.table_name(name) in requested_tables
        ]
        for group in group_by_scan(source, grain, diseases):
            steps.append(partial(_load_facts, warehouse, cleaned, grain, group))
    if MUNICIPALITY_TABLE in requested_tables:
        steps.append(partial(_load_municipalities, warehouse, cleaned))
    return run_steps(warehouse.spark, steps)


def audit_bronze(warehouse: Warehouse) -> Report:
    """Read and count every expected bronze table, and report any that are missing or corrupt."""

    def audit_table(name: str) -> list[Outcome]:
        try:
            return [
                Outcome(
                    Layer.BRONZE,
                    name,
                    Status.OK,
                    warehouse.bronze(name).verified_count(),
                )
            ]
        except MissingTableError:
            return [Outcome(Layer.BRONZE, name, Status.MISSING)]
        except TABLE_ERRORS as error:
            return [Outcome.failure(Layer.BRONZE, name, error)]

    return run_steps(
        warehouse.spark,
        [partial(audit_table, name) for name in warehouse.bronze_names()],
    )


def resume_bronze(
    warehouse: Warehouse, source: Source, period: Period = DEFAULT_PERIOD
) -> Report:
    """Resume an interrupted load: skip readable, non-empty tables and load the rest.

    A partially written table was never published, so the audit reports it as missing.
    """
    audit_report = audit_bronze(warehouse)
    skipped_report = Report(
        tuple(
            replace(outcome, status=Status.SKIPPED)
            for outcome in audit_report
            if outcome.rows
        )
    )
    pending_tables = [outcome.table for outcome in audit_report if not outcome.rows]
    return skipped_report + load_bronze(warehouse, source, period, pending_tables)


def read_bronze(
    warehouse: Warehouse, grain: Grain, diseases: Sequence[str]
) -> DataFrame:
    """Read the given diseases' bronze tables, unioned by column name and tagged with `doenca`."""
    bronze = StoredBronze(warehouse)
    return union_tables(
        bronze.facts(grain, group) for group in group_by_scan(bronze, grain, diseases)
    )


def describe_bronze(warehouse: Warehouse) -> DataFrame:
    """List the columns of every stored bronze table and whether each is propagated to silver."""
    metadata_by_table = {
        name: warehouse.bronze(name).receipt() for name in warehouse.bronze_names()
    }
    columns = [
        (name, field.name.lower(), field.dataType.simpleString())
        for name, metadata in metadata_by_table.items()
        if metadata
        for field in metadata.schema
    ]
    return create_literal_df(
        warehouse.spark,
        [
            (table, column, data_type, column in _SILVER_INPUT_COLUMNS)
            for table, column, data_type in columns
        ],
        "tabela string, coluna string, tipo string, chega_ao_silver boolean",
    )


def _load_municipalities(warehouse: Warehouse, cleaned: Source) -> list[Outcome]:
    table = warehouse.bronze(MUNICIPALITY_TABLE)
    try:
        df = cleaned.municipalities()
        staging_path = table.stage(df)
        row_count = warehouse.spark.read.schema(df.schema).parquet(staging_path).count()
        table.publish(staging_path, CommitMetadata(df.schema, row_count))
        return [Outcome(Layer.BRONZE, table.name, Status.OK, row_count)]
    except TABLE_ERRORS as error:
        return [Outcome.failure(Layer.BRONZE, table.name, error)]


def _load_facts(
    warehouse: Warehouse, cleaned: Source, grain: Grain, diseases: Sequence[str]
) -> list[Outcome]:
    try:
        return _write_facts(warehouse, grain, cleaned.facts(grain, diseases), diseases)
    except TABLE_ERRORS as error:
        if len(diseases) == 1:
            return [Outcome.failure(Layer.BRONZE, grain.table_name(diseases[0]), error)]
    # Retry per disease so that one disease's bad rows don't block others in the same source table.
    return [
        outcome
        for name in diseases
        for outcome in _load_facts(warehouse, cleaned, grain, [name])
    ]


def _write_facts(
    warehouse: Warehouse, grain: Grain, df: DataFrame, diseases: Sequence[str]
) -> list[Outcome]:
    """Stage the rows once, without a shuffle, and publish each disease partition as a table."""
    spark = warehouse.spark
    schema = df.drop(DISEASE).schema
    staging_path = warehouse.extracts().stage(df)
    staged_df = spark.read.schema(df.schema).parquet(staging_path)
    outcomes = count_by_disease(staged_df, Layer.BRONZE, grain, diseases)
    for disease, outcome in zip(diseases, outcomes):
        table = warehouse.bronze(outcome.table)
        partition_path = f"{staging_path}/{DISEASE}={disease}"
        partition_path = (
            partition_path
            if outcome.rows
            else table.stage(create_empty_df(spark, schema))
        )
        table.publish(partition_path, CommitMetadata(schema, outcome.rows))
    HadoopFiles(spark, staging_path).remove(staging_path)
    return outcomes
