"""Storage layout of the bronze, silver and gold tables."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casetrack.errors import CasetrackError, MissingTableError
from casetrack.operators.conform import union_tables
from casetrack.schema import (
    ANNUAL_CASES,
    DISEASE,
    DISEASES,
    MONTHLY_CASES,
    TOTAL_CASES,
    Grain,
)
from casetrack.sources.table import Table

MUNICIPALITY_TABLE = "municipio"


class Layer(StrEnum):
    """Medallion layers, in build order."""

    BRONZE = "bronze"
    SILVER = "silver"
    GOLD = "gold"


class GoldTable(StrEnum):
    """Gold tables. Each value is the table's name in storage."""

    TOTAL_BY_DISEASE = "kpi_total_por_doenca"
    BY_MUNICIPALITY_YEAR = "casos_por_municipio_ano"
    MONTHLY = "casos_mensais"
    BY_MUNICIPALITY = "casos_por_municipio"

    @property
    def grain(self) -> Grain:
        """Grain of the silver table that this table is aggregated from."""
        return Grain.MONTHLY if self is GoldTable.MONTHLY else Grain.ANNUAL

    @property
    def cases(self) -> str:
        """Name of the column that holds the aggregated case count."""
        columns = {
            GoldTable.BY_MUNICIPALITY_YEAR: ANNUAL_CASES,
            GoldTable.MONTHLY: MONTHLY_CASES,
        }
        return columns.get(self, TOTAL_CASES)


class Warehouse:
    """Access to the tables stored under one root path.

    Bronze has one table per disease and grain, because their schemas differ. Silver has one table
    per grain. Silver and gold tables are partitioned by disease. Jobs process only `diseases`;
    silver and gold partitions of other diseases are preserved unless `drop_others` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        diseases: Sequence[str] = DISEASES,
        drop_others: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.diseases = tuple(diseases)
        self.drop_others = drop_others

    def extracts(self) -> Table:
        """Return the staging table for bronze facts.

        It is partitioned by disease so that a single write can populate several bronze tables.
        """
        return Table(self.spark, f"{self.root}/{Layer.BRONZE}/extracts", DISEASE)

    def bronze_names(self) -> list[str]:
        """Return the names of all bronze tables produced by a full load."""
        fact_tables = [
            grain.table_name(disease) for disease in self.diseases for grain in Grain
        ]
        return [MUNICIPALITY_TABLE, *fact_tables]

    def bronze(self, name: str) -> Table:
        """Return the bronze table with the given name."""
        return Table(self.spark, f"{self.root}/{Layer.BRONZE}/{name}")

    def silver(self, grain: Grain) -> Table:
        """Return the silver table for the given grain."""
        return Table(self.spark, f"{self.root}/{Layer.SILVER}/{grain}", DISEASE)

    def gold(self, table: GoldTable) -> Table:
        """Return the given gold table."""
        return Table(self.spark, f"{self.root}/{Layer.GOLD}/{table}", DISEASE)

    def store(self, table: Table, df: DataFrame, diseases: Sequence[str]) -> None:
        """Overwrite the partitions for `diseases` in a silver or gold table with `df`."""
        table.finish_swap()
        other_partitions = set(table.partitions()) - set(diseases)
        partitions_to_drop = (
            other_partitions - set(self.diseases) if self.drop_others else set()
        )
        if other_partitions == partitions_to_drop:
            table.replace(df, diseases)
        else:
            table.replace_partitions(df, [*diseases, *partitions_to_drop])

    def read_silver(self, grain: Grain, diseases: Sequence[str]) -> DataFrame:
        """Read the silver rows for `diseases`. Raise `MissingTableError` if any was never built."""
        table = self.silver(grain)
        if missing := sorted(set(diseases) - set(table.partitions())):
            raise MissingTableError(
                f"{table.path} was never built for {', '.join(missing)}"
            )
        return table.read(diseases)

    def tables(self) -> dict[str, Table]:
        """Return all tables produced by a full refresh, keyed by `<layer>_<table>`."""
        layers = {
            Layer.BRONZE: map(self.bronze, self.bronze_names()),
            Layer.SILVER: map(self.silver, Grain),
            Layer.GOLD: map(self.gold, GoldTable),
        }
        return {
            f"{layer}_{t.name}": t for layer, tables in layers.items() for t in tables
        }

    def create_views(self) -> None:
        """Register each published table's current snapshot as the temp view `<layer>_<table>`."""
        for name, table in self.tables().items():
            if table.receipt():
                table.read().createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List directories of superseded data and incomplete writes.

        They are safe to delete once no job is running.
        """
        tables = [self.extracts(), *self.tables().values()]
        return [folder for table in tables for folder in table.unused_folders()]


class StoredBronze:
    """Source that reads a warehouse's bronze layer as input to the silver build."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def municipalities(self) -> DataFrame:
        """Read the bronze municipality dimension."""
        return self.warehouse.bronze(MUNICIPALITY_TABLE).read()

    def scan_of(self, grain: Grain, disease: str) -> str:
        """Return a grouping key so that tables with the same schema share a scan.

        A table that cannot be opened gets a unique key, which isolates its failure.
        """
        name = grain.table_name(disease)
        try:
            return self.warehouse.bronze(name).published().schema.simpleString()
        except CasetrackError:
            return name

    def facts(self, grain: Grain, diseases: Sequence[str]) -> DataFrame:
        """Union the bronze tables of diseases that share a scan, adding a `doenca` column."""
        tables = {
            name: self.warehouse.bronze(grain.table_name(name)) for name in diseases
        }
        return union_tables(
            t.read().select(lit(name).alias(DISEASE), "*") for name, t in tables.items()
        )
