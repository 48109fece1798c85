"""Source tables delivered as Parquet, with one `<table>.parquet` file or directory per table."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetrack.schema import DISEASE, Grain
from casetrack.session import run_concurrently
from casetrack.sources.files import HadoopFiles

MONTHLY_TABLE = "notif_mensal"
REVISION_TABLE = "revisao_mensal"

# Diseases with a dedicated annual table. The others share a combined table with a `doenca` column.
DEDICATED_ANNUAL_TABLES = {
    "dengue": "dengue_anual",
    "hepatites": "hepatites_anual",
    "toxo_gestacional": "toxo_gestacional_anual",
}
COMBINED_ANNUAL_TABLE = "outras_anual"
FACT_TABLES = (*DEDICATED_ANNUAL_TABLES.values(), COMBINED_ANNUAL_TABLE, MONTHLY_TABLE)

# Tables with a fixed schema. The annual tables' schemas vary and are inferred at run time.
DECLARED_SCHEMAS = {
    MONTHLY_TABLE: (
        "codigo_municipio string, ano string, mes string, tipo_municipio string, "
        "casos_mes double, casos_confirmados int, doenca string"
    ),
    REVISION_TABLE: (
        "id_revisao bigint, doenca string, codigo_municipio string, ano string, mes string, "
        "tipo_municipio string, operacao string, casos_mes bigint, "
        "emitido_em timestamp, recebido_em timestamp"
    ),
    "populacao": "codigo_municipio string, ano int, habitantes bigint",
    "populacao_faixa": "codigo_municipio string, ano int, faixa string, habitantes bigint",
    "divisa": "codigo_a string, codigo_b string",
    "estado": "codigo_uf string, uf string, regiao string",
    "doenca_registro": "doenca string, rotulo string, ordem bigint",
}

FILES_PER_BATCH = 1000


class FolderSource:
    """A reader for the raw tables in a delivery directory."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files_per_batch = files_per_batch

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(self.table_path(name))

    def registry(self) -> DataFrame:
        """Read the registry of monitored diseases: slug, label and load order."""
        return self._declared("doenca_registro")

    @cached_property
    def diseases(self) -> list[str]:
        """The slugs of the monitored diseases, in load order."""
        entries = sorted(self.registry().collect(), key=lambda entry: entry["ordem"])
        return [entry[DISEASE] for entry in entries]

    def states(self) -> DataFrame:
        """Read the 27 states: code prefix, abbreviation and region."""
        return self._declared("estado")

    def municipalities(self) -> DataFrame:
        """Read the municipality dimension: code, name, location and successor."""
        return self.table("municipio")

    def population(self) -> DataFrame:
        """Read population estimates by municipality and year."""
        return self._declared("populacao")

    def population_by_age(self) -> DataFrame:
        """Read population estimates by municipality, year and age band."""
        return self._declared("populacao_faixa")

    def borders(self) -> DataFrame:
        """Read the pairs of municipalities that share a border."""
        return self._declared("divisa")

    def revisions(self) -> DataFrame:
        """Read the feed of revisions to monthly counts."""
        return self._declared(REVISION_TABLE)

    def monthly(self) -> DataFrame:
        """Read the monthly facts for all diseases."""
        return self._declared(MONTHLY_TABLE)

    def annual_tables(self) -> list[DataFrame]:
        """Read every annual table, each with its own schema and a `doenca` column."""
        dedicated_readers = [
            partial(self.facts, Grain.ANNUAL, [disease])
            for disease in DEDICATED_ANNUAL_TABLES
        ]
        return run_concurrently(
            self.spark, [*dedicated_readers, partial(self.table, COMBINED_ANNUAL_TABLE)]
        )

    def scan_of(self, grain: Grain, disease: str) -> str:
        """Return the name of the table that holds a disease's facts."""
        if grain is Grain.MONTHLY:
            return MONTHLY_TABLE
        return DEDICATED_ANNUAL_TABLES.get(disease, COMBINED_ANNUAL_TABLE)

    def facts(self, grain: Grain, diseases: Sequence[str]) -> DataFrame:
        """Read the facts for diseases that share a table, with all source columns and `doenca`."""
        name = self.scan_of(grain, diseases[0])
        if name in DEDICATED_ANNUAL_TABLES.values():
            return self.table(name).withColumn(DISEASE, lit(diseases[0]))
        return self.table(name).where(col(DISEASE).isin(list(diseases)))

    def monthly_feed(self) -> DataFrame:
        """Read the monthly facts as a file stream."""
        return self._feed(MONTHLY_TABLE)

    def revision_feed(self) -> DataFrame:
        """Read the revisions as a file stream."""
        return self._feed(REVISION_TABLE)

    def _declared(self, name: str) -> DataFrame:
        return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
            self.table_path(name)
        )

    def _feed(self, name: str) -> DataFrame:
        path = self.table_path(name)
        if HadoopFiles(self.spark, path).is_file(path):
            # The file source requires a directory or a glob, so pass a single file as a glob.
            path = self.table_path("{" + name + "}")
        reader = self.spark.readStream.schema(DECLARED_SCHEMAS[name])
        # The default `maxFileAge` would skip files over a week older than the newest one seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(path)
