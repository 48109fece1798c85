"""Public export of annual totals, with small-cell suppression to protect patient privacy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casetrack.schema import ANNUAL_CASES, CODE, DISEASE, NAME, REGION, STATE, YEAR
from casetrack.sources.csv_files import read_csv, write_csv

SUPPRESSION_THRESHOLD = 5

EXPORT_SCHEMA = (
    "codigo_municipio string, nome_municipio string, uf string, regiao string, ano string, "
    "doenca string, casos_ano bigint, suprimido boolean"
)


def export_public(geo_cases: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, partitioned by disease, suppressing counts of 1 to 4."""
    is_suppressed = col(ANNUAL_CASES).between(1, SUPPRESSION_THRESHOLD - 1)
    masked_count = when(~is_suppressed, col(ANNUAL_CASES)).alias(ANNUAL_CASES)
    key_cols = [CODE, NAME, STATE, REGION, YEAR, DISEASE]
    write_csv(
        geo_cases.select(*key_cols, masked_count, is_suppressed.alias("suprimido")),
        path,
        DISEASE,
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files written by `export_public`."""
    return read_csv(spark, path, EXPORT_SCHEMA)
