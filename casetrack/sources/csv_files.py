"""CSV reader and writer for lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: str) -> None:
    """Write a DataFrame as CSV to a new directory, partitioned by `partition_by`."""
    writer = df.write.partitionBy(partition_by)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`. Strings consisting of a single space do not round-trip."""
    struct = StructType.fromDDL(schema)
    # The default `nullValue` is the empty string, which would also parse quoted empty fields as null.
    reader = spark.read.schema(struct).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=" "
    )
    return reader.csv(path).select(*struct.names)
