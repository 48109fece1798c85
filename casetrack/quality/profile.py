"""Column profiles of raw tables, to show what the bronze rules will fill or truncate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    nanvl,
    posexplode,
    rint,
    when,
)
from pyspark.sql.types import DataType, NumericType

from casetrack.functions.numbers import sum_where
from casetrack.functions.text import quoted
from casetrack.operators.conform import union_tables
from casetrack.session import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with exact row, null and distinct counts.

    Numeric columns also get a min, a max, and counts of negative and fractional values. NaN is
    treated as null. Each column is read once, and only its distinct values are shuffled.
    """
    columns, frequency_dfs = [], []
    for name, df in tables.items():
        columns_by_type: dict[DataType, dict[int, str]] = {}
        for field in df.schema:
            columns_by_type.setdefault(field.dataType, {})[len(columns)] = field.name
            is_numeric = isinstance(field.dataType, NumericType)
            columns.append((len(columns), name, field.name, is_numeric))
        frequency_dfs += [
            _count_value_frequencies(df, dtype, names)
            for dtype, names in columns_by_type.items()
        ]
    spark = frequency_dfs[0].sparkSession
    columns_df = create_literal_df(
        spark, columns, "id int, tabela string, coluna string, numeric boolean"
    )

    numeric_value = col("number")
    stats_df = (
        union_tables(frequency_dfs)
        .groupBy("id")
        .agg(
            F.sum("count").alias("linhas"),
            sum_where(col("missing"), "count").alias("nulos"),
            count_if(~col("missing")).alias("distintos"),
            sum_where(numeric_value < 0, "count").alias("negativos"),
            sum_where(numeric_value != rint(numeric_value), "count").alias(
                "fracionarios"
            ),
            F.min(numeric_value).alias("minimo"),
            F.max(numeric_value).alias("maximo"),
        )
    )
    count_cols = ["linhas", "nulos", "distintos"]
    numeric_count_cols = ["negativos", "fracionarios"]
    return (
        columns_df.join(stats_df, "id", "left")
        .fillna(0, count_cols + numeric_count_cols)
        .withColumns(
            {name: when(col("numeric"), col(name)) for name in numeric_count_cols}
        )
        .drop("id", "numeric")
    )


def _count_value_frequencies(
    df: DataFrame, dtype: DataType, names_by_id: Mapping[int, str]
) -> DataFrame:
    """Count value frequencies in columns of one data type, comparing values in that type."""
    value_counts = (
        df.select(
            posexplode(array(*map(quoted, names_by_id.values()))).alias("i", "value")
        )
        .groupBy("i", "value")
        .count()
        .withColumn("id", expr(f"array({', '.join(map(str, names_by_id))})[i]"))
    )
    value = col("value")
    numeric_value = lit(None).cast("double")
    if isinstance(dtype, NumericType):
        value = numeric_value = nanvl(value.cast("double"), numeric_value)
    return value_counts.select(
        "id", "count", value.isNull().alias("missing"), numeric_value.alias("number")
    )
