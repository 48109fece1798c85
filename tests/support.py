"""Helpers for building test inputs and comparing Spark results with expected rows or DuckDB."""

import math
import random
from collections import Counter
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casetrack.session import create_literal_df


def random_texts(alphabet: str, count: int = 2000) -> list[str]:
    """Generate short random strings from an alphabet, using a fixed seed."""
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def monthly_cases(
    spark: SparkSession, series: Mapping[tuple[str, str], np.ndarray], first_year
):
    """Build a DataFrame of the nonzero monthly case counts.

    `series` maps (disease, municipality code) to counts starting in January of `first_year`.
    """
    rows = [
        (
            *key,
            first_year + month_index // 12,
            month_index % 12 + 1,
            int(counts[month_index]),
        )
        for key, counts in series.items()
        for month_index in np.flatnonzero(counts).tolist()
    ]
    schema = "doenca string, codigo_municipio string, ano int, mes int, casos bigint"
    return create_literal_df(spark, rows, schema)


def collect_row_counts(frame: DataFrame) -> Counter:
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in frame.collect())


def assert_rows(frame: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows([tuple(row) for row in frame.collect()], list(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows in any order, comparing floats to nine digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_is_close, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(frame: DataFrame, sql: str, data_dir) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = _strip_timezones(frame.toArrow())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
