"""Tests that compare each catalog query with its reference SQL, evaluated by DuckDB."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from casetrack.catalog import discover_queries
from casetrack.statements import get_query_sql
from tests.support import assert_matches_sql, plan_of

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
ORIGINAL_WRITE_PARQUET = DataFrameWriter.parquet


def assert_query_matches_sql(spark, name, folder):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=ORIGINAL_WRITE_PARQUET
    ) as write_spy:
        result = QUERIES[name](spark, str(folder))
    assert_matches_sql(result, get_query_sql(QUERIES[name]), folder)
    # A materialized result's plan is just a scan, so also check the DataFrames that were written.
    for plan in map(
        plan_of, [result, *(call.args[0]._df for call in write_spy.call_args_list)]
    ):
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, samples, name):
    assert_query_matches_sql(spark, name, samples / "sf0.001")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_dirty_skewed_data_in_non_utc_timezone(
    spark, configure, dirty_delivery, name
):
    configure({"spark.sql.session.timeZone": "America/Rio_Branco"})
    assert_query_matches_sql(spark, name, dirty_delivery)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_empty_input(spark, empty_delivery, name):
    zero_coefficients = [("idosos", 0.0), ("rural", 0.0)]
    expected = zero_coefficients if name == "fatality_model" else []
    assert QUERIES[name](spark, empty_delivery).collect() == expected
