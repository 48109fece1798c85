"""With a large dimension table, silver and gold are clustered by code to keep their files small."""

import re
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from casetrack.delivery import Delivery
from casetrack.operators import totals
from casetrack.operators.conform import with_names_for_storage, with_municipality_names
from casetrack.plans.bronze import CleanedSource, load_bronze
from casetrack.plans.refresh import recover, refresh, reload_disease
from casetrack.plans.silver import build_silver
from casetrack.plans.warehouse import MUNICIPALITY_TABLE, GoldTable, Warehouse
from casetrack.schema import CODE, KEY_WIDTHS, Grain
from casetrack.session import create_literal_df
from tests.support import plan_of, collect_row_counts


@pytest.fixture(autouse=True)
def as_if_many_codes(monkeypatch):
    monkeypatch.setattr("casetrack.operators.joins.DICTIONARY_BYTES", 0)
    monkeypatch.setattr("casetrack.operators.totals.GATHERED_ROWS", 0)


@pytest.fixture
def delivery(spark, dirty_delivery, monkeypatch):
    """Return a delivery in which no code is skewed enough to be split across partitions."""
    monkeypatch.setattr("casetrack.operators.joins.MIN_PART_ROWS", 100_000)
    return Delivery(spark, dirty_delivery)


def get_code_runs(table):
    """Return (disease, code, file) for each run of consecutive rows with the same code.

    Full-width codes are skipped because several codes may truncate to the same value.
    """
    return [
        (file.parent.name, code, file.name)
        for file in Path(table.path).glob("*/*.parquet")
        for code, _ in groupby(pq.ParquetFile(file).read([CODE])[CODE].to_pylist())
        if len(code) != KEY_WIDTHS[CODE]
    ]


def assert_one_run_per_code(runs):
    assert set(Counter((disease, code) for disease, code, _ in runs).values()) == {1}


def test_strict_monthly_silver_is_clustered_by_code(spark, delivery, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    grain = Grain.MONTHLY
    build_silver(
        warehouse, CleanedSource(delivery), grains=[grain], strict=True
    ).require_success()
    expected_df = with_municipality_names(delivery.cleaned(grain), delivery.names())
    assert collect_row_counts(warehouse.silver(grain).read()) == collect_row_counts(
        expected_df
    )
    assert_one_run_per_code(get_code_runs(warehouse.silver(grain)))


@pytest.mark.usefixtures("as_if_large")
def test_storage_name_join_preserves_counts_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr("casetrack.session.TASK_ROWS", 50)
    counts = [None, 0, 1, 15, 16, -1, -17, 2**63 - 1, -(2**63)]
    codes = ["hot"] * 6 + ["twice", "unlisted", "", None]
    rows = [
        (codes[n % 10], n, *(counts[(n + k) % 9] for k in range(20)))
        for n in range(1000)
    ]
    schema = ", ".join([f"{CODE} string", *(f"count_{k} bigint" for k in range(21))])
    facts_df = create_literal_df(spark, rows, schema)
    name_rows = [("hot", "A"), ("twice", "B"), ("twice", None), (None, "C")]
    names_df = create_literal_df(
        spark, name_rows, f"{CODE} string, nome_municipio string"
    )
    joined_df = with_names_for_storage(facts_df, names_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        with_municipality_names(facts_df, names_df)
    )
    partition_sizes = collect_row_counts(joined_df.select(spark_partition_id()))
    assert len(partition_sizes) > 8 and max(partition_sizes.values()) < 600


@pytest.mark.usefixtures("as_if_large")
def test_monthly_gold_shuffles_by_code_and_preaggregates_hot_key(spark):
    silver_df = spark.range(6000).selectExpr(
        f"CASE WHEN id < 4000 THEN 'hot' WHEN id < 5990 THEN rpad(id % 400, 11, 'x') END {CODE}",
        "if(id % 7 = 0, NULL, 'A') nome_municipio",
        "string(2020 + id % 5) ano",
        "string(1 + id % 12) mes",
        "'residencia' tipo_municipio",
        "id casos_mes",
        "'dengue' doenca",
    )
    clustered_df = totals.cases_monthly(silver_df, gather=True)
    assert re.search(rf"hashpartitioning\({CODE}#\d+, \d+\)", plan_of(clustered_df))
    assert collect_row_counts(clustered_df) == collect_row_counts(
        totals.cases_monthly(silver_df)
    )
    code_partitions = clustered_df.select(CODE, spark_partition_id()).collect()
    hot_partitions = {partition for code, partition in code_partitions if code == "hot"}
    assert {
        code for code, partition in code_partitions if partition in hot_partitions
    } == {"hot"}


def test_refresh_clusters_silver_and_gold_by_code(spark, delivery, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), ["dengue"])
    refresh(warehouse, delivery).require_success()
    gold = warehouse.gold(GoldTable.MONTHLY)
    facts_df = delivery.resident(Grain.MONTHLY).where("doenca = 'dengue'")
    assert collect_row_counts(gold.read()) == collect_row_counts(
        totals.cases_monthly(facts_df, delivery.names())
    )
    for table in (*map(warehouse.silver, Grain), gold):
        assert_one_run_per_code(get_code_runs(table))


def test_reloaded_disease_is_clustered_by_code(spark, delivery, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_bronze(warehouse, delivery, tables=[MUNICIPALITY_TABLE]).require_success()
    reload_disease(warehouse, delivery, "dengue").require_success()
    gold = warehouse.gold(GoldTable.BY_MUNICIPALITY_YEAR)
    facts_df = delivery.resident(Grain.ANNUAL).where("doenca = 'dengue'")
    expected_df = totals.cases_by_municipality_year(facts_df, delivery.names())
    assert collect_row_counts(gold.read()) == collect_row_counts(expected_df)
    # This table's files are sorted by year, so a code has several runs, all in the same file.
    assert_one_run_per_code(set(get_code_runs(gold)))


def test_recovery_clusters_silver_and_gold_by_code(spark, delivery, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), ["colera", "dengue"])
    load_bronze(warehouse, delivery, tables=["dengue_mensal"]).require_success()
    recover(warehouse, delivery).require_success()
    for table in (*map(warehouse.silver, Grain), warehouse.gold(GoldTable.MONTHLY)):
        assert_one_run_per_code(get_code_runs(table))
