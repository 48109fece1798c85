"""Tests for task sizing and job output, including in sessions not configured by the library."""

import re
from contextlib import ExitStack
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from casetrack.dashboard.cards import aggregate_all_totals
from casetrack.delivery import Delivery
from casetrack.models.queries import smoothed_risk_model
from casetrack.operators.conform import with_municipality_names
from casetrack.plans.bronze import CleanedSource
from casetrack.plans.gold import build_gold
from casetrack.plans.silver import build_silver
from casetrack.plans.warehouse import GoldTable, Warehouse
from casetrack.quality.queries import monthly_quarantine
from casetrack.revisions.merge import CurrentCounts
from casetrack.schema import Grain
from casetrack.session import configured
from casetrack.sources.table import Table
from tests.support import assert_rows, plan_of, collect_row_counts

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the DataFrame, path and session config of each Parquet write, in order."""
    calls = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        calls.append(
            SimpleNamespace(rows=writer._df, path=path, settings=spark.conf.getAll)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return calls


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, configure, writes, tmp_path
):
    configure({MAX_CONCURRENT_WRITERS_KEY: "0"})
    table = Table(spark, f"{tmp_path}/table", "part")
    table.replace(spark.range(100).selectExpr("id", "string(id % 11) AS part"))
    assert int(writes[0].settings[MAX_CONCURRENT_WRITERS_KEY]) > 11
    assert (
        spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
        and table.read().count() == 100
    )


def test_config_is_restored_after_last_overlapping_context_exits(spark, configure):
    configure({MAX_CONCURRENT_WRITERS_KEY: "0"})
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(configured(spark, {MAX_CONCURRENT_WRITERS_KEY: "5"}))
        first.close()
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "5"
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


@pytest.mark.usefixtures("as_if_large")
def test_name_join_uses_sort_merge_only_when_build_side_is_too_large(
    spark, dirty_delivery, monkeypatch
):
    delivery = Delivery(spark, dirty_delivery)
    hash_join_df = with_municipality_names(
        delivery.cleaned(Grain.MONTHLY), delivery.names()
    )
    assert "ShuffledHashJoin" in plan_of(hash_join_df) and "Sort" not in plan_of(
        hash_join_df
    )
    monkeypatch.setattr("casetrack.operators.joins.HASHED_PARTITION_BYTES", 1)
    sort_merge_df = with_municipality_names(
        delivery.cleaned(Grain.MONTHLY), delivery.names()
    )
    assert "SortMergeJoin" in plan_of(sort_merge_df) and collect_row_counts(
        hash_join_df
    ) == collect_row_counts(sort_merge_df)


def test_monthly_gold_shuffle_partitions_scale_with_silver_size(
    spark, dirty_delivery, writes, monkeypatch, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    build_silver(
        warehouse,
        CleanedSource(Delivery(spark, dirty_delivery)),
        grains=[Grain.MONTHLY],
    )
    row_count = warehouse.silver(Grain.MONTHLY).read().count()
    monkeypatch.setattr("casetrack.session.TASK_ROWS", row_count // 20)
    build_gold(warehouse, [GoldTable.MONTHLY]).require_success()
    settings = writes[-1].settings
    assert int(settings[PARTITIONS]) >= 20 and int(settings[SPLIT_BYTES]) <= 4 * 2**20
    assert spark.conf.get(PARTITIONS) == "8"


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    Table(spark, f"{tmp_path}/table").replace(spark.range(10, numPartitions=1))
    (file,) = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_current_counts_shuffle_partitions_scale_with_input_size(
    spark, dirty_delivery, writes, monkeypatch, tmp_path
):
    monthly_df = Delivery(spark, dirty_delivery).cleaned(Grain.MONTHLY)
    monkeypatch.setattr("casetrack.session.TASK_ROWS", monthly_df.count() // 20)
    CurrentCounts(spark, f"{tmp_path}/counts").load(monthly_df)
    settings = writes[0].settings
    assert int(settings[PARTITIONS]) >= 20 and int(settings[SPLIT_BYTES]) <= 4 * 2**20
    assert spark.conf.get(PARTITIONS) == "8"


def test_all_totals_shuffles_by_code_once_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr("casetrack.session.TASK_ROWS", 100)
    cases_df = spark.range(500).selectExpr(
        "string(id DIV 2) AS codigo_municipio",
        "'SP' AS uf",
        "'Sudeste' AS regiao",
        "'dengue' AS doenca",
        "string(2020 + id % 2) AS ano",
        "id % 2 * 3 AS casos_ano",
    )
    totals_df = aggregate_all_totals(cases_df)
    partition_counts = re.findall(
        r"hashpartitioning\(codigo_municipio[^)]*, (\d+)\)", plan_of(totals_df)
    )
    assert partition_counts == ["20"]
    year_totals = {"2020": (0, 0), "2021": (750, 250), "TODOS": (750, 250)}
    keys = product(("dengue", "TODOS"), year_totals, ("SP", "Sudeste", "BR"))
    assert_rows(
        totals_df,
        [(disease, year, area, *year_totals[year]) for disease, year, area in keys],
    )


def test_risk_model_writes_one_double_column_per_area_without_disease_shuffle(
    spark, dirty_delivery, writes
):
    smoothed_risk_model(spark, dirty_delivery)
    per_area_dfs = [
        write.rows for write in writes if "codigo_municipio" in write.rows.columns
    ]
    assert sum(df.schema.simpleString().count("double") for df in per_area_dfs) == 1
    assert not any("hashpartitioning(doenca" in plan_of(df) for df in per_area_dfs)


def test_accepted_and_quarantined_rows_are_partitioned_without_sort(
    spark, configure, dirty_delivery, writes
):
    configure({MAX_CONCURRENT_WRITERS_KEY: "0"})
    monthly_quarantine(spark, dirty_delivery)
    assert int(writes[0].settings[MAX_CONCURRENT_WRITERS_KEY]) > 2
