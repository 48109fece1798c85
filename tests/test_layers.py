"""Tests for the bronze, silver and gold jobs on a hand-written delivery: output and error handling."""

import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casetrack.delivery import Delivery
from casetrack.errors import RunFailedError
from casetrack.plans.bronze import (
    CleanedSource,
    audit_bronze,
    load_bronze,
    resume_bronze,
)
from casetrack.plans.gold import build_gold, check_annual_totals, publish_gold
from casetrack.plans.refresh import rebuild, recover, refresh, reload_disease
from casetrack.plans.report import Status
from casetrack.plans.warehouse import GoldTable, Warehouse
from casetrack.schema import Grain, Period
from casetrack.sources.folder import FolderSource
from tests.deliveries import HOME, SMALL_DISEASES, SMALL_TABLES, write_small_delivery
from tests.support import assert_rows, collect_row_counts

EXPECTED_TOTALS = [("colera", None), ("dengue", 49), ("toxo_gestacional", 4)]
ANNUAL_GOLD_TABLES = {
    f"gold.{table}" for table in GoldTable if table.grain is Grain.ANNUAL
}
ONE_DENGUE_ROW = [("355030", "2020", HOME, 1)]


@pytest.fixture(scope="module")
def source(spark, small_delivery):
    return FolderSource(spark, small_delivery)


@pytest.fixture(scope="module")
def first_run(spark, source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("first"))
    return root, refresh(Warehouse(spark, root, SMALL_DISEASES), source)


@pytest.fixture
def empty(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), SMALL_DISEASES)


@pytest.fixture
def warehouse(first_run, empty):
    """Return an isolated, per-test copy of the refreshed warehouse."""
    shutil.copytree(first_run[0], empty.root)
    return empty


@pytest.fixture
def changed_source(spark, tmp_path):
    return lambda **tables: FolderSource(
        spark, write_small_delivery(tmp_path / "new", **tables)
    )


def totals(warehouse):
    return warehouse.gold(GoldTable.TOTAL_BY_DISEASE).read()


def tables_with_status(report, status):
    return {
        f"{entry.layer}.{entry.table}" for entry in report if entry.status is status
    }


def rewrite_source_table(source, table, transform):
    path = source.table_path(table)
    pq.write_table(transform(pq.read_table(path)), path)


def corrupt_table(table):
    # Simulate corruption by overwriting the data files with text.
    for file in Path(table.path).glob("*.parquet"):
        file.write_text("not a Parquet file")


def damage_a_page(table):
    # Simulate page corruption by changing one stored value and leaving the footer intact.
    (file,) = Path(table.path).glob("*.parquet")
    file.write_bytes(file.read_bytes().replace(b"355030", b"355031", 1))
    file.with_name(f".{file.name}.crc").unlink()


def lose_a_file(table):
    next(Path(table.path).glob("*.parquet")).unlink()


def get_file_mtimes(warehouse, layer=""):
    return {
        file: file.stat().st_mtime_ns for file in Path(warehouse.root, layer).rglob("*")
    }


def test_gold_tables_match_expected_totals(warehouse):
    assert_rows(totals(warehouse), EXPECTED_TOTALS)
    assert_rows(
        warehouse.gold(GoldTable.BY_MUNICIPALITY_YEAR).read(),
        [
            ("0", None, "2020", "dengue", 2),
            ("330455", "Rio De Janeiro", "2020", "dengue", 22),
            ("351510", "Embu-Guaçu", "2020", "dengue", 0),
            ("355030", "São Paulo", "2007", "dengue", 15),
            ("355030", "São Paulo", "2025", "dengue", 7),
            ("990000", None, "2020", "dengue", 3),
            ("251040", "Olho D'Água", "2020", "toxo_gestacional", 4),
        ],
    )
    assert_rows(
        warehouse.gold(GoldTable.MONTHLY).read(),
        [
            ("355030", "São Paulo", "2007", "01", "dengue", 6),
            ("355030", "São Paulo", "2007", "1", "dengue", 4),
            ("355030", "São Paulo", "2007", "12", "dengue", 5),
            ("990000", None, "2020", "0", "dengue", 3),
            ("251040", "Olho D'Água", "2020", "06", "toxo_gestacional", 4),
        ],
    )
    assert_rows(
        warehouse.gold(GoldTable.BY_MUNICIPALITY).read(),
        [
            ("330455", "Rio De Janeiro", "dengue", 22),
            ("355030", "São Paulo", "dengue", 22),
            ("990000", None, "dengue", 3),
            ("0", None, "dengue", 2),
            ("351510", "Embu-Guaçu", "dengue", 0),
            ("251040", "Olho D'Água", "toxo_gestacional", 4),
        ],
    )


def test_report_includes_row_and_case_counts_for_every_table(first_run):
    counts = {
        f"{entry.layer}.{entry.table}": (entry.rows, entry.cases)
        for entry in first_run[1]
    }
    assert len(tables_with_status(first_run[1], Status.OK)) == len(counts) == 7 + 6 + 4
    assert counts["bronze.municipio"] == (5, None)
    assert counts["bronze.dengue_anual"] == counts["silver.dengue_anual"] == (8, 149)
    assert counts["bronze.colera_mensal"] == counts["silver.colera_mensal"] == (0, None)
    assert counts["gold.kpi_total_por_doenca"] == (3, 53)


def test_bronze_preserves_source_schema_even_when_empty(warehouse):
    assert "sexo_ignorado" in warehouse.bronze("dengue_anual").read().columns
    assert (
        "sexo_masculino"
        not in warehouse.bronze("toxo_gestacional_anual").read().columns
    )
    empty_df, populated_df = (
        warehouse.bronze(f"{d}_mensal").read() for d in ("colera", "dengue")
    )
    assert empty_df.dtypes == populated_df.dtypes


def test_refresh_is_idempotent_and_readable_by_other_engines(
    spark, warehouse, source, first_run
):
    tables = warehouse.tables().values()
    rows_before = [collect_row_counts(table.read()) for table in tables]
    assert warehouse.unused_folders() == []
    assert refresh(warehouse, source) == first_run[1]
    assert len(warehouse.unused_folders()) == len(tables)
    for table, rows in zip(tables, rows_before):
        table_df = table.read()
        parquet_df = spark.read.parquet(table.path)
        duckdb_rel = duckdb.sql(f"FROM '{table.path}/**/*.parquet'").select(
            *table_df.columns
        )
        assert sorted(parquet_df.dtypes) == sorted(table_df.dtypes)
        assert (
            collect_row_counts(parquet_df.select(table_df.columns))
            == Counter(duckdb_rel.fetchall())
            == rows
        )


def test_publish_overwrites_rows_and_keeps_schema_of_empty_tables(
    spark, warehouse, small_delivery
):
    def snapshot_gold():
        dfs = [spark.read.parquet(warehouse.gold(table).path) for table in GoldTable]
        return [df.dtypes for df in dfs], [collect_row_counts(df) for df in dfs]

    dtypes, rows = snapshot_gold()
    publish_gold(
        warehouse, Delivery(spark, small_delivery), Period(1990, 1991)
    ).require_success()
    assert snapshot_gold() == (
        dtypes,
        [{(None, disease): 1 for disease in SMALL_DISEASES}, {}, {}, {}],
    )
    report = publish_gold(warehouse, Delivery(spark, small_delivery))
    assert snapshot_gold() == (dtypes, rows) and [entry.rows for entry in report] == [
        3,
        7,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("drop_others", "kept"), [(False, EXPECTED_TOTALS), (True, [("dengue", 49)])]
)
def test_single_disease_run_drops_others_only_when_requested(
    spark, warehouse, drop_others, kept
):
    rebuild(Warehouse(spark, warehouse.root, ["dengue"], drop_others)).require_success()
    assert_rows(totals(warehouse), kept)


def test_unknown_stage_or_disease_raises_before_writing(empty, source):
    with pytest.raises(ValueError, match="unknown stage"):
        refresh(empty, source, "platinum")
    with pytest.raises(ValueError, match="unknown stage"):
        rebuild(empty, "bronze")
    with pytest.raises(ValueError, match="gripe_anual"):
        reload_disease(empty, source, "gripe")
    assert not Path(empty.root).exists()


def test_stages_can_run_individually(empty, source):
    for stage in ("bronze", "silver", "gold"):
        assert {
            entry.layer for entry in refresh(empty, source, stage).require_success()
        } == {stage}
    assert_rows(totals(empty), EXPECTED_TOTALS)


def test_duplicate_dimension_key_inflates_totals_and_warns(
    warehouse, changed_source, caplog
):
    rows_with_duplicate = [*SMALL_TABLES["municipio"], ("330455", "RIO")]
    refresh(warehouse, changed_source(municipio=rows_with_duplicate)).require_success()
    assert dict(totals(warehouse).collect())["dengue"] == 49 + 22
    assert "1 codes are listed more than once" in caplog.text


def test_empty_source_clears_previously_loaded_rows(warehouse, changed_source):
    refresh(
        warehouse, changed_source(dengue_anual=[], notif_mensal=[])
    ).require_success()
    assert_rows(
        totals(warehouse), [("colera", None), ("dengue", None), ("toxo_gestacional", 4)]
    )
    assert warehouse.silver(Grain.MONTHLY).read().isEmpty()
    assert warehouse.gold(GoldTable.MONTHLY).read().isEmpty()


def test_missing_case_count_column_skips_only_downstream_tables(
    warehouse, changed_source
):
    source = changed_source(notif_mensal=SMALL_TABLES["notif_mensal"][:1])
    rewrite_source_table(
        source, "dengue_anual", lambda table: table.drop_columns("casos_ano")
    )
    report = refresh(warehouse, source)

    assert [(entry.table, entry.missing_columns) for entry in report.failures] == [
        ("dengue_anual", "casos_ano")
    ]
    assert tables_with_status(report, Status.SKIPPED) == ANNUAL_GOLD_TABLES
    assert warehouse.read_silver(Grain.ANNUAL, ["dengue"]).count() == 8
    assert warehouse.gold(GoldTable.MONTHLY).read().count() == 1
    assert_rows(totals(warehouse), EXPECTED_TOTALS)
    with pytest.raises(RunFailedError, match="casos_ano"):
        report.require_success()


def test_strict_mode_fails_source_with_missing_counter_column(warehouse):
    report = rebuild(warehouse, strict=True)
    assert tables_with_status(report, Status.FAILED) == {
        "silver.toxo_gestacional_anual"
    }
    assert tables_with_status(report, Status.SKIPPED) == ANNUAL_GOLD_TABLES
    assert warehouse.gold(GoldTable.MONTHLY).read().where("mes = '12.0'").count() == 1


def test_non_numeric_count_fails_only_the_affected_disease(warehouse, changed_source):
    source = changed_source()
    counts = pa.array(["muitos", *["1"] * 6])
    rewrite_source_table(
        source, "notif_mensal", lambda table: table.set_column(5, "casos_mes", counts)
    )
    report = refresh(warehouse, source)

    assert tables_with_status(report, Status.FAILED) == {"bronze.dengue_mensal"}
    assert "not a number" in report.failures[0].detail
    assert tables_with_status(report, Status.SKIPPED) == {
        "silver.dengue_mensal",
        "gold.casos_mensais",
    }
    assert warehouse.bronze("dengue_mensal").read().count() == 6
    assert warehouse.bronze("toxo_gestacional_mensal").read().first().casos_mes == 1


def test_rebuild_reports_corrupt_table_without_modifying_bronze(warehouse):
    corrupt_table(warehouse.bronze("dengue_mensal"))
    mtimes_before = get_file_mtimes(warehouse, "bronze")
    report = rebuild(warehouse)
    assert tables_with_status(report, Status.FAILED) == {"silver.dengue_mensal"}
    assert tables_with_status(report, Status.SKIPPED) == {"gold.casos_mensais"}
    assert get_file_mtimes(warehouse, "bronze") == mtimes_before


def test_missing_bronze_table_is_not_treated_as_empty(empty, source):
    load_bronze(empty, source, tables=set(empty.bronze_names()) - {"colera_anual"})
    assert tables_with_status(rebuild(empty, "silver"), Status.FAILED) == {
        "silver.colera_anual"
    }
    assert (
        tables_with_status(rebuild(empty, "gold"), Status.FAILED) == ANNUAL_GOLD_TABLES
    )


def test_audit_distinguishes_missing_empty_and_unreadable_tables(empty, source):
    load_bronze(empty, source, tables=set(empty.bronze_names()) - {"colera_anual"})
    corrupt_table(empty.bronze("dengue_anual"))
    # Simulate a corrupt JSON metadata file.
    next(Path(empty.bronze("municipio").path).rglob("*.json")).write_text("{")
    mtimes_before = get_file_mtimes(empty)

    assert {
        entry.table: (entry.status, entry.rows) for entry in audit_bronze(empty)
    } == {
        "municipio": (Status.FAILED, None),
        "colera_anual": (Status.MISSING, None),
        "colera_mensal": (Status.OK, 0),
        "dengue_anual": (Status.FAILED, None),
        "dengue_mensal": (Status.OK, 6),
        "toxo_gestacional_anual": (Status.OK, 1),
        "toxo_gestacional_mensal": (Status.OK, 1),
    }
    assert get_file_mtimes(empty) == mtimes_before


@pytest.mark.parametrize("harm", [damage_a_page, lose_a_file])
def test_corrupt_page_or_missing_file_is_detected_and_recovered(
    warehouse, source, harm
):
    harm(warehouse.bronze("dengue_mensal"))
    assert tables_with_status(audit_bronze(warehouse), Status.FAILED) == {
        "bronze.dengue_mensal"
    }
    report = recover(warehouse, source).require_success()
    assert "bronze.dengue_mensal" in tables_with_status(report, Status.OK)
    assert warehouse.bronze("dengue_mensal").verified_count() == 6


def test_resume_loads_only_incomplete_tables(empty, source, changed_source):
    load_bronze(empty, source, tables=["municipio", "dengue_anual", "colera_mensal"])
    corrupt_table(empty.bronze("municipio"))
    unpublished_df = CleanedSource(source).facts(Grain.MONTHLY, ["dengue"])
    empty.extracts().stage(unpublished_df)

    first_report = resume_bronze(empty, changed_source(dengue_anual=ONE_DENGUE_ROW))
    row_counts = {entry.table: entry.rows for entry in first_report}
    assert tables_with_status(first_report, Status.SKIPPED) == {"bronze.dengue_anual"}
    assert (
        row_counts["municipio"],
        row_counts["dengue_anual"],
        row_counts["dengue_mensal"],
    ) == (5, 8, 6)

    second_report = resume_bronze(empty, source)
    assert tables_with_status(second_report, Status.OK) == {"bronze.colera_mensal"}
    assert {entry.table: entry.rows for entry in second_report} == row_counts


@pytest.mark.parametrize(
    "finished", [[], ["municipio", "colera_anual", "dengue_mensal"]]
)
def test_recover_completes_interrupted_run(empty, source, finished):
    load_bronze(empty, source, tables=finished)
    recover(empty, source).require_success()
    assert_rows(totals(empty), EXPECTED_TOTALS)


def test_gold_tables_from_different_runs_fail_reconciliation(warehouse, changed_source):
    load_bronze(
        warehouse, changed_source(dengue_anual=ONE_DENGUE_ROW), tables=["dengue_anual"]
    )
    rebuild(warehouse, "silver")
    build_gold(warehouse, [GoldTable.BY_MUNICIPALITY])
    with pytest.raises(RunFailedError, match="disagree for dengue"):
        check_annual_totals(warehouse)


@pytest.mark.parametrize(("rows", "total"), [(ONE_DENGUE_ROW, 1), ([], None)])
def test_reload_disease_overwrites_only_its_partition(
    warehouse, changed_source, rows, total
):
    tables = [*map(warehouse.silver, Grain), *map(warehouse.gold, GoldTable)]
    files_before = [set(Path(table.path).rglob("*.parquet")) for table in tables]
    source = changed_source(dengue_anual=rows, toxo_gestacional_anual=[])
    reload_disease(warehouse, source, "dengue").require_success()

    assert_rows(
        totals(warehouse),
        [("colera", None), ("dengue", total), ("toxo_gestacional", 4)],
    )
    for table, old_files in zip(tables, files_before):
        changed_files = old_files ^ set(Path(table.path).rglob("*.parquet"))
        assert {file.parent.name for file in changed_files} == {"doenca=dengue"}
