"""Tests for the command-line interface."""

import pytest

from casetrack.catalog import discover_queries
from casetrack.cli import main
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_warehouse_commands_end_to_end(small_delivery, tmp_path, capsys):
    def run(command, *options):
        exit_code = main([command, str(tmp_path), *options, "--diseases", "dengue"])
        return exit_code, capsys.readouterr().out

    source_args = ("--delivery", small_delivery)
    exit_code, status_output = run("status")
    assert exit_code == 1 and "FALTA bronze.dengue_anual" in status_output
    assert run("resume", *source_args, "--last-year", "2019")[0] == 0
    assert "OK    bronze.dengue_anual 2 rows" in run("status")[1]
    assert "sexo_ignorado" in run("describe")[1]
    assert run("refresh", "silver")[0] == 0
    assert run("gold", "casos_por_municipio") == (
        0,
        "OK    gold.casos_por_municipio 1 rows\n",
    )
    assert "São Paulo" in run("sql", "SELECT * FROM gold_casos_por_municipio")[1]
    assert run("unused") == (0, "")
    assert run("recover", *source_args)[0] == 0
    assert run("reload", "dengue", *source_args)[0] == 0
    assert (
        "Rio De Janeiro"
        in run("dashboard", "table", "--year", "2020", "--state", "RJ")[1]
    )
    assert "superseded-" in run("unused")[1]
    assert "OK    gold.casos_mensais 4 rows" in run("publish", small_delivery)[1]


def test_query_command_writes_full_result(spark, small_delivery, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "monitored_disease_count", small_delivery, "--output", output])
        == 0
    )
    assert_rows(spark.read.parquet(output), [(11, 2)])


def test_stream_command_is_idempotent(spark, small_delivery, tmp_path):
    command = ["stream", "gold", small_delivery, str(tmp_path / "table")]
    assert main(command) == main([*command, "--output", str(tmp_path / "copy")]) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "copy")).groupBy().sum(), [(22,)])


def test_queries_command_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_refresh_without_source_reports_missing_jdbc_url(tmp_path, capsys, monkeypatch):
    monkeypatch.delenv("CASETRACK_JDBC_URL", raising=False)
    assert main(["refresh", str(tmp_path)]) == 1
    assert "CASETRACK_JDBC_URL is not set" in capsys.readouterr().err
