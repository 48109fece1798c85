"""Tests for table writes, merges, CSV files and the shared scratch directory."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from casetrack.errors import CasetrackError, MissingTableError
from casetrack.session import create_literal_df
from casetrack.sources.csv_files import read_csv, write_csv
from casetrack.sources.files import HadoopFiles
from casetrack.sources.merge_table import MergeTable, month_partition
from casetrack.sources.scratch import (
    keeping_only_the_result,
    materialize,
    repeat,
    scratch_path,
)
from casetrack.sources.table import Table
from tests.support import assert_rows, random_texts


@pytest.fixture
def counts(spark):
    return lambda *rows: create_literal_df(spark, rows, "ano string, n bigint")


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    value = when(col("id") < 50, col("id")).otherwise(raise_error("broken off"))
    return spark.range(99).select(lit("2020").alias("ano"), value.alias("n"))


def inject_rename_failure(call_number):
    """Return a patch that makes the nth rename (1-based) raise an OSError."""
    call_counter = count(1)
    original_move = HadoopFiles.move

    def flaky_move(files, source, target):
        if next(call_counter) == call_number:
            raise OSError("the store is away")
        original_move(files, source, target)

    return patch.object(HadoopFiles, "move", flaky_move)


def make_yearly_merge_table(spark, path, keys=("ano",)):
    return MergeTable(spark, str(path), keys, partition=month_partition(month=lit(1)))


def test_reading_unwritten_table_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("partition_by", [None, "ano"])
def test_replace_preserves_schema_even_when_empty(
    spark, tmp_path, counts, partition_by
):
    table = Table(spark, tmp_path.as_uri(), partition_by)
    for rows in ([("0201", 1), ("2015*/=% x", None)], [("2020", 2)], []):
        table.replace(counts(*rows))
        assert table.read().dtypes == counts().dtypes
        assert_rows(table.read(), rows)


def test_failed_write_or_rename_preserves_existing_data(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path))
    table.replace(counts(("2020", 1)))
    with pytest.raises(PySparkException, match="broken off"):
        table.replace(make_failing_df(spark))
    with pytest.raises(OSError), inject_rename_failure(2):
        table.replace(counts(("2020", 2)))
    assert_rows(spark.read.parquet(table.path), [("2020", 1)])


def test_replace_partitions_overwrites_only_listed_partitions(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path), "ano")
    table.replace(counts(("2019", 1), ("2020", 2), ("2021", 3)))
    table.replace_partitions(counts(("2020", 20)), ["2020", "2021"])
    assert_rows(table.read(), [("2019", 1), ("2020", 20)])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files = HadoopFiles(spark, str(tmp_path))
    files.create_text(str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text(str(tmp_path), "1.json", "second")
    assert files.read_text(f"{tmp_path}/1.json") == "first"


def test_merge_rewrites_only_affected_month_partition(spark, tmp_path):
    existing = [
        ("2020", "01", 1),
        ("2020", "1", 2),
        ("2020", "02", 3),
        ("IGN", None, 4),
    ]
    schema = "ano string, mes string, n bigint"
    table = MergeTable(spark, str(tmp_path), ["ano", "mes"])
    table.merge(create_literal_df(spark, existing, schema))
    files_before = set(tmp_path.rglob("*.parquet"))
    assert table.merge(create_literal_df(spark, [("2020", "02", 10)], schema)) == [
        "2020_2"
    ]
    changed_files = files_before ^ set(tmp_path.rglob("*.parquet"))
    assert [file.parent.name for file in changed_files] == ["particao=2020_2"] * 2
    parquet_df = spark.read.parquet(str(tmp_path)).drop("particao")
    assert_rows(parquet_df, [*existing[:2], ("2020", "02", 13), existing[3]])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_key_matching_is_null_safe(spark, configure, tmp_path, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    existing = [(2020, "x", None, 1), (2020, None, "x", 2), (2020, None, None, 4)]
    table = make_yearly_merge_table(spark, tmp_path, ["ano", "a", "b"])
    for rows in (existing, [(2020, "x", None, 10), (2020, "y", "y", 20)]):
        table.merge(
            create_literal_df(spark, rows, "ano int, a string, b string, n bigint")
        )
    assert_rows(
        table.read(), [(2020, "x", None, 11), *existing[1:], (2020, "y", "y", 20)]
    )


def test_merge_is_retryable_and_idempotent_per_batch(spark, tmp_path, counts):
    table = make_yearly_merge_table(spark, tmp_path)
    table.merge(counts(("2020", 1)), batch=0)
    with pytest.raises(PySparkException, match="broken off"):
        table.merge(make_failing_df(spark), batch=1)
    assert_rows(table.read(), [("2020", 1)])
    for _ in range(2):
        table.merge(counts(("2020", 10)), batch=1)
    assert_rows(table.read(), [("2020", 11)])


@pytest.mark.parametrize("failing_rename", [1, 3, 6, 7])
def test_merge_applies_exactly_once_after_rename_failure(
    spark, tmp_path, counts, failing_rename
):
    changes_df = counts(("2019", 1), ("2020", 10))
    make_yearly_merge_table(spark, tmp_path).merge(changes_df, batch=0)
    with pytest.raises(OSError), inject_rename_failure(failing_rename):
        make_yearly_merge_table(spark, tmp_path).merge(changes_df, batch=1)
    make_yearly_merge_table(spark, tmp_path).merge(changes_df, batch=1)
    assert_rows(
        make_yearly_merge_table(spark, tmp_path).read(), [("2019", 2), ("2020", 20)]
    )


def test_merge_cleans_up_only_its_own_stale_files(spark, tmp_path, counts):
    previous_run, table = (
        make_yearly_merge_table(spark, tmp_path / "sums") for _ in range(2)
    )
    previous_run.merge(counts(("2020", 1)))
    previous_files = {file.name for file in tmp_path.rglob("*.parquet")}
    for year in ["2019", "2020", "2020", "2020", "2020"]:
        table.merge(counts((year, 1)))
    assert_rows(table.read(), [("2019", 1), ("2020", 5)])
    remaining_files = {file.name for file in tmp_path.rglob("*.parquet")}
    assert (
        previous_files < remaining_files and len(remaining_files - previous_files) == 2
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    edge_cases = [
        text for text in random_texts('"",;\'\\\n\r\t #\0\ufeffa') if text != " "
    ]
    texts = [None, "", "007", "null", "é" * 50_000, *edge_cases]
    rows = [(text, index, "dengue") for index, text in enumerate(texts)]
    schema = "text string, n bigint, doenca string"
    path = str(tmp_path / "export")
    write_csv(create_literal_df(spark, rows, schema), path, "doenca")
    assert_rows(read_csv(spark, path, schema), rows)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with keeping_only_the_result(spark):
        step_df = materialize(outer_df.where("id > 0"))
        result_df = materialize(step_df.where("id < 2"))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (outer_df, step_df, result_df)
    ]
    assert [file.exists() for file in files] == [True, False, True]
    assert_rows(result_df, [(1,)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CasetrackError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_repeat_truncates_lineage_by_materializing(spark):
    result_df = repeat(lambda df: df.selectExpr("id * 2 AS id"), spark.range(1, 2), 12)
    assert result_df.inputFiles()
    assert_rows(result_df, [(4096,)])
