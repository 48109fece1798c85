"""Streaming results match batch results regardless of input splits, arrival order or restarts."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casetrack.delivery import Delivery
from casetrack.sources.folder import MONTHLY_TABLE, REVISION_TABLE
from casetrack.statements import get_query_sql
from casetrack.streaming import queries
from casetrack.streaming.follow import STREAMS, run_stream
from casetrack.streaming.revisions import CountStream
from tests.support import assert_matches_sql


def delete_last_commit(path):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(path).rglob("commits")
    last_commit = max(file.name for file in commits_dir.glob("[0-9]*"))
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_empty_feed_returns_empty_table_with_schema(
    spark, dirty_delivery, tmp_path, name
):
    feeds = [f"{table}.parquet" for table in (MONTHLY_TABLE, REVISION_TABLE)]
    shutil.copytree(
        dirty_delivery, tmp_path / "inbox", ignore=shutil.ignore_patterns(*feeds)
    )
    for feed in feeds:
        (tmp_path / "inbox" / feed).mkdir()
    result_df = run_stream(
        name, Delivery(spark, str(tmp_path / "inbox")), str(tmp_path / "output")
    )
    assert result_df.collect() == [] and len(result_df.columns) >= 5


def assert_incremental_run_recovers_from_crash(
    spark, dirty_delivery, tmp_path, name, table, query
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    shutil.copytree(
        dirty_delivery, input_dir, ignore=shutil.ignore_patterns(f"{table}.*")
    )
    feed_dir = input_dir / f"{table}.parquet"
    feed_dir.mkdir()
    rows = pq.read_table(Path(dirty_delivery, feed_dir.name))
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))

    def write_chunks_and_run(*chunk_ids):
        for chunk_id in chunk_ids:
            file = feed_dir / f"{chunk_id}.parquet"
            pq.write_table(rows.take(shuffled_indices[chunk_id::3]), file)
            # Backdate each file's modification time to a year before the previous file's.
            os.utime(file, (0, datetime(2025 - chunk_id, 1, 1).timestamp()))
        return run_stream(
            name, Delivery(spark, str(input_dir), files_per_batch=1), output_dir
        )

    assert not write_chunks_and_run(0, 1).isEmpty()
    delete_last_commit(output_dir)
    assert_matches_sql(write_chunks_and_run(2), get_query_sql(query), dirty_delivery)


def test_stream_with_trigger_interval_stays_active(spark, dirty_delivery, tmp_path):
    stream = CountStream(spark, str(tmp_path))
    query = stream.start(
        Delivery(spark, dirty_delivery).revision_feed(), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and not stream.read().isEmpty()
    finally:
        query.stop()
