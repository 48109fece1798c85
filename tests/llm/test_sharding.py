"""Tests for shard assignment against a global cumulative sum of record sizes."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list

from casetrack.llm import queries
from casetrack.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import assert_rows, collect_row_counts

ROWS = [(n * 7 % 500, generate_text(n, n % 90) if n % 50 else None) for n in range(500)]


def test_shard_boundaries_follow_cumulative_size(spark, tmp_path):
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text in ROWS)
    total_size = sum(len(t) + 8 for _, t in encoded)
    offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, text in encoded:
        size = len(text) + 8
        shard = (2 * offset + size) * 24 // (2 * total_size)
        expected.append(
            (doc_id, size, zlib.crc32(text), "bytes", shard, shard_counts[shard], None)
        )
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    sharded = queries.shard_assignment(spark, write_tables(spark, tmp_path, ROWS))
    assert_rows(sharded, expected)
    shard_sizes = [size for _, size in sharded.groupBy("shard").sum("size").collect()]
    assert max(abs(size - total_size / 24) for size in shard_sizes) <= max(
        row[1] for row in expected
    )


def test_edge_cases_and_skewed_id_get_contiguous_slots_and_preserve_columns(spark):
    documents = make_documents_df(spark, edge_case_rows() + [(7, "same " * 200)] * 400)
    sharded = assign_shards(documents, 5, record_size())
    assert sharded.columns == documents.columns
    assert collect_row_counts(sharded.drop("shard", "slot")) == collect_row_counts(
        documents.drop("shard", "slot")
    )
    for _, slots in sharded.groupBy("shard").agg(collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))
    assert sharded.where("doc_id = 7").select("shard").distinct().count() >= 3


def test_written_shards_are_sorted_by_doc_id(spark, tmp_path):
    write_shards(make_documents_df(spark, ROWS), str(tmp_path / "shards"), 4)
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [(row["doc_id"], row["text"]) for row in written_rows] == sorted(ROWS)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 3, record_size()).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0, record_size())
