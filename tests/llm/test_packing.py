"""Tests for sequence packing against a per-piece reference, and for the document round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from casetrack.llm import queries
from casetrack.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import assert_rows, collect_row_counts


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.PACKING_VOCABULARY}"
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_vocabulary(spark, queries.PACKING_VOCABULARY)


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Pack the pieces one at a time and return the sorted sequence lengths."""
    large_pieces = sorted(n for n in lengths if 3 * n > capacity)
    sequence_lengths = []
    while large_pieces:
        sequence_lengths.append(large_pieces.pop())
        if fitting := [n for n in large_pieces if n + sequence_lengths[-1] <= capacity]:
            large_pieces.remove(fitting[-1])
            sequence_lengths[-1] += fitting[-1]
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [used for used in sequence_lengths if used + n <= capacity]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += n
        else:
            sequence_lengths.append(n)
    return sorted(sequence_lengths)


@pytest.mark.parametrize("seed", range(40))
def test_histogram_plan_matches_reference_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 3, 12, 50, 300])
    lengths = [
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randrange(400))
    ]
    sequence_lengths = Counter()
    ranks = defaultdict(list)
    for placement in plan_packing(Counter(lengths), capacity):
        for index in range(placement.pieces):
            sequence = placement.first_sequence + index // placement.each
            assert (
                sequence_lengths[sequence]
                == placement.offset + index % placement.each * placement.length
            )
            sequence_lengths[sequence] += placement.length
            ranks[placement.length].append(placement.first_rank + index)
    assert sorted(sequence_lengths.values()) == reference_sequence_lengths(
        lengths, capacity
    )
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {n: rng.randrange(10**11) // n for n in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 20_000


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError):
        plan_packing({9: 1}, 8)


def test_packs_edge_cases_and_skewed_lengths_without_loss_or_gaps(
    spark, tmp_path, ids_of
):
    rows = edge_case_rows() + [
        (n, generate_text(n, 5 * n if n % 3 else 0)) for n in range(150)
    ]
    packed = queries.packed_pieces(spark, write_tables(spark, tmp_path, rows))
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece.tobytes()))
        for doc_id, text in rows
        for ids in [np.array(ids_of(text), "<u4")]
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    assert_rows(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequence_lengths = Counter()
    for row in sorted(packed.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths.values()) == reference_sequence_lengths(
        [piece[3] for piece in expected], 2048
    )


def test_sequences_round_trip_to_documents(spark, vocabulary, ids_of):
    rows = [(n, generate_text(n, n % 17)) for n in range(60)]
    packed = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), vocabulary, 100, 0), 100
    )
    ids_by_doc = {}
    for row in assemble_sequences(packed).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        ids_by_doc |= {
            doc_id: piece.tolist() for doc_id, piece in zip(row.doc_ids, pieces)
        }
    assert ids_by_doc == {doc_id: ids_of(text) for doc_id, text in rows}
    repacked = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows, 5), vocabulary, 100, 0), 100
    )
    assert (
        collect_row_counts(repacked)
        == collect_row_counts(packed)
        == collect_row_counts(pack_pieces(packed, 100))
    )


def test_empty_input(spark, vocabulary):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), vocabulary, 8, 0), 8
        ).collect()
        == []
    )


def test_partitions_are_balanced_and_bounded_with_skewed_lengths(spark, monkeypatch):
    monkeypatch.setattr("casetrack.llm.packing.LANE_TOKENS", 50_000)
    length_expr = "if(id % 3 = 0, id % 100 + 1, 100) AS length"
    pieces = spark.range(12_000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    packed = (
        pack_pieces(pieces, 100)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    tokens_per_task = packed.groupby("task").length.sum()
    assert (
        len(packed) == 12_000
        and 40_000 < tokens_per_task.min()
        and tokens_per_task.max() < 60_000
    )
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == packed.offset + packed.length
    ).all() and end_offsets.max() == 100
