"""Tests for repeated substring removal against a brute-force count of every window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from casetrack.llm import queries, suffixes
from casetrack.llm.frames import merge_spans
from casetrack.llm.repeats import remove_repeated_substrings
from casetrack.llm.suffixes import find_anchored_runs, find_duplicate_suffixes
from casetrack.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_rows, assert_same_rows


def reference_repeat_removal(rows, window: int) -> list[tuple]:
    """Return each row's id, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + window] for t in texts for pos in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                removed_mask[pos : pos + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], remaining)
        )
    return results


def assert_removal_matches_reference(spark, rows, window, **options):
    result_rows = remove_repeated_substrings(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (key, size, list(map(tuple, spans)), bytes(remaining))
        for key, size, spans, remaining in result_rows
    ]
    assert_same_rows(actual, reference_repeat_removal(rows, window))


def test_matches_reference_on_samples_edge_cases_and_window_boundaries(
    spark, samples, tmp_path
):
    ascii_text = generate_text(7, 400).encode("ascii", "ignore").decode()
    boundary_texts = [
        f"1{ascii_text[:399]}2",
        f"3{ascii_text[:399]}4",
        f"é{ascii_text[500:900]}é",
        f"©{ascii_text[500:900]}è",
        f"{ascii_text[1000:1400]}|{ascii_text[1000:1400]}",
        ascii_text[1500:1900],
        ascii_text[1500:1700],
        ascii_text[1700:1900],
        *("x" * 400, "y" * 401, "z" * 5_000, "from " * 81, "ab" * 200 + "a"),
    ]
    rows = (
        edge_case_rows()
        + read_sample_rows(spark, samples / "sf0.001")
        + list(enumerate(boundary_texts, 500))
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_repeat_removal(rows, 400)
    ]
    assert_rows(
        queries.repeated_passages(spark, write_tables(spark, tmp_path, rows)), expected
    )


def test_repartitioning_oversized_buckets_preserves_result(spark):
    passage = generate_text(1, 40)
    line = generate_text(2, 5)
    page = generate_text(3, 80)
    texts = [
        f"{generate_text(n, 30)} {[line, passage][n % 2]} {generate_text(-n, n % 9)}"
        for n in range(9, 99)
    ]
    texts += (
        [page] * 40
        + [apply_random_edits(page, 2, n) for n in range(40)]
        + ["-" * n for n in range(160)]
    )
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), 60, bucket_bytes=700
    )


def test_deduplicated_pieces_do_not_cause_null_key_skew(spark, monkeypatch):
    keys = set()

    def merge_spans_spy(spans):
        keys.update(row.row_id for row in spans.collect())
        return merge_spans(spans)

    monkeypatch.setattr("casetrack.llm.repeats.merge_spans", merge_spans_spy)
    texts = [apply_random_edits(generate_text(3, 80), 2, n) for n in range(20)] * 2
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), 60, bucket_bytes=200
    )
    assert keys == set(range(len(texts)))


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_with_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    assert_removal_matches_reference(spark, list(enumerate([*texts, "c"])), window)


@pytest.mark.parametrize("window, reach", [(5, 4), (12, 10), (20, 3), (9, 1)])
def test_anchored_runs_cover_each_window_once_and_miss_no_duplicates(
    monkeypatch, window, reach
):
    monkeypatch.setattr(suffixes, "CHUNK_WINDOWS", 50)
    rng = random.Random(reach)
    for _ in range(200):
        parts = ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(4)]
        texts = Texts.of(pa.array([part * rng.randrange(7) for part in parts]))
        anchors_by_window = {}
        anchor_counts = Counter()
        starts = []
        for runs in find_anchored_runs(texts, window, reach):
            for _, start, length, anchor, occurrences in zip(*runs):
                anchor_counts[anchor] += occurrences
                for pos in range(start, start + length - window + 1):
                    starts.append(pos)
                    anchors_by_window.setdefault(
                        texts.raw[pos : pos + window], []
                    ).append(anchor)
        text_bounds = zip(texts.bounds, texts.bounds[1:])
        assert starts == [
            pos for begin, end in text_bounds for pos in range(begin, end - window + 1)
        ]
        for anchors in anchors_by_window.values():
            assert len(set(anchors)) == 1 and (
                len(anchors) == 1 or anchor_counts[anchors[0]] > 1
            )


def test_duplicate_suffixes_are_sorted():
    text = "".join(random.Random(0).choices("ab", k=3_000)).encode()
    starts = np.arange(len(text) - 18)
    duplicate_starts = find_duplicate_suffixes(
        Texts.of(pa.array([text])), starts, np.zeros_like(starts), 19
    )
    window_counts = Counter(text[pos : pos + 19] for pos in starts)
    assert [text[pos : pos + 19] for pos in duplicate_starts] == sorted(
        w for w in window_counts.elements() if window_counts[w] > 1
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
