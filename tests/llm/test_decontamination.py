"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction

from casetrack.llm import queries, sieve
from casetrack.llm.decontamination import drop_contaminated, find_contamination
from casetrack.session import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_rows, collect_row_counts


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(rows, items) -> list[tuple]:
    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids_by_ngram[words[start : start + size]] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                contaminated,
            )
        )
    return results


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def test_overlap_matches_reference_on_samples_and_edge_cases(spark, samples, tmp_path):
    item = " ".join(f"q{n}" for n in range(13))
    items = read_sample_rows(spark, samples / "sf0.001", "benchmark") + [
        *[(1000, item), (1000, item), (999, item.upper()), (1001, None), (1002, "?!")],
        *[
            (1003, "One"),
            (1004, "red fox"),
            (1005, "É é a b c d"),
            (None, generate_text(904, 20)),
        ],
        (1006, "la " * 20),
    ]
    extra_texts = [
        f"{item} {'w ' * 247}",
        f"{item} {'w ' * 248}",
        item.replace(" ", ",\n").upper(),
        item.removesuffix("q12"),
        "q12 red",
        f"fox {item.removeprefix('q0')}",
        "RED-fox red fox é é a b c d É é a b c d",
        "la " * 40,
    ]
    rows = (
        edge_case_rows()
        + read_sample_rows(spark, samples / "sf0.001")
        + list(enumerate(extra_texts, 500))
    )
    overlap_df = queries.benchmark_overlap(
        spark, write_tables(spark, tmp_path, rows, items)
    )
    assert_rows(overlap_df, reference_overlap(rows, items))


def test_overlap_with_saturated_prefilter_and_skewed_items(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(sieve, "MAX_CELLS", 1)
    items = [(n, generate_text(n, 30)) for n in range(40)]
    rows = [
        (n, f"{generate_text(-n, 50)} {apply_random_edits(items[n % 3][1], 1, n)}")
        for n in range(100, 200)
    ]
    overlap_df = queries.benchmark_overlap(
        spark, write_tables(spark, tmp_path, rows, items)
    )
    assert_rows(overlap_df, reference_overlap(rows, items))


def test_containment_threshold_limits_mismatched_shingles(spark):
    words = [f"q{n}" for n in range(13)]
    rows = [
        (i, " ".join(["x", *words[:i], "other", *words[i + 1 :]])) for i in range(13)
    ]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    result_df = find_contamination(
        documents_df, benchmark_df, containment=Fraction(7, 10)
    )
    edge_positions = (0, 1, 2, 10, 11, 12)
    assert_rows(
        result_df.select("doc_id", "n_hit"),
        [(n, 13 * (n in edge_positions)) for n in range(13)],
    )


def test_drops_only_contaminated_row_when_doc_id_is_duplicated(spark):
    documents_df = make_documents_df(spark, edge_case_rows())
    result_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, generate_text(902, 40))])
    )
    clean_rows = [row for row in edge_case_rows() if row[1] != generate_text(902, 130)]
    assert collect_row_counts(result_df) == collect_row_counts(
        make_documents_df(spark, clean_rows)
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_rows(
        result_df.select("n_words", "n_hit", "item_ids", "contaminated"),
        [(2, 0, [], False)],
    )
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
