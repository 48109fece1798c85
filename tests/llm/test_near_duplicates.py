"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id

from casetrack.llm import near_duplicates, queries
from casetrack.llm.near_duplicates import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_rows, collect_row_counts


def get_shingles(text: str | None, config: SimilarityConfig) -> set:
    words = tuple((text or "").encode().lower().split())
    count = max(len(words) - config.words + 1, bool(words))
    return {words[start : start + config.words] for start in range(count)}


def brute_force_similar_pairs(rows, config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [
        (doc_id, get_shingles(text, config))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return [
        (a, b, overlap / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if (overlap := len(x & y)) and overlap >= config.similarity * len(x | y)
    ]


def brute_force_clusters(rows, config: SimilarityConfig) -> list[tuple]:
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b, _ in brute_force_similar_pairs(rows, config):
        merged = clusters[a] | clusters[b]
        clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(get_shingles(text, config)), min(clusters[doc_id]))
        for doc_id, text in rows
    ]


def test_clusters_match_reference_on_samples_edge_cases_and_threshold(
    spark, samples, tmp_path
):
    def make_sequence(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    extra_texts = [
        make_sequence("a", 20),
        make_sequence("a", 23),
        make_sequence("b", 19),
        make_sequence("b", 23),
    ]
    extra_texts += [
        "ONE",
        "one\n",
        "É",
        "é",
        "x y",
        "x  Y",
        "x y x",
        "la " * 9,
        "la " * 4,
        "la " * 3,
    ]
    extra_texts += [generate_text(903, 141), generate_text(904, 150)]
    rows = (
        edge_case_rows()
        + read_sample_rows(spark, samples / "sf0.001")
        + list(enumerate(extra_texts, 500))
    )
    clusters_df = queries.near_duplicates(spark, write_tables(spark, tmp_path, rows))
    assert_rows(clusters_df, brute_force_clusters(rows, queries.NEAR_DUPLICATE_CONFIG))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(1, Fraction(3, 5))],
    ids=["5", "1"],
)
def test_transitive_and_dense_clusters_near_threshold_and_across_bands(
    spark, monkeypatch, likeness
):
    monkeypatch.setattr(near_duplicates, "PART_BYTES", 5_000)
    rng, texts = random.Random(likeness.words), []
    for num_words in (12, 20, 36, 66, 70, 130, 258):
        variants = [generate_text(num_words, num_words)]
        for seed in range(45):
            num_edits = rng.randint(1, 1 + num_words // (4 * likeness.words**2))
            variants.append(apply_random_edits(rng.choice(variants), num_edits, seed))
        texts += variants
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(300)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), likeness)
    assert_rows(clusters_df, brute_force_clusters(rows, likeness))

    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    exact_pairs = [
        (first_ids[text], doc_id, 1.0)
        for doc_id, text in rows
        if first_ids[text] != doc_id
    ]
    similar_pairs = brute_force_similar_pairs(
        [row for row in rows if first_ids[row[1]] == row[0]], likeness
    )
    assert_rows(
        find_similar_pairs(make_documents_df(spark, rows), likeness),
        exact_pairs + similar_pairs,
    )


@pytest.mark.usefixtures("as_if_large")
def test_link_counts_include_all_exact_duplicate_pairs(spark):
    base_text = generate_text(5, 150)
    texts = (
        [base_text] * 120
        + [apply_random_edits(base_text, 1 + n % 4, n) for n in range(30)] * 2
        + [base_text.upper()]
    )
    rows = [
        *enumerate(texts),
        (0, " "),
        (500, " "),
        (None, base_text),
        *edge_case_rows(),
    ]
    indexed_rows = [
        (n, text) for n, (doc_id, text) in enumerate(rows) if doc_id is not None
    ]
    degrees = Counter(
        node
        for *pair, _ in brute_force_similar_pairs(indexed_rows, SimilarityConfig())
        for node in pair
    )
    expected = [(doc_id, degrees[n]) for n, (doc_id, _) in enumerate(rows)]
    assert_rows(count_links(make_documents_df(spark, rows)), expected)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    base_text = generate_text(5, 150)
    cluster_rows = [
        (n, apply_random_edits(base_text, 1 + n % 2, n) if n % 3 else base_text)
        for n in range(10, 1500)
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, cluster_rows + edge_case_rows())
    )
    assert collect_row_counts(deduped_df) == collect_row_counts(
        make_documents_df(spark, [cluster_rows[0], *set(edge_case_rows())])
    )
    assert sum(pair_counts) < 2 * len(cluster_rows)


def test_large_cluster_missed_by_pivots_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    empty_pairs_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    monkeypatch.setattr(
        near_duplicates, "_pairs_with_pivots", lambda *_: empty_pairs_df
    )
    base_text = generate_text(5, 150)
    cluster_rows = [(n, apply_random_edits(base_text, 1, n)) for n in range(600)]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, cluster_rows))
    assert_rows(clusters_df, brute_force_clusters(cluster_rows, SimilarityConfig()))
    assert sum(pair_counts) < 10 * len(cluster_rows)


@pytest.mark.usefixtures("as_if_large")
def test_single_pivot_comparisons_are_balanced_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    text_col = concat_ws(" ", lit(generate_text(5, 80)), "id").alias("text")
    nodes_df = spark.range(801).select(
        col("id").alias("node"), col("id").alias("doc_id"), text_col
    )
    pivot_pairs_df = spark.range(800).selectExpr("id AS a", "greatest(id, 800) AS b")
    links_df = near_duplicates._verified(pivot_pairs_df, nodes_df, SimilarityConfig())
    partition_sizes = Counter(links_df.select(spark_partition_id()).collect())
    assert sum(partition_sizes.values()) == 800 and max(partition_sizes.values()) < 300


def test_handles_empty_input_and_rejects_zero_similarity(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert count_links(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(similarity=Fraction(0))
