"""Test the sharded trie language model against a dict-based reference with the same smoothing."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyarrow import fs

from casetrack.llm import ngram_shards, queries
from casetrack.llm.elias_fano import EliasFano, encode
from casetrack.llm.language_model import LanguageModel, train_language_model
from casetrack.llm.ngram_trie import (
    PROBABILITIES,
    Trie,
    build_sections,
    quantize,
    write_sections,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_rows, random_texts

END_TOKEN = b" "


class ReferenceModel:
    def __init__(self, texts, order=3, discount=0.9):
        self.order = order
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def steps(self, text):
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            (tokens[max(0, n + 1 - self.order) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def chance(self, context, token):
        counts = self.after[context]
        total = self.totals.get(context, 0)
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        lower_order_prob = self.chance(context[1:], token)
        if not total:
            return lower_order_prob
        discounted_prob = (
            round_trip_probability((counts[token] - self.discount) / total)
            if counts[token]
            else 0
        )
        return min(
            1,
            discounted_prob
            + round_trip_probability(self.discount * len(counts) / total)
            * lower_order_prob,
        )

    def scores(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(token in self.after[()] for _, token in ngrams),
            float(sum(math.log10(self.chance((), token)) for _, token in ngrams)),
            float(sum(math.log10(self.chance(*ngram)) for ngram in ngrams)),
        )


def round_trip_probability(probability):
    return PROBABILITIES[quantize(probability)]


@pytest.mark.parametrize(
    "count, largest", [(1, 1), (1, 2**63), (90, 4), (900, 10**7), (9, 2**63)]
)
def test_elias_fano_round_trip_and_search(count, largest):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, largest, count))
    targets = np.concatenate([values, values // 3, values | 1, [0, 2**63 - 1]])
    encoded = EliasFano(encode(values))
    assert encoded[np.arange(count)].tolist() == values.tolist()
    assert (
        encoded.successor(targets).tolist() == np.searchsorted(values, targets).tolist()
    )
    assert (encoded.find(targets) >= 0).tolist() == np.isin(targets, values).tolist()
    assert (
        8 * len(encode(values))
        <= count * (2.1 + max(0, math.log2(largest / count))) + 400
    )


def test_one_byte_quantization_error_is_within_ten_percent():
    exact = np.logspace(-7, 0, 500)
    np.testing.assert_allclose(round_trip_probability(exact), exact, rtol=0.1)


@pytest.mark.parametrize("mounted", [True, False])
def test_trie_lookup_matches_longest_prefix_on_any_filesystem(
    tmp_path, monkeypatch, mounted
):
    uri = (tmp_path / "tries" / "0").as_uri()
    if not mounted:
        fs_and_path = (
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
            "tries/0",
        )
        monkeypatch.setattr(
            fs, "FileSystem", SimpleNamespace(from_uri=lambda _: fs_and_path)
        )
    dtype = np.dtype([("first", "i8"), ("rest", "u4", 2), ("count", "i8")])
    max_id = 2**32 - 1
    ngrams = np.array([(7, (1, max_id), 3), (7, (2, 5), 1), (9, (4, 6), 2)], dtype)
    write_sections(build_sections(ngrams, 0.5, [([], [])] * 2), uri)

    def look_up(*keys):
        fields = [("count", "i8"), ("backoffs", "u1", 2), ("shares", "u1", 2)]
        results = np.array([(0, 0, 255)] * len(keys), fields)
        Trie.open(uri).look_up(
            np.array([(first, rest, 0) for first, *rest in keys], dtype), results
        )
        return [
            (result["count"], *PROBABILITIES[result["shares"]]) for result in results
        ]

    full_match = 4, round_trip_probability(2.5 / 4), round_trip_probability(2.5 / 3)
    assert look_up((7, 1, max_id), (7, 1, 5), (7, 1, max_id)) == [
        full_match,
        (*full_match[:2], 0),
        full_match,
    ]
    assert look_up((7, 4, 6), (9, 3, 6), (9, 1, max_id)) == [
        (4, 0, 0),
        (2, 0, 0),
        (2, 0, 0),
    ]
    assert look_up((8, 1, max_id)) == [(0, 0, 0)]


def test_scores_match_reference_on_samples_and_edge_cases(spark, samples, tmp_path):
    rows = edge_case_rows() + read_sample_rows(spark, samples / "sf0.001")
    held_out = {
        key: key is not None and zlib.crc32(b"%d" % key) % 5 == 1 for key, _ in rows
    }
    reference = ReferenceModel(text for doc_id, text in rows if not held_out[doc_id])
    expected = [
        (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            reference.totals[()],
            base_score,
            score,
        )
        for doc_id, text in rows
        for n_tokens, n_known, base_score, score in [reference.scores(text)]
    ]
    assert_rows(
        queries.language_model_scores(spark, write_tables(spark, tmp_path, rows)),
        expected,
    )
    base_score, score = np.sum(
        [row[-2:] for row in expected if row[1] and 0 <= row[0] < 200], axis=0
    )
    assert score > 0.9 * base_score


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("order", [2, 4])
def test_sharding_and_context_splitting_preserve_scores(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(ngram_shards, "HELD_GRAMS", 40)
    texts = [generate_text(n, 60) for n in range(80)] + random_texts(
        ["a ", "b ", "the ", "of "], 600
    )
    texts += [f"click here for w{n}" for n in range(1000)]
    rows = list(enumerate(texts))
    path = str(tmp_path / "a model")
    train_language_model(
        make_documents_df(spark, rows[::2]), path, order, 0.7, shard_tokens=150
    )
    model = LanguageModel(spark, path)
    reference = ReferenceModel(texts[::2], order, 0.7)
    shard_sizes = [file.stat().st_size for file in Path(path, "tries").iterdir()]
    assert len(shard_sizes) > 20 and max(shard_sizes) < 1.5 * np.median(shard_sizes)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_rows(model.score(make_documents_df(spark, rows), waves=2), expected)
    context = (b"the", b"of", b"a")[: order - 1]
    total_prob = sum(
        reference.chance(context, token) for token in [*reference.after[()], b"unseen"]
    )
    assert total_prob == pytest.approx(1, abs=0.03)


def test_unseen_text_scores_higher_in_training_order_than_reversed(spark, tmp_path):
    def make_sequence(start, step=1):
        return " ".join(f"w{n % 40}" for n in range(start, start + 30)[::step])

    train_df = make_documents_df(
        spark, [(n, make_sequence(n)) for n in range(0, 200, 2)]
    )
    model = train_language_model(train_df, str(tmp_path / "model"))
    unseen_df = make_documents_df(
        spark, [(1, make_sequence(7)), (2, make_sequence(7, -1))]
    )
    forward, backward = sorted(model.score(unseen_df, waves=1).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 4 * forward.score


def test_empty_training_and_scoring_input(spark, tmp_path):
    model = train_language_model(make_documents_df(spark, []), str(tmp_path / "model"))
    assert_rows(
        model.score(make_documents_df(spark, [(1, "a b")]), waves=1),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert model.score(make_documents_df(spark, []), waves=1).collect() == []
