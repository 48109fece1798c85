"""Tests for token ids and counts against the tokenizer libraries run on unsplit texts."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casetrack.llm import encoders, queries
from casetrack.llm.encoders import Vocabulary
from casetrack.llm.texts import Texts
from casetrack.llm.token_counts import count_tokens
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import assert_rows, plan_of, random_texts

EDGE_CASE_FRAGMENTS = [
    *"    aAJzZ..,,'sé9!\n\r\t\x1c\x85\xa0▁Σİ中😀",
    *"\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING CARON}\N{COMBINING ACUTE ACCENT}",
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<s>", "</s>", "'ll", "The", "the"),
]


def load_reference_encoder(path: Path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_encoding_matches_reference(spark, path: Path, texts: list[str]):
    expected = list(map(load_reference_encoder(path), texts))
    encoder = Vocabulary(spark, path).encoder()
    batch = Texts.of(pa.array(texts))
    counts, ids = encoder.ids(batch)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert encoder.lengths(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_splitting_batching_and_cache_eviction_preserve_token_ids(
    spark, monkeypatch, name
):
    monkeypatch.setattr(encoders, "BATCH_BYTES", 5_000)
    monkeypatch.setattr(encoders, "LIBRARY_BATCH_BYTES", 700)
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 100_000)
    texts = [
        *random_texts(EDGE_CASE_FRAGMENTS, 20_000),
        generate_text(1, 5_000),
        "x" * 3_000,
    ]
    assert_encoding_matches_reference(
        spark, Path(os.environ["TOKENIZER_DIR"], name), texts
    )


def test_unknown_tokenizer_config_falls_back_to_unsplit_texts(spark, tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a a"},
        "content": "b",
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert_encoding_matches_reference(
        spark, tmp_path / "other.json", random_texts("a b", 300)
    )


def test_counts_edge_case_rows_without_truncation(spark, tmp_path):
    encode = load_reference_encoder(
        Path(os.environ["TOKENIZER_DIR"], queries.COUNTING_VOCABULARY)
    )
    expected_counts = [
        (key, len((t or "").encode()), len(encode(t or "")))
        for key, t in edge_case_rows()
    ]
    counts_df = queries.token_counts(
        spark, write_tables(spark, tmp_path, edge_case_rows())
    )
    assert_rows(counts_df, [(*row, row[2] > 4096) for row in expected_counts])
    assert (
        "Exchange" not in plan_of(counts_df)
        and plan_of(counts_df).count("ArrowEvalPython") == 1
    )


def test_empty_input(spark):
    vocabulary = queries.load_vocabulary(spark, queries.COUNTING_VOCABULARY)
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []
