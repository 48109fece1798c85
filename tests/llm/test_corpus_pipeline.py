"""Test the five pipeline stages on synthetic documents. The embedded credential is fake."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casetrack.llm.frames import checkpoint
from casetrack.llm.queries import PACKING_VOCABULARY, read_table
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import assert_rows

ITEM = generate_text(50, 30)
SECRET = 'token = "5f1e0c9ab37d4e68a2c1b0d9f8e7a6c5d4b3e2f1'
JUNK, COPY, NEAR_COPY, LEAK, LEAKY = range(20, 25)
ROWS = [
    *((n, generate_text(n, 200)) for n in range(1, 9)),
    (9, f"{generate_text(9, 900)} {ITEM}"),
    (JUNK, "BUY$$$ now### " * 60),
    (COPY, generate_text(1, 200)),
    (NEAR_COPY, apply_random_edits(generate_text(2, 200), 2, 0)),
    (LEAK, f"{generate_text(30, 100)} {ITEM}"),
    (LEAKY, f'{generate_text(31, 100)} {SECRET}" {generate_text(32, 20)}'),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS, [(1, ITEM)])


def expected_rows_by_stage() -> list[list]:
    filtered = [row for row in ROWS if len(row[1] or "") > 100 and row[0] != JUNK]
    deduplicated = [row for row in set(filtered) if row[0] not in (COPY, NEAR_COPY)]
    decontaminated = [row for row in deduplicated if row[0] != LEAK]
    redacted = [
        (doc_id, text.replace(SECRET, "[REDACTED]")) for doc_id, text in decontaminated
    ]
    return [filtered, deduplicated, decontaminated, redacted]


def test_each_stage_affects_only_its_target_rows(spark, folder):
    df = input_df = read_table(spark, folder, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_rows_by_stage()):
        df = checkpoint(stage(spark, df, folder))
        assert df.dtypes == input_df.dtypes
        assert_rows(df.select("doc_id", "text"), expected)


def test_run_packs_exactly_the_retained_documents(spark, folder):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{PACKING_VOCABULARY}"
    )
    packed_df = corpus_pipeline.run(spark, folder).select("doc_id", "start", "ids")
    expected = [
        (doc_id, start, np.array(ids[start : start + 2048], "<u4").tobytes())
        for doc_id, text in expected_rows_by_stage()[-1]
        for ids in [[*tokenizer.encode(text, add_special_tokens=False).ids, 0]]
        for start in range(0, len(ids), 2048)
    ]
    assert_rows(packed_df, expected)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
