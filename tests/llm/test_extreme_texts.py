"""Test every query on tables containing only nulls or only long, degenerate texts."""

import pytest

from casetrack.llm import queries
from tests.llm.corpora import write_tables
from tests.support import assert_rows

LONG_TEXTS = ["copyright " * 50_000, "f" * 300_000, "\n" * 100_000, "語\n" * 40_000]

# (query, metric column, expected value for a null text, expected total for each long text)
EXPECTED_METRICS = [
    (queries.repeated_passages, "n_removed", 0, [500_000, 300_000, 100_000, 160_000]),
    (queries.benchmark_overlap, "n_hit", 0, [50_000, 0, 0, 0]),
    (queries.language_model_scores, "n_tokens", 1, [50_001, 2, 1, 40_001]),
    (queries.near_duplicates, "n_shingles", 0, [1, 1, 0, 1]),
    (queries.secret_spans, "n_hex", 0, [0, 1, 0, 0]),
    (queries.quality_report, "n_repeat_words", 0, [50_000, 0, 0, 40_000]),
    (queries.license_labels, "n_words", 0, [50_000, 1, 0, 40_000]),
    (queries.packed_pieces, "length", 1, [50_001, None, 1, None]),
    (queries.shard_assignment, "size", 8, [500_008, 300_008, 100_008, 160_008]),
    (queries.token_counts, "n_tokens", 0, [50_001, None, 100_001, 80_001]),
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    items = [(None, None), (1, "copyright " * 15)]
    tables = [(None, None)] * 2, list(enumerate(LONG_TEXTS))
    return [
        write_tables(spark, tmp_path_factory.mktemp("texts"), rows, items)
        for rows in tables
    ]


@pytest.mark.parametrize(("query", "column", "of_null", "of_long"), EXPECTED_METRICS)
def test_metrics_for_null_and_long_texts(
    spark, folders, query, column, of_null, of_long
):
    null_df, long_df = (query(spark, folder) for folder in folders)
    assert_rows(null_df.select("doc_id", column), [(None, of_null)] * 2)
    totals = sorted(long_df.groupBy("doc_id").sum(column).collect())
    for (_, total), expected in zip(totals, of_long, strict=True):
        assert total == expected if expected is not None else total > 10_000
