"""Tests for revisions to monthly counts, using a change feed small enough to verify by hand."""

from datetime import UTC, date, datetime

import pytest

from casetrack.operators.cleaning import clean_facts
from casetrack.revisions.feed import clean_revisions
from casetrack.revisions.history import build_version_history
from casetrack.revisions.merge import CurrentCounts, compute_revision_impact
from casetrack.revisions.timeliness import compute_totals_at_cutoffs
from tests.deliveries import HOME, to_arrow_table
from tests.support import assert_rows


def key(code):
    return ("dengue", code, "2024", "01", HOME)


def make_revision(revision_id, code, operation, count, issued_month, received_month):
    issued_at, received_at = (
        datetime(2024, month, 9, tzinfo=UTC) for month in (issued_month, received_month)
    )
    return (revision_id, *key(code), operation, count, issued_at, received_at)


STORED_ROWS = [
    (*key("kept"), 1),
    (*key("kept"), 2),
    (*key("changed"), 4),
    (*key("withdrawn"), 8),
]
FEED_ROWS = [
    make_revision(9, "changed", "U", 5, 2, 5),
    make_revision(1, "changed", "U", 5, 3, 3),
    make_revision(2, " changed ", "U", 7, 3, 4),
    make_revision(3, "withdrawn", "U", 9, 2, 2),
    make_revision(4, "withdrawn", "D", None, 3, 3),
    make_revision(5, "new", "D", None, 2, 2),
    make_revision(6, "new", "U", None, 4, 4),
    make_revision(6, "new", "U", None, 4, 4),
]


@pytest.fixture
def stored(spark):
    return clean_facts(
        spark.createDataFrame(to_arrow_table("notif_mensal", STORED_ROWS))
    )


@pytest.fixture
def feed(spark):
    return lambda rows: clean_revisions(
        spark.createDataFrame(to_arrow_table("revisao_mensal", rows))
    )


@pytest.mark.parametrize(
    "pieces", [[FEED_ROWS, FEED_ROWS], [FEED_ROWS[4:], FEED_ROWS[2:4], FEED_ROWS[:2]]]
)
def test_merge_keeps_latest_revision_regardless_of_batch_order(
    spark, tmp_path, stored, feed, pieces
):
    counts = CurrentCounts(spark, str(tmp_path))
    counts.load(stored)
    for batch in pieces:
        counts.merge(feed(batch))
    assert_rows(
        counts.read().select("codigo_municipio", "casos_mes", "id_revisao"),
        [("kept", 3, None), ("changed", 7, 2), ("new", 0, 6)],
    )


def test_revision_impact_counts_inserts_updates_and_deletes(stored, feed):
    assert_rows(
        compute_revision_impact(stored, feed(FEED_ROWS)).drop("doenca", "ano"),
        [
            ("new", 1, 0, 0, 0, 0),
            ("changed", 0, 1, 0, 4, 7),
            ("withdrawn", 0, 0, 1, 8, 0),
        ],
    )


def test_version_history_ignores_no_op_revisions(feed):
    history = build_version_history(feed(FEED_ROWS), chunks=4)
    assert_rows(
        history.selectExpr(
            "id_revisao", "versao", "month(valido_de)", "month(valido_ate)"
        ),
        [(9, 1, 2, 3), (2, 2, 3, None), (3, 1, 2, 3), (6, 1, 4, None)],
    )


def test_point_in_time_totals_use_only_revisions_received_by_cutoff(feed):
    totals = compute_totals_at_cutoffs(
        feed(FEED_ROWS), date(2024, 2, 1), date(2024, 6, 1)
    )
    assert_rows(
        totals.selectExpr("month(corte)", "chaves", "casos"),
        [(3, 1, 9), (4, 1, 5), (5, 2, 7), (6, 2, 7)],
    )
