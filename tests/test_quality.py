"""Tests for the data quality checks, using boundary cases for each rule."""

import math
from datetime import date

import numpy as np

from casetrack.quality import queries
from casetrack.quality.quarantine import ValidatedTable
from casetrack.quality.reporting import find_isolated_spikes, find_reporting_gaps
from casetrack.schema import Period
from tests.deliveries import HOME, to_arrow_table
from tests.support import assert_rows, monthly_cases


def test_rows_are_accepted_or_quarantined_by_first_failed_rule(spark, tmp_path):
    valid_rows = [("dengue", " 1", "1999", "1", HOME, 0.0, None)] * 2
    invalid_rows = [
        ("dengue", "9", "2020\n", "13", None, -1),
        ("dengue", "9", "2020", "13", None, -1),
        ("dengue", "9", "2020", "01", None, -1),
        ("dengue", "1", "2020", "01", HOME, 1.5),
        ("dengue", "1", "2020", "01", HOME, math.nan),
        ("dengue", None, "2020", "01", HOME, 1),
    ]
    monthly_df = spark.createDataFrame(
        to_arrow_table("notif_mensal", valid_rows + invalid_rows)
    )
    dimension_df = spark.createDataFrame(
        to_arrow_table("municipio", [("1",), ("1 ",), (None,)])
    )
    validated = ValidatedTable.write(monthly_df, dimension_df, str(tmp_path))
    assert_rows(validated.accepted(), valid_rows)
    assert validated.counts_by_reason() == {
        "ano": 1,
        "mes": 1,
        "tipo": 1,
        "casos": 2,
        "codigo": 1,
    }


def test_case_counts_reconcile_across_layers(spark, dirty_delivery):
    for row in queries.layer_reconciliation(spark, dirty_delivery).collect():
        retained_cases = row.casos_fonte - row.casos_fora
        assert retained_cases + row.casos_repetidos - row.casos_outros == row.casos_gold


def test_reporting_gaps_require_six_months_and_span_year_boundaries(spark):
    has_report = np.isin(np.arange(36), [2, 8, 15, 29])
    reports_df = monthly_cases(spark, {("dengue", "a"): has_report}, 2023)
    assert_rows(
        find_reporting_gaps(reports_df),
        [
            ("a", date(2023, 10, 1), date(2024, 3, 1), 6, False),
            ("a", date(2024, 5, 1), date(2025, 5, 1), 13, False),
            ("a", date(2025, 7, 1), date(2025, 12, 1), 6, True),
        ],
    )


def test_flags_isolated_spikes_but_not_outbreaks(spark):
    series = {
        ("dengue", "mistyped"): [300, 2, 3, 0, 4],
        ("dengue", "outbreak"): [1, 2, 2, 2, 30, 300, 9],
        ("dengue", "small"): [1, 1, 0, 49],
    }
    spikes = find_isolated_spikes(
        monthly_cases(spark, series, 2025), Period(2025, 2025)
    )
    assert_rows(spikes, [("dengue", "mistyped", 2025, 1, 300, 3, 2)])
