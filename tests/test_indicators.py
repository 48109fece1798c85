"""Tests for annual indicators and monthly surveillance, using inputs that can be checked by hand."""

from datetime import date

import numpy as np

from casetrack.indicators.diseases import compute_disease_correlations
from casetrack.indicators.ranks import compute_concentration, compute_yearly_ranks
from casetrack.indicators.rates import compute_incidence_quintiles
from casetrack.indicators.trends import compute_robust_trends
from casetrack.schema import Period
from casetrack.session import create_literal_df
from casetrack.timeseries.outbreaks import (
    assign_channel_bands,
    detect_cusum_alarms,
    find_episodes,
)
from tests.support import assert_rows, monthly_cases


def annual_cases(spark, rows, disease="dengue"):
    schema = "doenca string, codigo_municipio string, ano int, casos bigint"
    return create_literal_df(spark, [(disease, *row) for row in rows], schema)


def test_quintile_is_shared_on_ties_and_null_without_population(spark):
    cases = annual_cases(spark, zip("abcdex", [2020] * 6, [1, 2, 3, 3, 9, 1]))
    population_rows = list(zip("abcde", [2020] * 5, [300, 600, 900, 100, 100]))
    population = create_literal_df(
        spark, population_rows, "codigo_municipio string, ano int, habitantes bigint"
    )
    quintiles = compute_incidence_quintiles(cases, population).select(
        "codigo_municipio", "quintil"
    )
    assert_rows(quintiles, zip("abcdex", [1, 1, 1, 4, 5, None]))


def test_ranks_allow_ties_and_compare_with_previous_calendar_year(spark):
    rows = [
        ("a", 2020, 4),
        ("a", 2021, 5),
        ("b", 2019, 1),
        ("b", 2021, 5),
        ("c", 2021, 1),
    ]
    assert_rows(
        compute_yearly_ranks(annual_cases(spark, rows))
        .where("ano = 2021")
        .drop("doenca", "ano"),
        [
            ("a", 5, 1, 4, 1, 0.25),
            ("b", 5, 1, 0, None, None),
            ("c", 1, 3, 0, None, None),
        ],
    )


def test_concentration_of_uniform_and_skewed_counts(spark):
    rows = [*zip("abcde", [2020] * 5, [2] * 5), *zip("abc", [2021] * 3, [8, 1, 1])]
    assert_rows(
        compute_concentration(annual_cases(spark, rows)).drop("doenca"),
        [(2020, 5, 10, 4, 0.0), (2021, 3, 10, 1, 28 / 60)],
    )


def test_correlation_is_null_for_disease_with_zero_variance(spark):
    cases = (
        annual_cases(spark, [("a", 2020, 3)], "chagas")
        .union(annual_cases(spark, [("b", 2020, 9)], "dengue"))
        .union(annual_cases(spark, [("a", 2020, 2), ("b", 2021, 2)], "malaria"))
    )
    assert_rows(
        compute_disease_correlations(cases),
        [("chagas", "dengue", 0, -1.0)]
        + [("chagas", "malaria", 1, None), ("dengue", "malaria", 1, None)],
    )


def test_trend_is_robust_to_single_outlier_year(spark):
    rows = [
        ("a", 2019 + offset, 900 if offset == 1 else 2 * offset)
        for offset in range(1, 7)
    ]
    trends = compute_robust_trends(annual_cases(spark, rows), Period(2019, 2025))
    assert_rows(trends, [("dengue", "a", 6, 2.0, 16 - 5)])


def test_assigns_each_endemic_channel_band(spark):
    counts = np.zeros((6, 12))
    counts[:5, :4] = np.array([[8], [2], [0], [6], [4]])
    counts[5, :4] = [1, 2, 5, 7]
    cases = monthly_cases(spark, {("dengue", "a"): counts.ravel()}, 2007)
    bands = ["exito", "seguranca", "alerta", "epidemia"]
    assert_rows(assign_channel_bands(cases).select("mes", "faixa"), enumerate(bands, 1))


def test_episode_spans_year_boundary_and_peaks_at_first_maximum(spark):
    counts = [0] * 10 + [10, 30, 30, 9, 12]
    episodes = find_episodes(monthly_cases(spark, {("dengue", "a"): counts}, 2020))
    assert_rows(
        episodes.select("inicio", "pico", "meses", "casos"),
        [
            (date(2020, 11, 1), date(2020, 12, 1), 3, 70),
            (*[date(2021, 3, 1)] * 2, 1, 12),
        ],
    )


def test_cusum_decreases_in_months_without_cases_and_resets_after_alarm(spark):
    counts = [0] * 60 + [6, 0, 7, 10, 2]
    alarms = detect_cusum_alarms(monthly_cases(spark, {("dengue", "a"): counts}, 2007))
    assert_rows(alarms.select("ano", "mes", "soma"), [(2012, 3, 10), (2012, 5, 10)])
