"""Test catalog queries on small synthetic inputs against hand-calculated results."""

import math
from datetime import UTC, datetime

import pytest

from casetrack.catalog import discover_queries
from casetrack.schema import AGE_BANDS, DEATHS, DEATHS_UNDER_INVESTIGATION
from tests.deliveries import ELSEWHERE, HOME, SCHEMAS, write_delivery
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_delivery(tmp_path, **tables)
    )


def make_annual_row(code, cases, year="2024", role=HOME, **counters):
    """Build a `dengue_anual` row, leaving unspecified columns null."""
    values = {
        "codigo_municipio": code,
        "ano": year,
        "tipo_municipio": role,
        "casos_ano": cases,
    }
    return tuple(map((values | counters).get, SCHEMAS["dengue_anual"]))


def monthly(code, year, month, cases, confirmed=None, role=HOME, disease="dengue"):
    return (disease, code, year, month, role, cases, confirmed)


def make_revision_row(
    revision_id, code, month, count, received, issued="2023-01-01", operation="U"
):
    timestamps = [
        datetime.fromisoformat(ts).replace(tzinfo=UTC) for ts in (issued, received)
    ]
    return (
        revision_id,
        "dengue",
        code,
        *month.split("-"),
        HOME,
        operation,
        count,
        *timestamps,
    )


def test_age_standardized_rates(run):
    infant_band, *older_bands = AGE_BANDS
    population = [
        (code, 2010, band, 100) for code in ("351", "331") for band in older_bands
    ]
    population += [
        ("351", 2010, infant_band, 7),
        ("351", 2020, infant_band, 1000),
        ("351", 2022, infant_band, 0),
    ]
    population += [
        ("352", 2024, infant_band, 100),
        ("331", 2000, infant_band, 100),
        ("331", 2025, infant_band, 9),
    ]
    population += [
        ("291", 2024, infant_band, 1000),
        ("991", 2024, infant_band, 5),
        ("351", 2024, "other", 5),
    ]
    cases = [
        make_annual_row(
            " 359",
            1,
            faixa_etaria_1_ano=11.9,
            faixa_etaria_1_4=-4,
            faixa_etaria_80_mais=9,
        ),
        make_annual_row("331", 2, faixa_etaria_1_ano=1, faixa_etaria_5_9=2),
        make_annual_row("331", 0.5, faixa_etaria_5_9=50),
        make_annual_row("991", 3, "2023", faixa_etaria_5_9=3),
    ]
    rates_df = run(
        "age_standardized_rates", dengue_anual=cases, populacao_faixa=population
    )
    assert rates_df.count() == 27
    assert_rows(
        rates_df.where("uf IN ('SP', 'RJ', 'BA', 'AC')").drop("doenca", "ano"),
        [
            ("SP", 11, 2000, 550.0, 1000 * 0.55),
            ("RJ", 3, 1000, 300.0, 1000 * 0.55 + 2000 * 0.05),
            ("BA", 0, 1000, 0.0, None),
            ("AC", 0, 0, None, None),
        ],
    )


def test_incidence_hot_spots(run):
    """Among ten municipalities with no neighbours, the only one with cases has a z-score of 3."""
    hot_spots_df = run(
        "incidence_hot_spots",
        dengue_anual=[make_annual_row("a", 20)],
        hepatites_anual=[("a", "2024", HOME, 1)],
        populacao=[(code, 2020, 1000) for code in "abcdefghij"],
    )
    assert_rows(
        hot_spots_df.where("codigo_municipio < 'c'"),
        [
            ("dengue", "a", 0, 2000.0, 3.0, "quente"),
            ("dengue", "b", 0, 0.0, -1 / 3, "neutro"),
            ("hepatites", "a", 0, 100.0, 3.0, "neutro"),
            ("hepatites", "b", 0, 0.0, -1 / 3, "neutro"),
        ],
    )


def test_neighbour_smoothed_rates(run):
    rates_df = run(
        "neighbour_smoothed_rates",
        dengue_anual=[
            make_annual_row("a", 4),
            make_annual_row("x", 99),
            make_annual_row("island", 1),
            make_annual_row("c", 9, "2023"),
        ],
        populacao=[
            ("a", 2024, 100),
            ("b", 2001, 300),
            ("c", 2024, 400),
            ("island", 2024, 50),
        ]
        + [("x", 2025, 100)],
        divisa=["ab", "ba", "cb", "ax", "aa"],
    )
    assert_rows(
        rates_df.drop("doenca"),
        [
            ("a", 4, 1, 4, 400, 1000.0),
            ("b", 0, 2, 4, 800, 500.0),
            ("island", 1, 0, 1, 50, 2000.0),
        ],
    )


def test_map_grid_cases(run):
    municipalities = [
        ("a", "", -0.1, 0.5),
        (" a", "", 3, 0),
        ("b", "", -0.5, 0.99),
        ("c", "", 91, 0),
    ]
    cases = [
        make_annual_row("a", 1),
        make_annual_row("a", 2, "2007"),
        make_annual_row("b", 4),
    ]
    cases += [make_annual_row("c", 8), make_annual_row(None, 16)]
    grid_df = run("map_grid_cases", municipio=municipalities * 2, dengue_anual=cases)
    assert_rows(grid_df.drop("doenca"), [(-0.5, 0.5, 7, 2), (None, None, 24, 2)])


def test_totals_all_filters(run):
    cases = [
        make_annual_row("351", 5),
        make_annual_row("351", -5, "2024.0"),
        make_annual_row("331", 0),
        make_annual_row("991", 2),
    ]
    hepatitis = [("351", "201", HOME, 1)]
    totals_df = run("totals_all_filters", dengue_anual=cases, hepatites_anual=hepatitis)
    assert totals_df.count() == 4 * 4 + 3 * 3
    assert_rows(
        totals_df.where("doenca = 'TODOS' AND ano = 'TODOS'").drop("doenca", "ano"),
        [("BR", 3, 2), ("Sudeste", 1, 1), ("SP", 1, 1), ("RJ", 0, 0)],
    )
    assert_rows(
        totals_df.where("area = 'SP' AND ano = '2024'").select("municipios"),
        [(1,), (1,)],
    )


def test_source_column_profile(run):
    values = [
        ("a", 0.0),
        ("a ", -0.0),
        ("A", math.nan),
        (None, None),
        ("a", -1.5),
        ("a", 2.0),
    ]
    profile_df = run(
        "source_column_profile", notif_mensal=[monthly(c, "", "", n) for c, n in values]
    )
    assert_rows(
        profile_df.where("tabela = 'notif_mensal' AND coluna LIKE 'c%'").drop("tabela"),
        [
            ("codigo_municipio", 6, 1, 3, None, None, None, None),
            ("casos_mes", 6, 2, 3, 1, 1, -1.5, 2.0),
            ("casos_confirmados", 6, 6, 0, 0, 0, None, None),
        ],
    )


def test_repeated_code_impact(run):
    municipalities = [
        ("a", "VILA"),
        (" a", " vila"),
        ("a", None),
        ("b", "x"),
        ("b", "y"),
        ("c", "z"),
    ]
    cases = [
        make_annual_row("a", 3.9),
        make_annual_row("a", 2, "201"),
        make_annual_row("a", 9, role=ELSEWHERE),
    ]
    cases.append(make_annual_row("c", 1))
    impact_df = run(
        "repeated_code_impact",
        municipio=municipalities + [(None, "x")] * 2,
        dengue_anual=cases,
    )
    assert_rows(impact_df, [("a", 3, 1, 5, 10), ("b", 2, 2, 0, 0)])


def test_orphan_codes(run):
    orphans_df = run(
        "orphan_codes",
        municipio=[("351 ",), (None,)],
        dengue_anual=[
            make_annual_row("351", 1),
            make_annual_row("352", 2),
            make_annual_row("352", 4, "201", ELSEWHERE),
        ]
        + [make_annual_row(None, -1), make_annual_row("353", 1, "2026")],
        notif_mensal=[monthly("352", "2009", "1", 8), monthly(" ", "2010", "1", 8)],
    )
    assert_rows(
        orphans_df,
        [
            ("352", "SP", 2, 1, 2, "2009", "2024"),
            ("0", None, 1, 0, -1, "2024", "2024"),
            ("", None, 0, 1, 0, "2010", "2010"),
        ],
    )


def test_truncated_code_collisions(run):
    collisions_df = run(
        "cut_code_collisions",
        dengue_anual=[
            make_annual_row("1234567890", 1),
            make_annual_row("1234567890A", 2),
            make_annual_row("9999999999", 4),
        ],
        notif_mensal=[
            monthly(code, "2020", "1", 8) for code in ("1234567890B", "55555555555")
        ],
    )
    assert_rows(collisions_df, [("1234567890", 3, 3, 8), ("5555555555", 1, 0, 8)])


def test_repeated_fact_keys(run):
    rows = [
        ("a", "1", 2, None),
        (" a", "1", 2.9, 0),
        ("a", "1", 2, 1),
        ("a", "01", 2, None),
    ]
    duplicates_df = run(
        "repeated_fact_keys",
        notif_mensal=[monthly(c, "2020", *rest) for c, *rest in rows],
    )
    assert_rows(duplicates_df, [("dengue", "a", "2020", "1", HOME, 3, 6, 2, 4)])


def test_annual_monthly_reconciliation(run):
    monthly_counts = [
        ("equal", "1", 1),
        ("equal", "IGN", 2),
        ("differs", "1", 7),
        ("monthly", "1", 2),
    ]
    mismatches_df = run(
        "annual_monthly_reconciliation",
        dengue_anual=[
            make_annual_row("equal", 3),
            make_annual_row("differs", 5),
            make_annual_row("annual", None),
        ],
        notif_mensal=[
            monthly(code, "2024", month, n) for code, month, n in monthly_counts
        ],
    )
    assert_rows(
        mismatches_df.drop("doenca", "ano"),
        [
            ("differs", 5, 7, -2, "diverge"),
            ("annual", 0, None, 0, "so_anual"),
            ("monthly", None, 2, -2, "so_mensal"),
        ],
    )


def test_dengue_source_overlap(run):
    legacy_rows = [
        monthly("a", "2014", m, 5, disease="dengue_antigo") for m in ("1", "2", "3")
    ]
    current_rows = [
        monthly("a", "2014", *report)
        for report in [("01", 2), ("1", 1), ("2", 0.9), ("4", 9)]
    ]
    overlap_df = run("dengue_source_overlap", notif_mensal=legacy_rows + current_rows)
    assert_rows(overlap_df, [("a", 2014, 1, 5, 3, 3)])


def test_breakdown_completeness(run):
    cases = [
        make_annual_row("a", 6, sexo_masculino=2, sexo_ignorado=4, zona_rural=-2),
        make_annual_row("a", 2, sexo_masculino=2, sexo_feminino=3.9),
    ]
    completeness_df = run("breakdown_completeness", dengue_anual=cases).drop(
        "doenca", "ano"
    )
    empty_groups = [
        (name, 8, 0, 8, 0, 0.0) for name in ("faixa_etaria", "raca", "evolucao")
    ]
    assert_rows(
        completeness_df,
        [("sexo", 8, 7, 4, 1, 0.5), ("zona", 8, -2, 10, 0, -0.25), *empty_groups],
    )


def test_demographic_breakdown(run):
    row = make_annual_row(
        None, 1, sexo_masculino=-1, sexo_feminino=5, faixa_etaria_1_ano=2, zona_rural=-1
    )
    breakdown_df = run("demographic_breakdown", dengue_anual=[row]).drop(
        "doenca", "ano"
    )
    assert (
        breakdown_df.count() == 23
        and breakdown_df.where("proporcao IS NULL").count() == 11
    )
    assert_rows(
        breakdown_df.where("casos != 0"),
        [
            (None, "faixa_etaria", "faixa_etaria_menor_1", 2, 1.0),
            (None, "sexo", "sexo_masculino", -1, -0.25),
            (None, "sexo", "sexo_feminino", 5, 1.25),
            (None, "zona", "zona_rural", -1, None),
        ],
    )


def test_case_fatality(run):
    cases = [
        make_annual_row("351", 2, **{DEATHS: 3, DEATHS_UNDER_INVESTIGATION: 1}),
        make_annual_row("991", 10),
    ]
    cases.append(make_annual_row("351", 4, "2023"))
    fatality_df = run(
        "case_fatality", dengue_anual=cases, hepatites_anual=[("351", "2024", HOME, 9)]
    )
    assert_rows(
        fatality_df,
        [
            ("dengue", "SP", 2024, 2, 3, 1, 1.5, 6.0),
            ("dengue", None, 2024, 10, 0, 0, 0.0, 0.0),
            ("dengue", "SP", 2023, 4, 0, 0, 0.0, None),
        ],
    )


def test_residence_vs_notification(run):
    notified = [
        make_annual_row(code, n, role=ELSEWHERE)
        for code, n in [("a", 6), ("b", 2), ("c", -1)]
    ]
    cases = [
        make_annual_row("a", 4),
        make_annual_row("c", 1),
        make_annual_row("d", 9, role="infeccao"),
        *notified,
    ]
    assert_rows(
        run("residence_vs_notification", dengue_anual=cases).drop("doenca", "ano"),
        [("a", 4, 6, 2, 1.5), ("b", 0, 2, 2, None), ("c", 1, 0, -1, 0.0)],
    )


def test_disease_matrix(run):
    other_cases = [
        ("dengue_antigo", "a", "2014", HOME, 3),
        ("malaria", "a", "2014", HOME, 0.9),
    ]
    cases = [make_annual_row("a", 2, "2014"), make_annual_row("b", math.nan)]
    matrix_df = run("disease_matrix", dengue_anual=cases, outras_anual=other_cases)
    assert_rows(matrix_df, [("a", 2014, 0, 0, 0, 3, 2, 0, 0, 0, 0, 0, 0, 5, 2)])


def test_monthly_series_filled(run):
    reports = [("2020", "2", 1), ("2020", "02", 2), ("2020", "12", 4), ("2021", "2", 8)]
    rows = [monthly("a", *report) for report in [*reports, ("2021", "5", 0)]]
    assert_rows(
        run("monthly_series_filled", notif_mensal=rows).drop(
            "doenca", "codigo_municipio"
        ),
        [(2020, 2, 3, 3, 3), *[(2020, month, 0, 3, 3) for month in range(3, 12)]]
        + [(2020, 12, 4, 7, 7), (2021, 1, 0, 7, 0), (2021, 2, 8, 12, 8)],
    )


def test_seasonality_profile(run):
    reports = [
        ("2020", "3", 1),
        ("2021", "03", 2),
        ("2021", "11", 3),
        ("2021", "13", 9),
    ]
    profile_df = run(
        "seasonality_profile",
        notif_mensal=[monthly("991", *report) for report in reports],
    )
    zero_months = [
        (None, month, 0, 0.0, False) for month in range(1, 13) if month not in (3, 11)
    ]
    tied_months = [(None, 3, 3, 6.0, True), (None, 11, 3, 6.0, False)]
    assert_rows(profile_df.drop("doenca"), tied_months + zero_months)


def test_reporting_delay(run):
    revisions = [
        make_revision_row(1, "351", "2024-01", None, "2024-03-01T23:59"),
        make_revision_row(2, "351", "2024-1", 5, "2024-09-01"),
        make_revision_row(3, "352", "2024-01", 5, "2024-01-02", operation="D"),
        make_revision_row(4, "352", "2024-01", 5, "2024-03-02"),
        make_revision_row(5, "352", "2024-02", 5, "2024-01-31"),
    ]
    delays_df = run("reporting_delay", revisao_mensal=revisions * 2)
    assert_rows(delays_df, [("dengue", "SP", 2024, 3, 60, 61, 2)])


def test_nowcast_cases(run):
    """The March 2024 count is 0, 4, 4 and 6 as of the end of March, April, May and June."""
    revisions = [
        make_revision_row(1, "a", "2024-03", 1, "2024-04-01"),
        make_revision_row(2, "b", "2024-03", 3, "2024-04-30T23:59"),
        make_revision_row(5, "a", "2024-3", 6, "2024-06-01"),
        make_revision_row(4, "b", "2024-03", 3, "2024-06-01", operation="D"),
        make_revision_row(3, "a", "2024-03", 99, "2024-07-01"),
        make_revision_row(6, "a", "2024-03", 99, "2024-10-01"),
        make_revision_row(7, "a", "2025-11", 10, "2025-12-31"),
        make_revision_row(8, "a", "2025-11", 99, "2026-01-01"),
        make_revision_row(9, "a", "2025-12", 2, "2025-12-31"),
    ]
    assert_rows(
        run("nowcast_cases", revisao_mensal=revisions).drop("doenca"),
        [(month, 0, 1.0, 0.0) for month in (7, 8, 9)]
        + [(10, 0, 1.5, 0.0), (11, 10, 1.5, 15.0), (12, 2, None, None)],
    )
