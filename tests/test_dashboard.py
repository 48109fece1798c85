"""Tests for the dashboard over stored gold tables, using the Python API and the CLI."""

import re

import pytest

from casetrack.cli import main
from casetrack.dashboard.export import export_public
from casetrack.dashboard.filters import Filters
from casetrack.dashboard.rankings import compute_all_rankings
from casetrack.dashboard.stored import Dashboard
from casetrack.plans.warehouse import Warehouse
from tests.support import assert_rows, plan_of


@pytest.fixture(scope="module")
def warehouse(spark, small_delivery, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("dashboard"))
    assert main(["refresh", root, "--delivery", small_delivery]) == 0
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (
            Filters("dengue"),
            [("330455", 22), ("355030", 22), ("990000", 3), ("0", 2), ("351510", 0)],
        ),
        (Filters("dengue", state="SP"), [("355030", 22), ("351510", 0)]),
        (Filters("dengue", 2007), [("355030", 15)]),
        (Filters("dengue", region="Sul", state="SP"), []),
        (Filters(region="Nordeste"), [("251040", 4)]),
    ],
)
def test_rankings_break_ties_by_code_and_include_unnamed_municipalities(
    warehouse, filters, expected
):
    chart = Dashboard(warehouse, filters).chart().drop("nome_municipio", "uf", "regiao")
    assert_rows(chart, [(position, *row) for position, row in enumerate(expected, 1)])


def test_precomputed_rankings_match_on_demand_rankings(warehouse):
    precomputed = compute_all_rankings(Dashboard(warehouse).cases())
    filtered = precomputed.where(
        "doenca = 'dengue' AND ano = 'TODOS' AND area = 'Sudeste'"
    )
    on_demand = Dashboard(warehouse, Filters("dengue", region="Sudeste")).table()
    assert_rows(
        filtered.drop("doenca", "ano", "area"), on_demand.drop("uf", "regiao").collect()
    )


def test_ranking_uses_predicate_pushdown_and_top_k_sort(spark, configure, warehouse):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(Dashboard(warehouse, Filters("dengue", 2020, state="SP")).table())
    assert re.search(r"PartitionFilters: \[[^\]]*= dengue", plan)
    assert (
        "EqualTo(ano,2020)" in plan and "StringStartsWith(codigo_municipio,35)" in plan
    )
    assert "TakeOrderedAndProject(limit=50" in plan


def test_cards_list_all_monitored_diseases_with_nulls_last(warehouse):
    cards = Dashboard(warehouse).cards().orderBy("posicao").collect()
    assert len(cards) == 11
    assert cards[:3] == [
        ("dengue", "Dengue", 49, 1, 11),
        ("toxo_gestacional", "Toxoplasmose Gestacional", 4, 2, 11),
        ("botulismo", "Botulismo", None, 3, 11),
    ]


def test_filter_options_include_only_values_with_resident_rows(warehouse):
    options = {
        "doenca": ["dengue", "toxo_gestacional"],
        "ano": ["2007", "2020", "2025"],
        "regiao": ["Nordeste", "Sudeste"],
        "uf": ["PB", "RJ", "SP"],
    }
    expected = [(name, value) for name, values in options.items() for value in values]
    assert_rows(Dashboard(warehouse, Filters(state="SP")).options(), expected)


def test_region_filter_restricts_states(warehouse):
    assert_rows(
        Dashboard(warehouse, Filters(region="Sul")).states(),
        [("PR",), ("SC",), ("RS",)],
    )
    assert Dashboard(warehouse).states().count() == 27


def test_map_levels_sum_to_same_total(warehouse):
    areas = Dashboard(warehouse, Filters("dengue")).areas()
    assert_rows(
        areas.groupBy("nivel").sum(), [("municipio", 49), ("uf", 49), ("regiao", 49)]
    )
    assert_rows(areas.where("area IS NULL"), [("uf", None, 5), ("regiao", None, 5)])


def test_export_suppresses_small_counts(warehouse, tmp_path):
    export_public(Dashboard(warehouse).cases(), str(tmp_path / "export"))
    (file,) = tmp_path.glob("export/doenca=toxo_gestacional/*.csv")
    assert file.read_text("utf-8").splitlines() == [
        "codigo_municipio,nome_municipio,uf,regiao,ano,casos_ano,suprimido",
        "251040,Olho D'Água,PB,Nordeste,2020,,true",
    ]
