"""Tests for border graphs, successor codes and spatial statistics on maps with known results."""

import math
from itertools import pairwise, product

import numpy as np
import pytest
from casetrack.session import create_literal_df
from casetrack.spatial.areas import AreaTable
from casetrack.spatial.borders import BorderGraph
from casetrack.spatial.rates import find_hot_and_cold_spots, compute_morans_i
from casetrack.spatial.spread import compute_exposure, compute_buffer_rings
from casetrack.spatial.successors import resolve_final_successors
from tests.support import assert_rows, monthly_cases

ESTIMATES_SCHEMA = "codigo_municipio string, ano int, habitantes bigint"
YEARLY_CASES_SCHEMA = "doenca string, codigo_municipio string, ano int, casos bigint"
COORDINATES_SCHEMA = "codigo_municipio string, latitude double, longitude double"


def make_border_graph(spark, edges):
    return BorderGraph(
        create_literal_df(spark, list(edges), "codigo_a string, codigo_b string")
    )


def make_dengue_2024_df(spark, **cases_by_code):
    rows = [("dengue", code, 2024, count) for code, count in cases_by_code.items()]
    return create_literal_df(spark, rows, YEARLY_CASES_SCHEMA)


def test_buffer_rings_stop_at_radius_and_break_ties_by_lowest_source_code(spark):
    cases = make_dengue_2024_df(spark, a=100, e=500, b=99, island=100)
    rings = compute_buffer_rings(
        cases, make_border_graph(spark, pairwise("abcdefgh")), radius=2
    ).drop("doenca")
    expected = zip("abcdefg", [0, 1, 2, 1, 0, 1, 2], "aaaeeee")
    assert_rows(rings, [*expected, ("island", 0, "island")])


def test_diffusion_preserves_total_and_leaves_isolated_nodes_unchanged(spark):
    graph = make_border_graph(spark, ["ab", "ba", "bc", "zz"])
    exposure = compute_exposure(
        make_dengue_2024_df(spark, b=8, island=3), graph, steps=2
    )
    assert_rows(
        exposure,
        [
            ("a", 0, 1.0),
            ("b", 8, 6.0),
            ("c", 0, 1.0),
            ("z", 0, 0.0),
            ("island", 3, 3.0),
        ],
    )


@pytest.mark.parametrize(
    ("cases", "pairs", "expected"),
    [
        ({"a": 1, "c": 1}, ["ab", "bc", "cd", "da"], -1.0),
        ({"a": 1, "b": 1}, ["ab", "cd"], 1.0),
        ({"a": 1, "b": 1}, ["ab", "bc", "cd", "da"], 0.0),
        (dict.fromkeys("abcd", 1), ["ab"], None),
        ({"a": 1}, ["ax"], None),
    ],
)
def test_morans_i_of_simple_patterns(spark, cases, pairs, expected):
    population = create_literal_df(
        spark, [(code, 2024, 7) for code in "abcd"], ESTIMATES_SCHEMA
    )
    areas = AreaTable(make_dengue_2024_df(spark, **cases), population)
    assert_rows(
        compute_morans_i(areas, make_border_graph(spark, pairs)).select("moran_i"),
        [(expected,)],
    )


def test_resolves_successors_through_long_chains_and_cycles(spark):
    chain = [f"c{n}" for n in range(300)]
    tail = [f"a{n}" for n in range(21)]
    cycle = [f"m{n * 5 % 37:02d}" for n in range(1, 38)]
    edges = [*pairwise(chain), *pairwise(tail + cycle + cycle[:1]), ("self", "self")]
    edges += [("two", " y "), ("two", "z"), ("two", ""), (None, "c0"), ("blank", " ")]
    dimension_df = create_literal_df(
        spark, edges, "codigo_municipio string, codigo_sucessor string"
    )
    assert dict(resolve_final_successors(dimension_df).collect()) == (
        dict.fromkeys(chain[:-1], chain[-1])
        | dict.fromkeys(tail + cycle, "m00")
        | {"self": "self", "two": "y"}
    )


def test_detects_injected_hot_spot_and_ignores_sparse_cases(spark):
    rng = np.random.default_rng(0)
    grid = list(product(range(25), repeat=2))
    population_by_code = {f"{x}-{y}": int(rng.lognormal(9, 1.2)) for x, y in grid}
    hot_codes, buffered_codes = (
        {f"{x}-{y}" for x, y in grid if max(x, y) < side} for side in (4, 5)
    )
    risk_fns = {
        "dengue": lambda code: 5e-3 if code in hot_codes else 1e-3,
        "chagas": lambda _: 1e-5,
    }
    rows = [
        (disease, code, 2024, int(rng.poisson(risk_fn(code) * size)))
        for disease, risk_fn in risk_fns.items()
        for code, size in population_by_code.items()
    ]
    cases = create_literal_df(spark, rows, YEARLY_CASES_SCHEMA)
    population = create_literal_df(
        spark,
        [(code, 2024, n) for code, n in population_by_code.items()],
        ESTIMATES_SCHEMA,
    )
    borders = [(f"{x}-{y}", f"{x + d}-{y + 1 - d}") for x, y in grid for d in (0, 1)]
    spots = find_hot_and_cold_spots(
        AreaTable(cases, population), make_border_graph(spark, borders)
    )

    flagged_rows = spots.where("classe != 'neutro'").collect()
    assert {(row.doenca, row.classe) for row in flagged_rows} == {("dengue", "quente")}
    assert hot_codes <= {row.codigo_municipio for row in flagged_rows} <= buffered_codes
    assert spots.where("doenca = 'chagas' AND escore_z > 2.576").count() > 10
