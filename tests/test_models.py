"""Tests for models and estimates against brute-force results, ground truth or held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from casetrack.delivery import Delivery
from casetrack.functions.gamma import gamma_quantile, log_gamma
from casetrack.models import queries
from casetrack.models.baselines import fit_seasonal_baselines
from casetrack.models.fatality import (
    REQUIRED_COUNTERS,
    SHARE_FEATURES,
    fit_fatality_model,
)
from casetrack.models.forecasts import outbreak_next_month, year_ahead
from casetrack.models.peers import find_nearest_neighbors, cluster_seasonal_profiles
from casetrack.models.risk import estimate_relative_risks
from casetrack.schema import DENGUE_SOURCES, Period
from casetrack.session import create_literal_df
from casetrack.spatial.areas import AreaTable
from casetrack.spatial.borders import BorderGraph
from tests.support import assert_rows, monthly_cases

PROFILES_SCHEMA = "codigo_municipio string, casos bigint, perfil array<double>"
SHORT_PERIOD = Period(2020, 2025)


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(params=["sample", "dirty_delivery"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_dengue_profiles(spark, folder):
    cases = Delivery(spark, folder).monthly_cases().toPandas()
    dengue = cases[cases.doenca.isin(DENGUE_SOURCES)]
    by_month = dengue.pivot_table(
        "casos", "codigo_municipio", "mes", "sum", fill_value=0
    )
    by_month = by_month[by_month.sum(axis=1) >= 50]
    return by_month.div(by_month.sum(axis=1), axis=0)


def test_nearest_neighbors_have_high_recall(spark, folder):
    profiles = expected_dengue_profiles(spark, folder)
    peers = (
        queries.similar_municipalities(spark, folder).toPandas().sort_values("posicao")
    )
    assert set(peers.codigo_municipio) == set(profiles.index)
    hits = 0
    for code, neighbors in peers.groupby("codigo_municipio"):
        exact_distances = ((profiles - profiles.loc[code]) ** 2).sum(axis=1).drop(
            code
        ) ** 0.5
        assert (
            list(neighbors.posicao) == [1, 2, 3, 4, 5]
            and neighbors.semelhante.is_unique
        )
        assert neighbors.distancia.is_monotonic_increasing
        np.testing.assert_allclose(
            neighbors.distancia, exact_distances[neighbors.semelhante], atol=1e-12
        )
        hits += (neighbors.distancia <= exact_distances.nsmallest(5).max() + 1e-9).sum()
    assert hits >= 0.97 * len(peers)


@pytest.mark.usefixtures("as_if_large")
def test_nearest_neighbors_handle_many_identical_profiles(spark):
    rows = [(f"same{n:04d}", 50, [1.0, 0.0]) for n in range(3000)] + [
        ("other", 50, [1.0, 0.5])
    ]
    peers = find_nearest_neighbors(create_literal_df(spark, rows, PROFILES_SCHEMA))
    assert peers.where("codigo_municipio = semelhante").isEmpty()
    distinct_pairs = peers.drop("posicao").distinct()
    assert_rows(distinct_pairs.groupBy("distancia").count(), [(0.0, 15000), (0.5, 5)])


@pytest.mark.parametrize("codes", [1, 3])
def test_few_profiles_yield_all_pairs_and_singleton_clusters(spark, codes):
    rows = [(str(n), 50, np.eye(12)[n].tolist()) for n in range(codes)]
    profiles = create_literal_df(spark, rows, PROFILES_SCHEMA)
    assert find_nearest_neighbors(profiles).count() == codes * (codes - 1)
    assert_rows(
        cluster_seasonal_profiles(profiles).select("distancia"), [(0.0,)] * codes
    )


def test_four_clusters_explain_most_profile_variance(spark, sample):
    profiles = expected_dengue_profiles(spark, sample)
    clusters = (
        queries.seasonal_clusters(spark, sample)
        .toPandas()
        .set_index("codigo_municipio")
    )
    assert sorted(clusters.index) == sorted(profiles.index) and set(clusters.grupo) == {
        0,
        1,
        2,
        3,
    }
    residuals = profiles - profiles.groupby(clusters.grupo).transform("mean")
    np.testing.assert_allclose(
        clusters.distancia[profiles.index], np.linalg.norm(residuals, axis=1)
    )
    assert (clusters.distancia**2).sum() < 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_constant_series_fits_intercept_only(spark):
    series = {("dengue", "steady"): np.full(72, 6), ("dengue", "sparse"): np.ones(11)}
    fitted = fit_seasonal_baselines(
        monthly_cases(spark, series, 2020), SHORT_PERIOD
    ).collect()
    assert fitted == [("dengue", "steady", 72, pytest.approx(math.log(7)), 0, 0, 0, 0)]


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    keys = ["doenca", "codigo_municipio", "mes"]
    cases = Delivery(spark, sample).monthly_cases().toPandas()
    forecast = queries.forecast_monthly_cases(spark, sample).toPandas().set_index(keys)
    by_year = (
        cases.pivot_table("casos", keys, "ano", "sum").reindex(forecast.index).fillna(0)
    )
    num_active_series = cases[cases.ano.between(2022, 2024)].groupby(keys[:2]).ngroups
    assert (
        len(forecast) == 12 * num_active_series
        and (forecast.observado == by_year[2025]).all()
    )
    assert forecast.previsto.between(0, np.inf, inclusive="left").all()
    model_error, baseline_error = (
        ((np.log1p(predicted) - np.log1p(by_year[2025])) ** 2).sum()
        for predicted in (forecast.previsto, by_year[2024])
    )
    assert model_error < 0.75 * baseline_error


def test_outbreak_prediction_beats_persistence_baseline(spark, sample):
    predictions = (
        queries.outbreak_prediction(spark, sample).toPandas().sort_values("mes")
    )
    num_positives = predictions.surto.sum()
    num_negatives = (~predictions.surto).sum()
    positive_ranks = predictions.probabilidade.rank()[predictions.surto]
    assert (positive_ranks.mean() - (num_positives + 1) / 2) / num_negatives > 0.93
    predictions["before"] = (
        predictions.surto.astype(float).groupby(predictions.codigo_municipio).shift()
    )
    later_months = predictions[predictions.mes > 1]
    baseline_error = (later_months.before != later_months.surto).mean()
    assert (
        (later_months.probabilidade - later_months.surto) ** 2
    ).mean() < 0.7 * baseline_error


@pytest.mark.parametrize(
    ("model", "output", "changed_from", "unchanged_to"),
    [(year_ahead, "previsto", 1, 12), (outbreak_next_month, "probabilidade", 6, 6)],
)
def test_predictions_have_no_target_leakage(
    spark, model, output, changed_from, unchanged_to
):
    rng = np.random.default_rng(0)
    series = {("dengue", str(level)): rng.poisson(level, 72) for level in range(1, 20)}

    def predict():
        df = model(monthly_cases(spark, series, 2020), SHORT_PERIOD)
        return df.where(col("mes") <= unchanged_to).select(
            "codigo_municipio", "mes", output
        )

    before = predict().collect()
    for counts in series.values():
        counts[59 + changed_from :] += 50
    assert_rows(predict(), before)


@pytest.mark.parametrize("model", [year_ahead, outbreak_next_month])
def test_training_data_includes_earliest_years(spark, model):
    rng = np.random.default_rng(0)
    series = {("dengue", str(level)): rng.poisson(level, 228) for level in range(5, 15)}
    before = sorted(model(monthly_cases(spark, series, 2007)).collect())
    for counts in series.values():
        counts[:12] += 50
    after = sorted(model(monthly_cases(spark, series, 2007)).collect())
    assert max(abs(old[-1] - new[-1]) for old, new in zip(before, after)) > 0.01


@pytest.mark.parametrize("first_case", [0, 50])
def test_predictions_handle_short_history_and_no_outbreaks(spark, first_case):
    cases = monthly_cases(spark, {("dengue", "a"): np.arange(72) >= first_case}, 2020)
    forecasts = [row.previsto for row in year_ahead(cases, SHORT_PERIOD).collect()]
    probabilities = [
        row.probabilidade for row in outbreak_next_month(cases, SHORT_PERIOD).collect()
    ]
    assert len(forecasts) == 12 and all(0 <= count < 3 for count in forecasts)
    assert probabilities == pytest.approx([0] * 12, abs=0.01)


def assert_converged(coefficients, cases):
    """Assert that one more Newton step, computed on the unaggregated rows, is negligible."""
    fitted = pd.Series(dict(coefficients.collect()))
    shares = {
        name: cases[list(cols)].sum(axis=1) / cases.casos
        for name, cols in SHARE_FEATURES.items()
    }
    design = (
        pd.DataFrame(shares).clip(0, 1).join(pd.get_dummies(cases.doenca, dtype=float))
    )
    assert sorted(fitted.index) == sorted(design.columns)
    x = design[fitted.index].to_numpy()
    w = fitted.to_numpy()
    n = cases.casos.to_numpy()
    p = 1 / (1 + np.exp(-x @ w))
    gradient = x.T @ (n * p - np.clip(cases.evolucao_obito_agravo.to_numpy(), 0, n)) + w
    hessian = (x.T * (n * p * (1 - p))) @ x + np.eye(len(w))
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-5


def test_fatality_model_converges(spark, folder):
    cases = Delivery(spark, folder).annual_cases(counters=REQUIRED_COUNTERS).toPandas()
    assert_converged(
        queries.fatality_model(spark, folder), cases[cases.doenca != "hepatites"]
    )


def test_fatality_model_converges_with_perfect_separation_and_large_counts(spark):
    billion = 10**9
    rows = [
        ("a", billion, billion, billion, 0, 0, 0),
        ("a", 50 * billion, 0, 0, 0, 0, 5),
        ("b", 3, -1, 9, 0, 0, 3),
    ]
    counters_ddl = ", ".join(f"{name} bigint" for name in REQUIRED_COUNTERS[1:])
    schema = (
        f"doenca string, casos bigint, evolucao_obito_agravo bigint, {counters_ddl}"
    )
    cases = create_literal_df(spark, rows, schema)
    assert_converged(fit_fatality_model(cases), cases.toPandas())


def test_gamma_functions_match_known_values(spark):
    # Tabulated chi-squared quantiles for 1, 2, 7, 100 and 1000 degrees of freedom, divided by 2.
    expected_quantiles = {
        0.5: (0.00049103, 2.511943),
        1.0: (0.0253178, 3.688879),
        3.5: (0.844935, 8.006382),
        50.0: (37.11096, 64.78060),
        500.0: (457.1286, 544.7655),
    }
    shapes_df = create_literal_df(spark, [(x,) for x in expected_quantiles], "x double")
    shape = col("x")
    result_cols = [
        log_gamma(shape),
        gamma_quantile(shape, 0.025),
        gamma_quantile(shape, 0.975),
    ]
    for x, log_gamma_value, *quantiles in shapes_df.select(
        shape, *result_cols
    ).collect():
        assert log_gamma_value == pytest.approx(math.lgamma(x), abs=1e-6)
        assert quantiles == pytest.approx(expected_quantiles[x], rel=1e-3)


def test_smoothed_risks_are_accurate_and_intervals_cover_true_risk(spark):
    """Simulate risk as a smooth spatial trend times per-area and per-area-year random effects."""
    rng = np.random.default_rng(0)
    grid = pd.MultiIndex.from_product(
        [range(20), range(20), range(2015, 2025)], names=list("xyt")
    )
    x, y, year = (grid.get_level_values(name).to_numpy() for name in "xyt")
    area_effect, population_scale = (
        rng.lognormal(0, sigma, 400).repeat(10) for sigma in (0.3, 1)
    )
    risk = (
        np.exp(np.sin(x / 4 + year / 3) * 0.7)
        * area_effect
        * rng.lognormal(0, 0.15, 4000)
    )
    areas = pd.DataFrame(
        {"codigo_municipio": [f"{a}-{b}" for a, b in zip(x, y)], "ano": year}
    )
    areas = areas.assign(
        doenca="dengue", habitantes=(population_scale * 10_000).astype(int)
    )
    areas["casos"] = rng.poisson(risk * areas.habitantes / 4000)
    borders = [
        (f"{a}-{b}", f"{a + d}-{b + 1 - d}") for a, b in set(zip(x, y)) for d in (0, 1)
    ]

    areas_df = spark.createDataFrame(areas)
    graph = BorderGraph(
        create_literal_df(spark, borders, "codigo_a string, codigo_b string")
    )
    risks = estimate_relative_risks(
        AreaTable(areas_df, areas_df.drop("doenca", "casos"), ["dengue"]), graph
    )
    fitted = areas.merge(risks.toPandas())
    true_risk = risk * fitted.habitantes / 4000 / fitted.esperados

    assert (
        0.92
        < true_risk.between(fitted.limite_inferior, fitted.limite_superior).mean()
        < 0.99
    )
    smoothed_error, raw_error = (
        (fitted[name] - true_risk) ** 2 for name in ("risco_relativo", "razao_bruta")
    )
    assert smoothed_error.mean() < 0.3 * raw_error.mean()


def test_smoothed_risks_predict_held_out_cases_better_than_raw_ratios(spark, sample):
    delivery = Delivery(spark, sample)
    keys = ["codigo_municipio", "ano"]
    cases = delivery.annual_cases().where("doenca = 'esquistossomose'").toPandas()
    train_counts = np.random.default_rng(0).binomial(cases.casos, 0.5)
    held_out = (
        cases.assign(held_out=cases.casos - train_counts).groupby(keys).held_out.sum()
    )
    areas = AreaTable(
        spark.createDataFrame(cases.assign(casos=train_counts)),
        delivery.yearly_population(),
    )
    fitted = estimate_relative_risks(areas, BorderGraph(delivery.borders())).toPandas()
    fitted = fitted.join(held_out, on=keys).fillna(0)
    smoothed_error, raw_error, national_error = (
        ((fitted.held_out - risk * fitted.esperados) ** 2 / fitted.esperados).sum()
        for risk in (fitted.risco_relativo, fitted.razao_bruta, 1)
    )
    assert smoothed_error < 0.9 * min(raw_error, national_error)


def test_risks_are_within_their_intervals_on_dirty_data(spark, dirty_delivery):
    risks = queries.smoothed_risk_model(spark, dirty_delivery).toPandas()
    assert (
        len(risks) and not risks.duplicated(["doenca", "codigo_municipio", "ano"]).any()
    )
    assert risks.risco_relativo.between(
        risks.limite_inferior, risks.limite_superior
    ).all()
    totals = risks.groupby(["doenca", "ano"])[["casos", "esperados"]].sum()
    np.testing.assert_allclose(totals.esperados, totals.casos)
