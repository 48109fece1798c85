"""Compare sketch-based approximate aggregates with exact results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from casetrack.delivery import Delivery
from casetrack.operators.geography import with_geography
from casetrack.timeseries.queries import (
    approx_affected_municipalities,
    approx_case_quantiles,
)


@pytest.fixture(params=["sample", "dirty"])
def delivery(request, spark, samples, dirty_delivery):
    return Delivery(
        spark, dirty_delivery if request.param == "dirty" else str(samples / "sf0.1")
    )


def test_approx_affected_municipalities_is_within_tolerance_for_all_rollups(
    spark, delivery
):
    cases_df = with_geography(delivery.monthly_cases(), delivery.states())
    exact_df = (
        cases_df.fillna("none", "regiao")
        .cube("doenca", col("ano").cast("string"), "regiao")
        .agg(F.sum("casos"), count_distinct("codigo_municipio"))
        .fillna({"doenca": "TODOS", "ano": "TODOS", "regiao": "BR"})
        .where("regiao != 'none'")
    )
    expected = {
        tuple(key): (cases, pytest.approx(n, rel=0.04))
        for *key, cases, n in exact_df.collect()
    }
    estimates = approx_affected_municipalities(spark, delivery.path).collect()
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_approx_quantile_rank_error_is_within_half_a_percentile(spark, delivery):
    monthly_df = (
        delivery.monthly_cases()
        .groupBy("doenca", "ano", "codigo_municipio", "mes")
        .sum()
    )
    values = dict(
        list(monthly_df.toArrow().to_pandas().groupby(["doenca", "ano"])["sum(casos)"])
    )
    estimates = approx_case_quantiles(spark, delivery.path).collect()
    assert len(estimates) == 4 * len(values)
    for disease, year, percentile, count, value in estimates:
        group_values = values[disease, year]
        assert count == len(group_values) and (group_values == value).any()
        assert 100 * (group_values < value).mean() <= percentile + 0.5
        assert 100 * (group_values <= value).mean() >= percentile - 0.5
