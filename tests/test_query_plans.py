"""Tests for predicate pushdown, pruning and shuffles in the core query plans."""

import re

import pytest

from casetrack.dashboard.filters import Filters
from casetrack.dashboard.queries import filter_cases, top_ten_municipalities
from casetrack.delivery import Delivery
from casetrack.operators import totals
from casetrack.operators.conform import with_municipality_names
from casetrack.schema import Grain
from tests.support import assert_rows, plan_of


@pytest.fixture
def delivery(spark, configure, dirty_delivery):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return Delivery(spark, dirty_delivery)


def test_silver_avoids_shuffle_with_small_dimension(delivery):
    plan = plan_of(
        with_municipality_names(delivery.cleaned(Grain.MONTHLY), delivery.names())
    )
    assert "GreaterThanOrEqual(ano,2007), LessThanOrEqual(ano,2025)" in plan
    assert "Exchange hashpartitioning" not in plan


def test_gold_prunes_counter_columns_and_shuffles_facts_once(delivery):
    gold_df = totals.cases_by_municipality_year(
        delivery.resident(Grain.ANNUAL), delivery.names()
    )
    plan = plan_of(gold_df)
    assert plan.count("EqualTo(tipo_municipio,residencia)") == 4
    assert "faixa_etaria" not in plan and "latitude" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*doenca", plan)) == 1


def test_disease_filter_prunes_other_disease_tables(spark, delivery):
    plan = plan_of(top_ten_municipalities(spark, delivery.path))
    assert "dengue_anual" in plan and "hepatites_anual" not in plan
    assert "EqualTo(doenca,dengue)" in plan


@pytest.mark.parametrize("query", [filter_cases, top_ten_municipalities])
def test_year_filter_is_pushed_down_and_area_filter_precedes_aggregation(
    spark, delivery, query
):
    plan_above_scan, _, scan = plan_of(query(spark, delivery.path)).partition(
        "FileScan"
    )
    assert "StringStartsWith(ano,2024)" in scan.partition("\n")[0]
    assert plan_above_scan.rindex("partial_sum(casos_ano") < plan_above_scan.rindex(
        "LeftSemi"
    )


@pytest.mark.parametrize(
    "filters",
    [Filters(year="201"), Filters(year=2015, state="SP"), Filters(region="Sudeste")],
)
def test_filter_pushdown_preserves_malformed_years_and_padded_codes(
    spark, delivery, filters
):
    expected = filters.apply(filter_cases(spark, delivery.path, Filters())).collect()
    assert expected
    assert_rows(filter_cases(spark, delivery.path, filters), expected)
