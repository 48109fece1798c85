"""Tests for the value and column cleaning rules of the bronze and silver layers."""

import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from casetrack.errors import MissingColumnsError
from casetrack.functions.text import WHITE_SPACE, strip, title_case
from casetrack.operators.cleaning import clean_facts, clean_municipalities
from casetrack.operators.conform import (
    truncate_keys,
    conform_annual,
    union_tables,
    with_municipality_names,
)
from casetrack.operators.geography import build_official_states, with_geography
from casetrack.operators.totals import filter_residents
from casetrack.schema import COUNTERS, Period, silver_name
from casetrack.session import create_literal_df
from tests.support import assert_rows, random_texts, collect_row_counts

KEYS_SCHEMA = "codigo_municipio string, ano string, mes string, tipo_municipio string"
NAMES = "codigo_municipio string, nome_municipio string"


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    texts = random_texts(WHITE_SPACE + "a1~!é\U0001f600\u200b" * 4)
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    assert_rows(
        df.select("text", strip("text")), [(text, text.strip()) for text in texts]
    )


def test_title_case_capitalizes_after_non_letters(spark):
    texts = random_texts("aZçÇãÉß '-.1º\u0303\n中\U00010400")
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    assert_rows(
        df.select("text", title_case("text")), [(text, text.title()) for text in texts]
    )


def test_clean_municipalities_preserves_nulls_blanks_and_duplicates(spark):
    rows = [
        (None, None),
        (" ", "\t"),
        ("1 ", "RIO DE JANEIRO"),
        ("1", "rio de janeiro"),
    ]
    cleaned = clean_municipalities(create_literal_df(spark, rows, NAMES))
    assert_rows(cleaned, [(None, None), ("", ""), *[("1", "Rio De Janeiro")] * 2])


def test_years_are_compared_as_strings(spark):
    in_range = ["2007", "2025", "201", "2010.0", "2015*", "2024 "]
    out_of_range = [None, "2006", "2026", "2025.0", "IGN", " 2024", ""]
    facts = create_literal_df(
        spark, [(year,) for year in in_range + out_of_range], "ano string"
    )
    assert_rows(clean_facts(facts), [(year,) for year in in_range])
    assert_rows(
        clean_facts(facts, Period(2025, 2026)), [("2025",), ("2025.0",), ("2026",)]
    )


def test_period_rejects_reversed_years():
    with pytest.raises(ValueError):
        Period(2025, 2007)


def test_null_keys_become_zero_and_only_municipality_code_is_stripped(spark):
    facts = create_literal_df(
        spark, [(None, "2020", None, None), (" ", "2020", " 3", " x ")], KEYS_SCHEMA
    )
    assert_rows(
        clean_facts(facts), [("0", "2020", "0", "0"), ("", "2020", " 3", " x ")]
    )


def test_whole_number_keys_are_cast_without_decimal_suffix(spark):
    rows = [(355030.0, 2020, 1.5), (math.nan, 2020, None)]
    facts = create_literal_df(
        spark, rows, "codigo_municipio double, ano int, mes double"
    )
    assert_rows(clean_facts(facts), [("355030", "2020", "1.5"), ("0", "2020", "0")])


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("double", [2.9, -2.9, math.nan, None, 1e15], [2, -2, 0, 0, 10**15]),
        ("decimal(12,2)", [Decimal("2.99"), Decimal("-0.50"), None], [2, 0, 0]),
        ("int", [-7, None], [-7, 0]),
        ("string", ["12", " 2.9 ", None], [12, 2, 0]),
    ],
)
def test_counts_truncate_toward_zero(spark, kind, values, expected):
    facts = create_literal_df(
        spark, [("2020", value) for value in values], f"ano string, `a.b` {kind}"
    )
    cleaned = clean_facts(facts)
    assert cleaned.dtypes == [("ano", "string"), ("a.b", "bigint")]
    assert_rows(cleaned, [("2020", count) for count in expected])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_non_numeric_count_raises(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    facts = create_literal_df(
        spark, [("2020", "muitos")], "ano string, casos_ano string"
    )
    with pytest.raises(PySparkException, match="casos_ano is not a number: muitos"):
        clean_facts(facts).collect()


@pytest.fixture
def partial_annual(spark):
    schema = (
        "EXTRA int, Faixa_Etaria_1_Ano int, CASOS_ANO int, tipo_municipio string, ano string, "
        "codigo_municipio string, doenca string"
    )
    return create_literal_df(
        spark, [(9, 2, 5, "residencia", "2020", "1", "dengue")], schema
    )


def test_conform_ignores_column_order_and_case_and_fills_missing_counters(
    partial_annual,
):
    conformed = conform_annual(partial_annual)
    assert conformed.columns[4:-1] == [silver_name(counter) for counter in COUNTERS]
    assert_rows(conformed, [("1", "2020", "residencia", 5, 2, *[0] * 22, "dengue")])


def test_strict_conform_reports_all_missing_counters(partial_annual):
    with pytest.raises(MissingColumnsError) as exc_info:
        conform_annual(partial_annual, strict=True)
    assert exc_info.value.columns == tuple(sorted(COUNTERS[1:]))


def test_case_count_column_is_always_required(partial_annual):
    with pytest.raises(MissingColumnsError, match="casos_ano"):
        conform_annual(partial_annual.drop("casos_ano"))


def test_names_are_joined_on_full_code_before_truncation(spark):
    rows = [("12345678901", "2015.0", "1.0", "x"), ("9", "201", "12", "x")]
    facts = create_literal_df(spark, rows, KEYS_SCHEMA)
    names = [
        ("12345678901", "Distrito"),
        ("12345678901", "Outro"),
        ("1234567890", "Sede"),
    ]
    assert_rows(
        truncate_keys(
            with_municipality_names(facts, create_literal_df(spark, names, NAMES))
        ),
        [
            ("1234567890", "Distrito", "2015", "1.", "x"),
            ("1234567890", "Outro", "2015", "1.", "x"),
            ("9", None, "201", "12", "x"),
        ],
    )


def test_filter_residents_requires_exact_role_match(spark):
    roles = [
        ("residencia",),
        ("Residencia",),
        ("residencia ",),
        ("residência",),
        (None,),
    ]
    assert_rows(
        filter_residents(create_literal_df(spark, roles, "tipo_municipio string")),
        roles[:1],
    )


def test_union_preserves_duplicates_and_matches_columns_by_name(spark):
    first = create_literal_df(spark, [(1, 2)], "a int, b int")
    second = create_literal_df(spark, [(3, 1)], "c int, a int")
    assert_rows(
        union_tables([first, first, second]), [(1, 2, None), (1, 2, None), (1, None, 3)]
    )


def test_state_and_region_are_derived_from_code_prefix(spark):
    codes = create_literal_df(
        spark, [("355030",), ("53",), ("99",), ("0",)], "codigo_municipio string"
    )
    assert_rows(
        with_geography(codes, build_official_states(spark)),
        [("355030", "SP", "Sudeste"), ("53", "DF", "Centro-Oeste")]
        + [("99", None, None), ("0", None, None)],
    )


def test_built_in_states_match_source_table(spark, samples):
    source_states = spark.read.parquet(str(samples / "sf0.001" / "estado.parquet"))
    assert collect_row_counts(build_official_states(spark)) == collect_row_counts(
        source_states
    )
