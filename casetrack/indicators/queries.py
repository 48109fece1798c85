"""Built-in indicator queries that run on a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from casetrack.delivery import Delivery
from casetrack.indicators.ages import compute_age_standardized_rates
from casetrack.indicators.diseases import compute_disease_correlations, pivot_by_disease
from casetrack.indicators.ranks import compute_concentration, compute_yearly_ranks
from casetrack.indicators.rates import (
    compare_residence_and_notification,
    compute_demographics_by_state,
    compute_fatality_by_state,
    compute_incidence_quintiles,
)
from casetrack.indicators.trends import compute_robust_trends
from casetrack.operators.cases import select_case_rows, filter_diseases_with_outcomes
from casetrack.schema import (
    AGE_BANDS,
    COUNTERS,
    DEATHS,
    DEATHS_UNDER_INVESTIGATION,
    NOTIFICATION,
    RESIDENCE,
    Grain,
    Period,
)


def incidence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's annual incidence per 100,000 and its quintile for mapping."""
    delivery = Delivery(spark, data_dir)
    return compute_incidence_quintiles(delivery.annual_cases(), delivery.population())


def age_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's incidence, standardized to the national age distribution."""
    delivery = Delivery(spark, data_dir)
    cases = delivery.annual_cases(counters=AGE_BANDS)
    return compute_age_standardized_rates(
        cases, delivery.population_by_age(), delivery.states()
    )


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases by age, sex, race, outcome and zone in long format, per state and year."""
    delivery = Delivery(spark, data_dir)
    return compute_demographics_by_state(
        delivery.annual_cases(counters=COUNTERS), delivery.states()
    )


def case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare case fatality rates by disease, state and year with the national rate."""
    delivery = Delivery(spark, data_dir)
    cases = delivery.annual_cases(counters=[DEATHS, DEATHS_UNDER_INVESTIGATION])
    return compute_fatality_by_state(
        filter_diseases_with_outcomes(cases), delivery.states()
    )


def residence_vs_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases by place of residence and notification to show where non-residents get care."""
    annual_facts = Delivery(spark, data_dir).conformed(Grain.ANNUAL)
    return compare_residence_and_notification(
        select_case_rows(annual_facts, Grain.ANNUAL, roles=[RESIDENCE, NOTIFICATION])
    )


def year_over_year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes in each municipality's case count and national rank."""
    return compute_yearly_ranks(Delivery(spark, data_dir).annual_cases())


def case_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated cases are across municipalities, per disease and year."""
    return compute_concentration(Delivery(spark, data_dir).annual_cases())


def disease_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot resident cases to one row per municipality and year, with one column per disease."""
    return pivot_by_disease(Delivery(spark, data_dir).annual_cases())


def disease_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between diseases across municipalities."""
    return compute_disease_correlations(Delivery(spark, data_dir).annual_cases())


def municipality_trends(
    spark: SparkSession, data_dir: str, period: Period = Period(2014, 2025)
) -> DataFrame:
    """Estimate a trend per municipality and disease that is robust to isolated epidemic years."""
    return compute_robust_trends(Delivery(spark, data_dir).annual_cases(period), period)
