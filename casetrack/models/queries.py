"""Query entry points that run the models on a delivery directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetrack.delivery import Delivery
from casetrack.models.baselines import fit_seasonal_baselines
from casetrack.models.fatality import REQUIRED_COUNTERS, fit_fatality_model
from casetrack.models.forecasts import outbreak_next_month, year_ahead
from casetrack.models.peers import find_nearest_neighbors, cluster_seasonal_profiles
from casetrack.models.risk import estimate_relative_risks
from casetrack.operators.cases import filter_diseases_with_outcomes
from casetrack.schema import DENGUE_SOURCES, DISEASE, Period
from casetrack.spatial.queries import load_areas_and_borders
from casetrack.timeseries.profiles import build_seasonal_profiles


def seasonal_trend_models(
    spark: SparkSession, data_dir: str, period: Period = Period(2019, 2025)
) -> DataFrame:
    """Fit a trend and annual seasonality baseline for each municipality and disease."""
    return fit_seasonal_baselines(
        Delivery(spark, data_dir).monthly_cases(period), period
    )


def forecast_monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last year's monthly cases alongside forecasts trained on earlier years."""
    return year_ahead(Delivery(spark, data_dir).monthly_cases())


def outbreak_prediction(
    spark: SparkSession, data_dir: str, disease: str = "dengue"
) -> DataFrame:
    """Predict the one-month-ahead outbreak probability for each municipality and month."""
    return outbreak_next_month(_load_disease_cases(spark, data_dir, [disease])).drop(
        DISEASE
    )


def similar_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's five nearest neighbors by dengue seasonality, to use as controls."""
    return find_nearest_neighbors(
        build_seasonal_profiles(_load_disease_cases(spark, data_dir, DENGUE_SOURCES))
    )


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into four clusters by dengue seasonality, for campaign scheduling."""
    return cluster_seasonal_profiles(
        build_seasonal_profiles(_load_disease_cases(spark, data_dir, DENGUE_SOURCES))
    )


def fatality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the log-odds of death by disease and by the elderly and rural shares of cases."""
    cases = Delivery(spark, data_dir).annual_cases(counters=REQUIRED_COUNTERS)
    return fit_fatality_model(filter_diseases_with_outcomes(cases))


def smoothed_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate relative risks and credible intervals, smoothed by neighbors and adjacent years."""
    return estimate_relative_risks(*load_areas_and_borders(Delivery(spark, data_dir)))


def _load_disease_cases(
    spark: SparkSession, data_dir: str, diseases: Sequence[str]
) -> DataFrame:
    return (
        Delivery(spark, data_dir)
        .monthly_cases()
        .where(col(DISEASE).isin(list(diseases)))
    )
