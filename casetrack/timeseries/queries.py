"""Predefined monthly time series surveillance queries over a delivery directory."""

from pyspark.sql import DataFrame, SparkSession

from casetrack.delivery import Delivery
from casetrack.sources.scratch import scratch_path
from casetrack.sources.table import Table
from casetrack.timeseries.outbreaks import (
    assign_channel_bands,
    detect_cusum_alarms,
    find_episodes,
)
from casetrack.timeseries.profiles import build_dense_series, compute_state_seasonality
from casetrack.timeseries.summaries import (
    build_municipality_sketches,
    compute_monthly_percentiles,
    roll_up_sketches,
)


def monthly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly series with rolling and year-to-date totals."""
    return build_dense_series(Delivery(spark, data_dir).monthly_cases())


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly seasonal index and peak month per disease and state."""
    delivery = Delivery(spark, data_dir)
    return compute_state_seasonality(delivery.monthly_cases(), delivery.states())


def endemic_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cases with the quartiles of the same month in the previous five years."""
    return assign_channel_bands(Delivery(spark, data_dir).monthly_cases())


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months with at least 10 cases, with their length, size and peak."""
    return find_episodes(Delivery(spark, data_dir).monthly_cases())


def cusum_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM alarms for a sustained excess over each series' seasonal baseline."""
    return detect_cusum_alarms(Delivery(spark, data_dir).monthly_cases())


def approx_affected_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches of the municipalities with cases and compute all rollups from them."""
    delivery = Delivery(spark, data_dir)
    sketches = Table(spark, scratch_path(spark, "sketches"))
    sketches.replace(
        build_municipality_sketches(delivery.monthly_cases(), delivery.states())
    )
    return roll_up_sketches(sketches.read())


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of monthly municipal cases, for map legends and alert thresholds."""
    return compute_monthly_percentiles(Delivery(spark, data_dir).monthly_cases())
