"""Predefined streaming queries over a delivery directory.

Each query streams all available data from a delivered table and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from casetrack.delivery import Delivery
from casetrack.sources.scratch import scratch_path
from casetrack.streaming.follow import run_stream


def stream_silver_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming monthly rows, add municipality names, and append them to silver."""
    return _run_fresh_stream("silver", Delivery(spark, data_dir))


def stream_gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly gold series, including late-arriving rows."""
    return _run_fresh_stream("gold", Delivery(spark, data_dir))


def stream_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live top ten of municipalities per disease and year."""
    return _run_fresh_stream("ranking", Delivery(spark, data_dir))


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current monthly counts from late, duplicate and out-of-order revisions."""
    return _run_fresh_stream("counts", Delivery(spark, data_dir))


def stream_revision_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the revision feed: daily volume, deletes and late arrivals per state."""
    return _run_fresh_stream("volume", Delivery(spark, data_dir))


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when a month reaches 5 cases and 30 per 100,000 inhabitants in a municipality."""
    return _run_fresh_stream("alerts", Delivery(spark, data_dir))


def _run_fresh_stream(name: str, delivery: Delivery) -> DataFrame:
    return run_stream(name, delivery, scratch_path(delivery.spark, name))
