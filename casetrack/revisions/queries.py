"""Predefined queries over the revision feed of a delivery directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetrack.delivery import Delivery
from casetrack.revisions.feed import ISSUED_AT, clean_revisions
from casetrack.revisions.history import build_version_history
from casetrack.revisions.merge import CurrentCounts, compute_revision_impact
from casetrack.revisions.timeliness import (
    summarize_reporting_delays,
    nowcast,
    compute_totals_at_cutoffs,
)
from casetrack.schema import Grain, Period
from casetrack.sources.scratch import scratch_path
from casetrack.sources.table import Table


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly counts, merge the revisions into them, and return the merged table."""
    delivery = Delivery(spark, data_dir)
    counts = CurrentCounts(spark, scratch_path(spark, "counts"))
    counts.load(delivery.cleaned(Grain.MONTHLY))
    counts.merge(clean_revisions(delivery.revisions()))
    return counts.read().drop(ISSUED_AT)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each revised count, with its validity interval."""
    history = Table(spark, scratch_path(spark, "history"))
    history.replace(
        build_version_history(clean_revisions(Delivery(spark, data_dir).revisions()))
    )
    return history.read()


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resident case totals before and after revisions, wherever a count changed."""
    delivery = Delivery(spark, data_dir)
    return compute_revision_impact(
        delivery.resident(Grain.MONTHLY), clean_revisions(delivery.revisions())
    )


def totals_as_of(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2023, 2, 1),
    last_cutoff: date = date(2026, 4, 1),
) -> DataFrame:
    """Return the feed's point-in-time yearly totals as of the start of each month."""
    return compute_totals_at_cutoffs(
        clean_revisions(Delivery(spark, data_dir).revisions()),
        first_cutoff,
        last_cutoff,
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting delay of monthly counts in days, per disease, state and year."""
    delivery = Delivery(spark, data_dir)
    return summarize_reporting_delays(delivery.revisions(), delivery.states())


def nowcast_cases(
    spark: SparkSession, data_dir: str, period: Period = Period(2023, 2025)
) -> DataFrame:
    """Estimate cases for the last six months of the period, adjusting for reporting delay."""
    return nowcast(Delivery(spark, data_dir).revisions(), period)
