"""Predefined queries that run the data quality checks on a delivery directory."""

from pyspark.sql import DataFrame, SparkSession

from casetrack.delivery import Delivery
from casetrack.operators.cases import filter_valid_dates
from casetrack.operators.cleaning import clean_facts
from casetrack.quality.keys import (
    find_truncated_codes,
    find_duplicate_codes,
    find_duplicate_keys,
    find_unmatched_codes,
)
from casetrack.quality.profile import profile_columns
from casetrack.quality.quarantine import REASON, ValidatedTable
from casetrack.quality.reconciliation import (
    reconcile_layers,
    compare_grains,
    find_source_overlap,
)
from casetrack.quality.reporting import (
    completeness,
    find_isolated_spikes,
    find_reporting_gaps,
)
from casetrack.schema import COUNTERS, DENGUE_SOURCES, DISEASE, MONTHLY_CASES, Grain
from casetrack.sources.folder import FACT_TABLES
from casetrack.sources.scratch import scratch_path


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and numeric anomalies in every raw fact table column."""
    delivery = Delivery(spark, data_dir)
    return profile_columns({name: delivery.table(name) for name in FACT_TABLES})


def monthly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the raw monthly rows, and return the quarantined rows with reasons."""
    delivery = Delivery(spark, data_dir)
    path = scratch_path(spark, "validated")
    validated = ValidatedTable.write(
        delivery.monthly(), delivery.municipalities(), path
    )
    return validated.quarantined().select(
        DISEASE, *Grain.MONTHLY.keys, MONTHLY_CASES, REASON
    )


def repeated_code_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension codes and how much they inflate the gold totals."""
    delivery = Delivery(spark, data_dir)
    return find_duplicate_codes(delivery.resident(Grain.ANNUAL), delivery.names())


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact codes missing from the dimension, with row counts, cases and year range."""
    delivery = Delivery(spark, data_dir)
    annual = delivery.cleaned(Grain.ANNUAL)
    monthly = delivery.cleaned(Grain.MONTHLY)
    return find_unmatched_codes(annual, monthly, delivery.names(), delivery.states())


def cut_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes truncated to the key width, with the municipalities and cases that collide."""
    delivery = Delivery(spark, data_dir)
    return find_truncated_codes(
        delivery.resident(Grain.ANNUAL), delivery.resident(Grain.MONTHLY)
    )


def repeated_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate monthly keys, with case totals including and excluding identical rows."""
    return find_duplicate_keys(clean_facts(Delivery(spark, data_dir).monthly()))


def annual_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between annual and monthly resident case totals per municipality."""
    delivery = Delivery(spark, data_dir)
    return compare_grains(
        delivery.resident(Grain.ANNUAL), delivery.resident(Grain.MONTHLY)
    )


def dengue_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months reported by both dengue sources, where summing may double-count patients."""
    return find_source_overlap(
        Delivery(spark, data_dir).monthly_cases(), *DENGUE_SOURCES
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and case counts from the sources through to gold."""
    delivery = Delivery(spark, data_dir)
    annual = delivery.conformed(Grain.ANNUAL)
    monthly = delivery.conformed(Grain.MONTHLY)
    return reconcile_layers(annual, monthly, delivery.names(), delivery.registry())


def breakdown_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of age, sex, race, outcome and zone per disease and year."""
    return completeness(Delivery(spark, data_dir).annual_cases(counters=COUNTERS))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of six months or more in which a municipality sent no monthly report."""
    return find_reporting_gaps(
        filter_valid_dates(Delivery(spark, data_dir).monthly(), Grain.MONTHLY)
    )


def implausible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated monthly spikes that suggest data entry errors rather than outbreaks."""
    return find_isolated_spikes(Delivery(spark, data_dir).monthly_cases())
