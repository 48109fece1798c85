"""Gold aggregations: resident case totals computed from silver rows.

Each is a single grouped sum. Spark partially aggregates a hot municipality's rows within each task
before the shuffle. The same totals can be computed from bronze facts and the `names` dimension.
Facts are then pre-aggregated before any shuffle, so the dimension join is not skewed.

`gather` repartitions large inputs by code before aggregating. It is intended for stored silver
tables, which are cheap to profile first, and never changes the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, xxhash64

from casetrack.operators.compact import ColumnPacker
from casetrack.operators.conform import truncate_keys
from casetrack.operators.joins import PreparedLookup, find_hot_keys, join_lookup
from casetrack.schema import (
    ANNUAL_CASES,
    CODE,
    DISEASE,
    MONTH,
    MONTHLY_CASES,
    NAME,
    RESIDENCE,
    ROLE,
    TOTAL_CASES,
    YEAR,
)
from casetrack.session import tasks_for

# Below this silver row count, detecting and isolating hot keys is not worth the extra passes.
GATHERED_ROWS = 1_000_000


def filter_residents(facts: DataFrame) -> DataFrame:
    """Keep the rows that count cases by the patient's place of residence."""
    return facts.where(col(ROLE) == RESIDENCE)


def total_by_disease(
    annual: DataFrame, diseases: Sequence[str], names: DataFrame | None = None
) -> DataFrame:
    """Sum cases per disease. The total is null, not 0, for a disease without resident rows."""
    diseases_df = annual.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(diseases))).alias(DISEASE)
    )
    resident_df = (
        filter_residents(annual) if names is None else _sum_with_names(annual, names)
    )
    return (
        resident_df.select(DISEASE, ANNUAL_CASES)
        .unionByName(diseases_df, allowMissingColumns=True)
        .groupBy(DISEASE)
        .agg(F.sum(ANNUAL_CASES).alias(TOTAL_CASES))
    )


def cases_by_municipality_year(
    annual: DataFrame,
    names: DataFrame | None = None,
    strict: bool = False,
    gather: bool = False,
) -> DataFrame:
    """Sum cases per code, name, year and disease, truncating keys afterwards unless `strict`."""
    totals_df = _sum_with_names(annual, names, YEAR, gather=gather)
    return totals_df if strict else truncate_keys(totals_df)


def cases_by_municipality(
    annual: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Sum cases per code, name and disease over all years, truncating codes afterwards."""
    return truncate_keys(_sum_with_names(annual, names)).withColumnRenamed(
        ANNUAL_CASES, TOTAL_CASES
    )


def cases_monthly(
    monthly: DataFrame,
    names: DataFrame | PreparedLookup | None = None,
    strict: bool = False,
    gather: bool = False,
) -> DataFrame:
    """Sum cases per code, name, year, month and disease, truncating keys first unless `strict`."""
    df = filter_residents(monthly)
    sum_expr = F.sum(MONTHLY_CASES).alias(MONTHLY_CASES)
    if names is not None:
        preaggregated_df = df.groupBy(CODE, YEAR, MONTH, DISEASE).agg(sum_expr)
        df = join_lookup(df, names, [CODE], reduced=preaggregated_df)
    df = df if strict else truncate_keys(df)
    keys = CODE, NAME, YEAR, MONTH, DISEASE
    return (
        _sum_partitioned_by_code(df, keys, MONTHLY_CASES)
        if gather
        else df.groupBy(*keys).agg(sum_expr)
    )


def _sum_partitioned_by_code(
    df: DataFrame, keys: Sequence[str], cases_col: str
) -> DataFrame:
    """Sum by nearly unique grouping keys that include the code.

    Shuffling by all keys scatters codes and names, so they compress poorly in both the shuffle and
    the stored table. Partitioning by code lets them compress well. Hot codes are instead partially
    aggregated before the shuffle, to avoid skew.
    """
    df = df.select(*keys, cases_col)
    sum_expr = F.sum(cases_col).alias(cases_col)
    row_count = df.count()
    if row_count < GATHERED_ROWS:
        return df.groupBy(*keys).agg(sum_expr)
    num_partitions = tasks_for(df.sparkSession, row_count)
    is_hot_key = xxhash64(CODE).isin(
        list(find_hot_keys(df, [CODE], num_partitions).parts)
    )
    packer = ColumnPacker(df, row_count, kept=[CODE, NAME, DISEASE])
    repartitioned_df = packer.unpack(
        packer.pack(df.where(~is_hot_key)).repartition(num_partitions, CODE)
    )
    return (
        repartitioned_df.groupBy(*keys)
        .agg(sum_expr)
        .union(df.where(is_hot_key).groupBy(*keys).agg(sum_expr))
    )


def _sum_with_names(
    annual: DataFrame, names: DataFrame | None, *time_cols: str, gather: bool = False
) -> DataFrame:
    sum_expr = F.sum(ANNUAL_CASES).alias(ANNUAL_CASES)
    if names is None:
        df = filter_residents(annual)
        keys = (CODE, NAME, *time_cols, DISEASE)
        return (
            _sum_partitioned_by_code(df, keys, ANNUAL_CASES)
            if gather
            else df.groupBy(*keys).agg(sum_expr)
        )
    preaggregated_df = (
        filter_residents(annual).groupBy(CODE, *time_cols, DISEASE).agg(sum_expr)
    )
    # Reproduce silver's join fan-out: a fact appears once per dimension row with its code.
    weighted_cases = (col(ANNUAL_CASES) * coalesce("count", lit(1))).alias(ANNUAL_CASES)
    joined_df = preaggregated_df.join(names.groupBy(CODE, NAME).count(), CODE, "left")
    return joined_df.select(CODE, NAME, *time_cols, DISEASE, weighted_cases)
