"""Gap-filled monthly series and seasonal profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    posexplode,
    reverse,
    size,
    transform,
    when,
)

from casetrack.operators.geography import with_geography
from casetrack.operators.series import (
    SERIES,
    SERIES_KEYS,
    STEP,
    dense_series,
    each_month,
    months_ago,
    twelve_months,
)
from casetrack.schema import (
    CASES,
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    STATE,
    YEAR,
    Period,
)

PROFILE = "perfil"


def build_dense_series(cases: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Gap-fill each series from first to last case, adding rolling 12-month and YTD totals."""
    has_cases = col("has_cases")
    series = (
        dense_series(cases, period)
        .withColumn("has_cases", transform(SERIES, lambda count: count > 0))
        .withColumn("first", array_position(has_cases, True) - 1)
        .withColumn("last", size(has_cases) - array_position(reverse(has_cases), True))
    )
    lagged_counts = [months_ago(lag) for lag in range(12)]
    ytd_counts = [
        when(col(MONTH) > lag, n).otherwise(0) for lag, n in enumerate(lagged_counts)
    ]
    return (
        each_month(series, period)
        .where(col(STEP).between(col("first"), col("last")))
        .withColumns(
            {"casos_12_meses": sum(lagged_counts), "casos_no_ano": sum(ytd_counts)}
        )
        .select(*SERIES_KEYS, YEAR, MONTH, CASES, "casos_12_meses", "casos_no_ano")
    )


def compute_state_seasonality(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the seasonal index (cases / monthly mean) and peak month per disease and state."""
    peak_month = array_position("months", array_max("months"))
    return (
        with_geography(cases, states)
        .groupBy(DISEASE, STATE)
        .agg(twelve_months().alias("months"), F.sum(CASES).alias("total"))
        .select("*", posexplode("months").alias(STEP, CASES))
        .select(
            DISEASE,
            STATE,
            (col(STEP) + 1).alias(MONTH),
            CASES,
            (col(CASES) * 12.0 / col("total")).alias("indice"),
            (col(STEP) + 1 == peak_month).alias("pico"),
        )
    )


def build_seasonal_profiles(cases: DataFrame, min_cases: int = 50) -> DataFrame:
    """Compute case shares by calendar month (`perfil`) for municipalities reaching `min_cases`."""
    return (
        cases.groupBy(CODE)
        .agg(twelve_months().alias("months"), F.sum(CASES).alias(CASES))
        .where(col(CASES) >= min_cases)
        .select(
            CODE, CASES, transform("months", lambda n: n / col(CASES)).alias(PROFILE)
        )
    )
