"""Outbreak detection using endemic channels, consecutive-month episodes and CUSUM."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from casetrack.functions.arrays import as_matrix
from casetrack.functions.dates import month_index_to_date, to_month_index
from casetrack.operators.cases import pivot_cases_to_array, sum_cases
from casetrack.operators.series import (
    SERIES,
    SERIES_KEYS,
    STEP,
    date_of_step,
    dense_series,
)
from casetrack.schema import CASES, DEFAULT_PERIOD, MONTH, YEAR, Period

# The baseline is the same month in the previous five years, so the first five are not evaluated.
BASELINE_YEARS = 5
_FIRST_EVALUATED_STEP = 12 * BASELINE_YEARS

_ALARM_SCHEMA = "doenca string, codigo_municipio string, passo int, casos bigint, esperado bigint, soma bigint"


def assign_channel_bands(
    cases: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Assign each month with cases to an endemic channel band using its baseline quartiles."""
    count = col(CASES)
    band = (
        when(count > col("q3"), "epidemia")
        .when(count > col("mediana"), "alerta")
        .when(count >= col("q1"), "seguranca")
        .otherwise("exito")
    )
    baseline = sort_array(
        F.slice("years", col("index") - BASELINE_YEARS + 1, BASELINE_YEARS)
    )
    quartiles = ["baseline[1] AS q1", "baseline[2] AS mediana", "baseline[3] AS q3"]
    return (
        cases.groupBy(*SERIES_KEYS, MONTH)
        .agg(pivot_cases_to_array(YEAR, period.years).alias("years"))
        .select("*", posexplode("years").alias("index", CASES))
        .where((col("index") >= BASELINE_YEARS) & (count > 0))
        .withColumns({YEAR: col("index") + period.first, "baseline": baseline})
        .selectExpr(*SERIES_KEYS, YEAR, MONTH, CASES, *quartiles)
        .withColumn("faixa", band)
    )


def find_episodes(cases: DataFrame, min_cases: int = 10) -> DataFrame:
    """Find runs of consecutive months with at least `min_cases` each, with their size and peak."""
    month = col("month")
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    run_id = month - row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy(month))
    return (
        sum_cases(cases, *SERIES_KEYS, YEAR, MONTH)
        .where(col(CASES) >= min_cases)
        .withColumn("month", to_month_index(col(YEAR), col(MONTH)))
        .withColumn("run", run_id)
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            month_index_to_date(F.min(month)).alias("inicio"),
            month_index_to_date(F.max(month)).alias("fim"),
            month_index_to_date(max_by(month, struct(CASES, -month))).alias("pico"),
            F.count("*").cast("int").alias("meses"),
            F.sum(CASES).alias(CASES),
            F.max(CASES).alias("casos_pico"),
        )
        .drop("run")
    )


def detect_cusum_alarms(
    cases: DataFrame,
    period: Period = DEFAULT_PERIOD,
    slack: int = 1,
    min_excess: int = 10,
) -> DataFrame:
    """Return the months where the cumulative excess over the baseline median triggers an alarm.

    Each month adds its cases minus `esperado` (the baseline median) and `slack` to a sum floored
    at 0. When the sum reaches `min_excess + 2 * esperado`, an alarm fires and the sum resets. The
    reset makes each month depend on the previous one, so each task iterates over months and
    vectorizes across series.
    """

    def compute_alarms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = as_matrix(batch[SERIES]).T.copy()
            expected = np.zeros_like(counts)
            alarm_sums = np.full_like(counts, -1)
            cusum = 0
            for step in range(_FIRST_EVALUATED_STEP, len(counts)):
                baseline = np.sort(
                    counts[step - _FIRST_EVALUATED_STEP : step : 12], axis=0
                )
                expected[step] = baseline[BASELINE_YEARS // 2]
                cusum = np.maximum(cusum + counts[step] - expected[step] - slack, 0)
                is_alarm = cusum >= min_excess + 2 * expected[step]
                alarm_sums[step, is_alarm], cusum[is_alarm] = cusum[is_alarm], 0
            steps, series_idx = alarm_idx = np.nonzero(alarm_sums >= 0)
            keys = {key: batch[key].take(series_idx) for key in SERIES_KEYS}
            metrics = {
                CASES: counts[alarm_idx],
                "esperado": expected[alarm_idx],
                "soma": alarm_sums[alarm_idx],
            }
            yield pa.record_batch({**keys, STEP: steps.astype("int32"), **metrics})

    return (
        dense_series(cases, period)
        .mapInArrow(compute_alarms, _ALARM_SCHEMA)
        .withColumns(date_of_step(period))
        .select(*SERIES_KEYS, YEAR, MONTH, CASES, "esperado", "soma")
    )
