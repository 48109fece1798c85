"""Trend and annual seasonality baselines for monthly time series (Serfling regression)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    lit,
    log1p,
    size,
    sqrt,
    transform,
    zip_with,
)

from casetrack.functions.arrays import array_sum
from casetrack.functions.numbers import snap_to_zero
from casetrack.operators.series import SERIES, SERIES_KEYS, dense_series
from casetrack.schema import Period


def fit_seasonal_baselines(
    cases: DataFrame, period: Period, min_months: int = 12
) -> DataFrame:
    """Fit ln(1 + cases) by least squares for each series with at least `min_months` nonzero months.

    All series share one design matrix, so each coefficient is a fixed weighted sum of the series.
    `tendencia` is the trend per year, and `erro` is the root mean squared error (RMSE).
    """
    years = np.arange(12 * len(period.years)) / 12
    terms = {
        "nivel": np.ones_like(years),
        "tendencia": years,
        "cosseno": np.cos(2 * np.pi * years),
        "seno": np.sin(2 * np.pi * years),
    }
    weights = np.linalg.pinv(np.column_stack(list(terms.values())))
    coefficients = {
        name: array_sum(
            zip_with("logs", lit(row), lambda value, weight: value * weight)
        )
        for name, row in zip(terms, weights)
    }

    def squared_residual(value: Column, month_index: Column) -> Column:
        fitted = sum(
            col(name) * get(lit(term), month_index) for name, term in terms.items()
        )
        return (value - fitted) ** 2

    return (
        dense_series(cases, period)
        .withColumn("meses_com_casos", size(array_remove(SERIES, 0)))
        .where(col("meses_com_casos") >= min_months)
        .withColumn("logs", transform(SERIES, lambda count: log1p(count)))
        .withColumns(coefficients)
        .withColumn(
            "erro", sqrt(array_sum(transform("logs", squared_residual)) / len(years))
        )
        .withColumns({name: snap_to_zero(col(name)) for name in (*terms, "erro")})
        .select(*SERIES_KEYS, "meses_com_casos", *terms, "erro")
    )
