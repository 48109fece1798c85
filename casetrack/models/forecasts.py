"""Global autoregressive forecasting models, each fitted across all time series.

Both models use lagged values of ln(1 + cases) as features. The last year of the period is held out
for prediction, and all earlier years are used for training.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    exp,
    explode,
    expm1,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    transform,
    when,
)

from casetrack.operators.series import (
    SERIES,
    SERIES_KEYS,
    STEP,
    date_of_step,
    dense_series,
)
from casetrack.schema import CASES, DEFAULT_PERIOD, MONTH, Period
from casetrack.sources.scratch import materialize

# A series is forecast only if it had a case within this many months before the forecast year.
ACTIVE_MONTHS = 36
RIDGE_PENALTY = 0.001


def year_ahead(cases: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return the last year's monthly actuals (`observado`) and forecasts (`previsto`).

    Only active series are included. The baseline is the same month's mean over the previous three
    years, and a ridge regression predicts the residual.
    """
    baseline = _mean_of_lags([12, 24, 36])
    is_december = col(MONTH) == 12
    features = [
        *[_mean_of_lags([lag]) for lag in (12, 24, 36)],
        _mean_of_lags([48, 60]),
        _mean_of_lags([13, 25, 37]),
        # Avoid data leakage: for December, lag 11 falls within the forecast year.
        when(is_december, _mean_of_lags([23, 35, 47])).otherwise(
            _mean_of_lags([11, 23, 35])
        ),
        _mean_of_lags(f"{MONTH} + {lag}" for lag in range(12)),
    ]
    train_df, test_df = _build_train_test_sets(cases, period, ACTIVE_MONTHS)
    correction = _fit_predict_ridge(train_df, log1p(CASES) - baseline, features)
    forecast = expm1(greatest(baseline + correction, lit(0.0))).alias("previsto")
    return test_df.select(*SERIES_KEYS, MONTH, col(CASES).alias("observado"), forecast)


def outbreak_next_month(
    cases: DataFrame, period: Period = DEFAULT_PERIOD, min_cases: int = 10
) -> DataFrame:
    """Return the outbreak label and one-month-ahead probability for each month of the last year.

    An outbreak is a month with at least `min_cases` cases. All series with cases in earlier years
    are included. The model is a logistic regression on recent and seasonal lags.
    """
    features = [
        *[_mean_of_lags([lag]) for lag in (1, 2, 3)],
        *[_mean_of_lags([lag, lag + 12, lag + 24]) for lag in (11, 12, 13)],
        _mean_of_lags(range(1, 13)),
    ]
    train_df, test_df = _build_train_test_sets(cases, period, 12 * len(period.years))
    is_outbreak = col(CASES) >= min_cases
    log_odds = _fit_predict_logistic(train_df, is_outbreak.cast("double"), features)
    probability = (1 / (1 + exp(-log_odds))).alias("probabilidade")
    return test_df.select(*SERIES_KEYS, MONTH, is_outbreak.alias("surto"), probability)


def _fit_predict_ridge(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a ridge regression from a single-pass Gram matrix and return the prediction column."""
    columns = [lit(1.0), *features, label]
    upper_indices = np.triu_indices(len(columns))
    design_df = train_df.select(
        [column.alias(f"x{i}") for i, column in enumerate(columns)]
    )
    sums = design_df.selectExpr(
        *[f"zeroifnull(sum(x{i} * x{j}))" for i, j in zip(*upper_indices)]
    ).first()
    gram = np.zeros((len(columns), len(columns)))
    gram[upper_indices] = gram.T[upper_indices] = sums
    centered_sum_squares = gram.diagonal() - gram[0] ** 2 / max(gram[0, 0], 1)
    regularized_gram = gram + RIDGE_PENALTY * np.diag(centered_sum_squares)
    intercept, *weights = np.linalg.lstsq(regularized_gram[:-1, :-1], gram[:-1, -1])[0]
    return _linear_predictor(features, weights, intercept)


def _fit_predict_logistic(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the log-odds column, or -inf if `train_df` is empty."""
    if train_df.isEmpty():
        return lit(-math.inf)
    feature_vector = array_to_vector(array(*features))
    estimator = LogisticRegression(family="binomial", regParam=0.0001, tol=0.0001)
    model = estimator.fit(
        train_df.select(label.alias("label"), feature_vector.alias("features"))
    )
    return _linear_predictor(features, model.coefficients, model.intercept)


def _linear_predictor(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    terms = [feature * float(weight) for feature, weight in zip(features, weights)]
    return sum(terms, lit(float(intercept)))


def _build_train_test_sets(
    cases: DataFrame, period: Period, active_months: int
) -> tuple[DataFrame, DataFrame]:
    """Return monthly train and test rows for series with cases in the `active_months` lookback."""
    log_counts = transform(SERIES, lambda count: log1p(count))
    series_df = materialize(dense_series(cases, period).withColumn("logs", log_counts))

    def explode_months(years: range) -> DataFrame:
        year_offsets = lit([12 * (year - period.first) for year in years]).cast(
            "array<int>"
        )
        year_start = col("january")
        lookback = least(year_start, lit(active_months))
        return (
            series_df.withColumn("january", explode(year_offsets))
            .where(array_max(F.slice(SERIES, year_start - lookback + 1, lookback)) > 0)
            .withColumn(STEP, explode(sequence(year_start, year_start + 11)))
            .withColumns({CASES: get(SERIES, col(STEP)), **date_of_step(period)})
        )

    return explode_months(period.years[:-1]), explode_months(period.years[-1:])


def _mean_of_lags(lags: Iterable[int | str]) -> Column:
    """Return the mean log count over the lags that fall within the period, or 0 if none do."""
    indices = [f"{STEP} - ({lag})" for lag in lags]
    sum_sql = " + ".join(f"coalesce(get(logs, {index}), 0)" for index in indices)
    count_sql = " + ".join(f"int({index} >= 0)" for index in indices)
    return expr(f"({sum_sql}) / greatest({count_sql}, 1)")
