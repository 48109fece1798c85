"""Case fatality risk as a function of the disease and the elderly and rural shares of cases."""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log

from casetrack.errors import CasetrackError
from casetrack.functions.numbers import clip
from casetrack.schema import CASES, DEATHS, DISEASE, silver_name
from casetrack.session import create_literal_df
from casetrack.sources.scratch import materialize

# Each feature is the sum of these count columns divided by the row's case count.
SHARE_FEATURES = {
    "idosos": ("faixa_etaria_60_64", "faixa_etaria_65_69", "faixa_etaria_70_79"),
    "rural": ("zona_rural",),
}
REQUIRED_COUNTERS = (
    DEATHS,
    *(name for names in SHARE_FEATURES.values() for name in names),
)

TOLERANCE = 1e-4
MAX_ITERATIONS = 100


def fit_fatality_model(cases: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit an L2-regularized logistic regression of case fatality with one intercept per disease.

    Intercepts are regularized too, so they stay finite for diseases with no deaths. Newton's method
    converges in a few iterations, each collecting only a few aggregates per disease to the driver.
    """
    shares = [
        clip(expr(" + ".join(counters)) / col(CASES), 0.0, 1.0).alias(name)
        for name, counters in SHARE_FEATURES.items()
    ]
    deaths = clip(col(silver_name(DEATHS)), 0, col(CASES))
    aggregations = [F.sum(CASES).alias(CASES), F.sum(deaths).alias("deaths")]
    strata_df = materialize(cases.groupBy(DISEASE, *shares).agg(*aggregations))
    log_odds = log((F.sum("deaths") + 1) / (F.sum(CASES) - F.sum("deaths") + 1))
    crude_log_odds = dict(strata_df.groupBy(DISEASE).agg(log_odds).collect())
    initial_coefficients = np.array(
        [0.0] * len(SHARE_FEATURES) + list(crude_log_odds.values())
    )
    coefficients = _minimize(
        _Objective(strata_df, list(crude_log_odds), l2_penalty), initial_coefficients
    )
    terms = list(zip([*SHARE_FEATURES, *crude_log_odds], coefficients.tolist()))
    return create_literal_df(
        cases.sparkSession, terms, "termo string, coeficiente double"
    )


@dataclass(frozen=True)
class _Objective:
    """Penalized negative log-likelihood. Coefficients are ordered as slopes, then intercepts."""

    strata: DataFrame
    diseases: list[str]
    penalty: float

    def at(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and the Newton step at the given coefficients."""
        loss = self.penalty * coefficients @ coefficients / 2
        gradient = self.penalty * coefficients
        hessian = self.penalty * np.eye(len(coefficients))
        for row in self._sums_by_disease(coefficients).collect():
            indices = [
                *range(len(SHARE_FEATURES)),
                len(SHARE_FEATURES) + self.diseases.index(row[DISEASE]),
            ]
            loss += row["loss"]
            gradient[indices] += row["gradient"]
            hessian[np.ix_(indices, indices)] += np.reshape(
                row["curvature"], (len(indices), -1)
            )
        return loss, -np.linalg.solve(hessian, gradient)

    def _sums_by_disease(self, coefficients: np.ndarray) -> DataFrame:
        slopes = coefficients[: len(SHARE_FEATURES)].tolist()
        intercepts = coefficients[len(SHARE_FEATURES) :].tolist()
        coefficient_rows = [
            (disease, [*slopes, intercept])
            for disease, intercept in zip(self.diseases, intercepts)
        ]
        spark = self.strata.sparkSession
        features = [*SHARE_FEATURES, "1"]
        coefficients_df = create_literal_df(
            spark, coefficient_rows, f"{DISEASE} string, w array<double>"
        )
        gradient_sql = ", ".join(f"sum(({CASES} * p - deaths) * {a})" for a in features)
        hessian_sql = ", ".join(
            f"sum({CASES} * p * (1 - p) * {a} * {b})"
            for a, b in product(features, features)
        )
        loss_sql = f"sum({CASES} * (greatest(z, 0) + log1p(exp(-abs(z)))) - deaths * z)"
        return (
            self.strata.join(broadcast(coefficients_df), DISEASE)
            .withColumn(
                "z", expr(" + ".join(f"w[{i}] * {a}" for i, a in enumerate(features)))
            )
            .withColumn("p", expr("1 / (1 + exp(-z))"))
            .groupBy(DISEASE)
            .agg(
                expr(loss_sql).alias("loss"),
                expr(f"array({gradient_sql})").alias("gradient"),
                expr(f"array({hessian_sql})").alias("curvature"),
            )
        )


def _minimize(objective: _Objective, coefficients: np.ndarray) -> np.ndarray:
    loss, step = objective.at(coefficients)
    for _ in range(MAX_ITERATIONS):
        if np.abs(step).max() < TOLERANCE:
            return coefficients + step
        next_loss, next_step = objective.at(coefficients + step)
        if next_loss <= loss or np.isclose(next_loss, loss, rtol=1e-12):
            coefficients = coefficients + step
            loss = next_loss
            step = next_step
        else:
            step /= 2
    raise CasetrackError(
        f"the fatality model has not converged in {MAX_ITERATIONS} passes"
    )
