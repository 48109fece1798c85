"""Log-gamma and gamma quantile expressions, which Spark SQL does not provide."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, get, lit, log, log2, sqrt

# The quantile lookup table covers shapes from 2**-8 to 2**6. For larger shapes, the
# Wilson-Hilferty approximation is just as accurate.
_LOWEST_POWER, _HIGHEST_POWER = -8, 6
_ENTRIES_PER_DOUBLING = 16


def log_gamma(x: Column) -> Column:
    """Approximate the log-gamma function for positive `x`, to about six decimal places."""
    z = x + 4
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2
    correction = 1 / (12 * z) - 1 / (360 * z * z * z)
    return stirling + correction - log(x * (x + 1) * (x + 2) * (x + 3))


def gamma_quantile(shape: Column, probability: float) -> Column:
    """Approximate a quantile of the gamma distribution with rate 1, for shapes of 1/256 or more."""
    num_entries = (_HIGHEST_POWER - _LOWEST_POWER) * _ENTRIES_PER_DOUBLING + 1
    shapes = np.logspace(_LOWEST_POWER, _HIGHEST_POWER, num_entries, base=2)
    lookup_table = lit(_compute_log_quantiles(shapes, probability))
    position = (log2(shape) - _LOWEST_POWER) * _ENTRIES_PER_DOUBLING
    index = position.cast("int")
    lower = get(lookup_table, index)
    upper = get(lookup_table, index + 1)
    interpolated = exp(lower + (position - index) * (upper - lower))
    z_score = NormalDist().inv_cdf(probability)
    return coalesce(
        interpolated, shape * (1 - 1 / (9 * shape) + z_score / (3 * sqrt(shape))) ** 3
    )


def _compute_log_quantiles(shapes: np.ndarray, probability: float) -> np.ndarray:
    """Compute the log quantile for each shape by bisection on the power series of the CDF."""
    log_factorial = np.array([math.lgamma(shape + 1) for shape in shapes])
    divisors = shapes[:, None] + np.arange(1, 400)
    low = np.full(len(shapes), -700.0)
    high = np.full(len(shapes), math.log(200))
    for _ in range(50):
        mid = (low + high) / 2
        series = 1 + np.cumprod(np.exp(mid)[:, None] / divisors, axis=1).sum(axis=1)
        too_low = (
            np.exp(shapes * mid - np.exp(mid) - log_factorial) * series < probability
        )
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return low
