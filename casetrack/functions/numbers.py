"""Column expressions for counts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
)

from casetrack.functions.text import quoted

EPSILON = 1e-9
RATE_BASE = 100_000


def cast_to_count(field: StructField) -> Column:
    """Cast a source count to bigint, truncating toward zero and replacing null and NaN with 0.

    Non-numeric values fail the job, whether or not ANSI mode is enabled.
    """
    quoted_name = quoted(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return expr(f"coalesce(cast(nanvl({quoted_name}, 0) AS bigint), 0)")
    if isinstance(field.dataType, IntegralType | DecimalType):
        return expr(f"coalesce(cast({quoted_name} AS bigint), 0)")
    text = coalesce(col(quoted_name).cast("string"), lit("0"))
    error_message = concat(lit(f"{field.name} is not a number: "), text)
    return coalesce(
        text.try_cast("decimal(38,18)").cast("bigint"), raise_error(error_message)
    )


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum a value over the rows that match a condition, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def incidence_rate(cases: Column, population: Column) -> Column:
    """Compute cases per 100,000 population."""
    return safe_divide(cases * float(RATE_BASE), population)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with 0.0 to remove floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)
