"""Date expressions that are independent of the session time zone.

A *month index* is `12 * year + month - 1`, so consecutive months differ by one, even across years.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    unix_seconds,
)

from casetrack.schema import Period

SECONDS_PER_DAY = 86_400

_VALID_MONTH_STRINGS = [str(month) for month in range(1, 13)] + [
    f"0{month}" for month in range(1, 10)
]


def is_year_in_period(year_str: Column, period: Period) -> Column:
    """Check whether the string exactly matches a year in the period."""
    return year_str.isin([str(year) for year in period.years])


def is_valid_month(month_str: Column) -> Column:
    """Check whether the string exactly matches a month from 1 to 12, optionally zero-padded."""
    return month_str.isin(_VALID_MONTH_STRINGS)


def to_month_index(year: Column | int, month: Column | int) -> Column | int:
    """Convert a year and month, given as columns or integers, to a month index."""
    return year * 12 + month - 1


def month_index_to_year(month_index: Column) -> Column:
    """Extract the year from a month index."""
    return floor(month_index / 12).cast("int")


def month_index_to_month(month_index: Column) -> Column:
    """Extract the calendar month (1 to 12) from a month index."""
    return (month_index % 12 + 1).cast("int")


def month_index_to_date(month_index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date(
        month_index_to_year(month_index), month_index_to_month(month_index), lit(1)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_month_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to the month index of its UTC date."""
    utc_date = to_utc_date(timestamp)
    return to_month_index(F.year(utc_date), F.month(utc_date))
