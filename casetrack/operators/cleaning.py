"""Bronze-layer cleaning rules: row filters and column type casts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField

from casetrack.errors import MissingColumnsError
from casetrack.functions.numbers import cast_to_count
from casetrack.functions.text import cast_key_to_string, quoted, strip, title_case
from casetrack.schema import (
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    NAME,
    ROLE,
    YEAR,
    Period,
)

STRING_KEY_COLUMNS = (CODE, YEAR, MONTH, ROLE)
MISSING_KEY = "0"


def require_columns(df: DataFrame, required: Iterable[str]) -> dict[str, StructField]:
    """Return all schema fields keyed by lowercase name, raising if a required column is missing."""
    fields = {field.name.lower(): field for field in df.schema}
    if missing := set(required) - set(fields):
        raise MissingColumnsError(missing)
    return fields


def clean_code(code: Column | str = CODE) -> Column:
    """Trim the municipality code and replace nulls with '0'."""
    return coalesce(strip(code), lit(MISSING_KEY))


def in_period(year: Column, period: Period = DEFAULT_PERIOD) -> Column:
    """Check whether a year is in the period by string comparison, so '2015.0' also matches."""
    return year.between(str(period.first), str(period.last))


def filter_to_period(facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Keep rows whose year is in the period. Rows with a null year are dropped."""
    year_field = require_columns(facts, [YEAR])[YEAR]
    return facts.where(in_period(cast_key_to_string(year_field), period))


def cast_columns(facts: DataFrame, unchanged: Iterable[str] = ()) -> DataFrame:
    """Cast key columns to strings and the rest to integer counts, filling nulls except in the year.

    Schemas vary by source, so the target type is determined by column name. `doenca` and the
    `unchanged` columns pass through.
    """
    passthrough_columns = {DISEASE, *unchanged}

    def cast_field(field: StructField) -> Column:
        name = field.name.lower()
        if name in passthrough_columns:
            return col(quoted(field.name))
        if name == CODE:
            return clean_code(cast_key_to_string(field))
        if name == YEAR:
            return cast_key_to_string(field)
        if name in STRING_KEY_COLUMNS:
            return coalesce(cast_key_to_string(field), lit(MISSING_KEY))
        return cast_to_count(field)

    return facts.select([cast_field(field).alias(field.name) for field in facts.schema])


def clean_facts(
    facts: DataFrame, period: Period = DEFAULT_PERIOD, unchanged: Iterable[str] = ()
) -> DataFrame:
    """Apply all bronze rules to a fact table. Duplicate rows and negative counts are preserved."""
    return cast_columns(filter_to_period(facts, period), unchanged)


def clean_municipalities(municipalities: DataFrame) -> DataFrame:
    """Trim the dimension's codes and names and title-case names, keeping nulls and duplicates."""
    fields = require_columns(municipalities, (CODE, NAME))
    return municipalities.select(
        strip(cast_key_to_string(fields[CODE])).alias(CODE),
        title_case(strip(cast_key_to_string(fields[NAME]))).alias(NAME),
    )
