"""String expressions for normalizing codes and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    initcap,
    isnan,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, StructField

# All characters with the Unicode White_Space property. By default, `trim` only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASE_RUN_PATTERN = f"([{_CASED}]+|[^{_CASED}]+)"


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: trimming a character set is slow, and most values start and end with visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters, e.g. `ESTRELA D'OESTE` becomes `Estrela D'Oeste`.

    `initcap` only treats spaces as word boundaries, so it is applied to each run separately.
    """
    tokens = regexp_extract_all(text, lit(_CASE_RUN_PATTERN))
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def cast_key_to_string(field: StructField) -> Column:
    """Cast a key column to string, omitting the `.0` on whole numbers in fractional types."""
    value = col(quoted(field.name))
    if not isinstance(field.dataType, FractionalType):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return when(value == int_value, int_value.cast("string")).when(
        ~isnan(value), value.cast("string")
    )
