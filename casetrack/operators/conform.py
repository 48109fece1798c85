"""Silver transformations: conform all diseases to one schema and add municipality names."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring

from casetrack.functions.numbers import cast_to_count
from casetrack.functions.text import cast_key_to_string
from casetrack.operators.cleaning import require_columns
from casetrack.operators.compact import ColumnPacker, pack_digits, unpack_digits
from casetrack.operators.joins import (
    PreparedLookup,
    fits_dictionary_encoding,
    join_clustered_by_key,
    join_lookup,
)
from casetrack.schema import (
    CASES,
    CODE,
    COUNTERS,
    DISEASE,
    KEY_WIDTHS,
    NAME,
    Grain,
    silver_name,
)
from casetrack.session import tasks_for

GRAIN = "grao"

_CODE_NUMBER = "_code_number"


def conform_annual(
    facts: DataFrame, counters: Sequence[str] = COUNTERS, strict: bool = False
) -> DataFrame:
    """Conform an annual table to the silver schema, regardless of source column order and case.

    A missing counter defaults to 0, or raises an error if `strict`. Extra columns are dropped.
    """
    return _conform(facts, Grain.ANNUAL, counters, counters if strict else ())


def conform_monthly(facts: DataFrame) -> DataFrame:
    """Conform a monthly table to the silver schema: keys, case count and disease."""
    return _conform(facts, Grain.MONTHLY, (), ())


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_grains(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Union annual and monthly facts, with the grain in `grao` and the case count in `casos`."""
    return union_tables(
        facts.withColumnRenamed(grain.cases, CASES).withColumn(GRAIN, lit(grain.value))
        for grain, facts in ((Grain.ANNUAL, annual), (Grain.MONTHLY, monthly))
    )


def with_municipality_names(
    facts: DataFrame, names: DataFrame | PreparedLookup
) -> DataFrame:
    """Left join the municipality name and place it after the code column.

    An unmatched code gets a null name; a code with n matches produces n rows.
    """
    joined_df = join_lookup(facts, names, [CODE])
    return joined_df.selectExpr(
        CODE, NAME, *[column for column in facts.columns if column != CODE]
    )


def with_names_for_storage(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the same rows as `with_municipality_names`, ordered to keep output files compact.

    If the dimension is too large for dictionary encoding, unclustered rows would each store their
    full code and name. Rows are then clustered by code, with a task count based on the row count.
    """
    if fits_dictionary_encoding(names):
        return with_municipality_names(facts, names)
    row_count = facts.count()
    packer = ColumnPacker(facts, row_count, kept=[CODE])
    join_inputs = [
        pack_digits(df, CODE, _CODE_NUMBER) for df in (packer.pack(facts), names)
    ]
    joined_df = join_clustered_by_key(
        *join_inputs, [_CODE_NUMBER, CODE], tasks_for(facts.sparkSession, row_count)
    )
    unpacked_df = packer.unpack(unpack_digits(joined_df, CODE, _CODE_NUMBER))
    return unpacked_df.selectExpr(
        CODE, NAME, *[column for column in facts.columns if column != CODE]
    )


def truncate_keys(df: DataFrame) -> DataFrame:
    """Truncate the code, year and month columns, where present, to their stored widths."""
    key_widths = {key: width for key, width in KEY_WIDTHS.items() if key in df.columns}
    return df.withColumns(
        {key: substring(key, 1, width) for key, width in key_widths.items()}
    )


def _conform(
    facts: DataFrame,
    grain: Grain,
    counters: Sequence[str],
    required_counters: Sequence[str],
) -> DataFrame:
    fields = require_columns(
        facts, (*grain.keys, grain.cases, *required_counters, DISEASE)
    )
    default_count = lit(0).cast("bigint")
    return facts.select(
        *[cast_key_to_string(fields[key]).alias(key) for key in grain.keys],
        *[
            (cast_to_count(fields[name]) if name in fields else default_count).alias(
                silver_name(name)
            )
            for name in (grain.cases, *counters)
        ],
        DISEASE,
    )
