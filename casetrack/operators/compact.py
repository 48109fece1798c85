"""Lossless encodings of fact rows that reduce shuffle size.

Shuffles compress whole rows, and each field that differs from earlier rows costs a few bytes.
Packing the varying bits together leaves the original fields mostly constant, so they compress well.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    substr,
    when,
    zeroifnull,
)

# Bit widths large enough for most counts and for the dictionary codes of most labels.
COUNT_BITS = 4
LABEL_BITS = 5
SAMPLE_ROWS = 20_000

_WORD_BITS = 64


class ColumnPacker:
    """Bit-packs the low bits of counts and dictionary-encoded labels into 64-bit words.

    Counts are the `bigint` columns and labels the string columns, excluding those in `kept`.
    Dictionaries of frequent values are built from a sample of `rows`, whose row count is `count`.
    Other values stay in their column, so sampling affects only compression, never correctness.
    """

    def __init__(self, rows: DataFrame, count: int, kept: Sequence[str]):
        dtypes = {name: dtype for name, dtype in rows.dtypes if name not in kept}
        count_cols = [name for name, dtype in dtypes.items() if dtype == "bigint"]
        label_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
        self._frequent = (
            _get_frequent_values(rows, count, label_cols) if label_cols else {}
        )
        bit_widths = dict.fromkeys(self._frequent, LABEL_BITS) | dict.fromkeys(
            count_cols, COUNT_BITS
        )
        self._words = _compute_bit_offsets(bit_widths)

    def pack(self, rows: DataFrame) -> DataFrame:
        """Encode the rows, appending the packed words as the last columns."""
        columns = {}
        for packed_col, offsets in self._words.items():
            bit_fields = []
            for name, offset in offsets.items():
                bits, columns[name] = self._split(name)
                bit_fields.append(shiftleft(zeroifnull(bits), offset))
            columns[packed_col] = reduce(lambda acc, x: acc.bitwiseOR(x), bit_fields)
        return rows.withColumns(columns)

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Restore the original columns, reversing `pack`."""
        columns = {
            name: self._joined(name, shiftright(packed_col, offset))
            for packed_col, offsets in self._words.items()
            for name, offset in offsets.items()
        }
        return rows.withColumns(columns).drop(*self._words)

    def _split(self, name: str) -> tuple[Column, Column]:
        """Split a column into the bits to pack and the residual value left in place."""
        value = col(name)
        if name not in self._frequent:
            return value.bitwiseAND(2**COUNT_BITS - 1), shiftright(value, COUNT_BITS)
        dictionary_code = array_position(lit(self._frequent[name]), value)
        return dictionary_code, when(dictionary_code == 0, value)

    def _joined(self, name: str, bits: Column) -> Column:
        if name not in self._frequent:
            return shiftleft(name, COUNT_BITS).bitwiseOR(
                bits.bitwiseAND(2**COUNT_BITS - 1)
            )
        dictionary_code = bits.bitwiseAND(2**LABEL_BITS - 1).cast("int")
        return coalesce(get(lit(self._frequent[name]), dictionary_code - 1), name)


def pack_digits(rows: DataFrame, text_col: str, packed_col: str) -> DataFrame:
    """Move digit-only strings from `text_col` into an appended bigint column, `packed_col`.

    Other strings stay in place and get a packed value of 0. Two rows match on both columns if and
    only if their original strings matched.
    """
    is_numeric = col(text_col).rlike(r"\A[0-9]{1,18}\z")
    # Prefix with 1 to preserve leading zeros.
    encoded = when(is_numeric, concat(lit("1"), text_col).cast("bigint")).otherwise(0)
    residual = when(col(packed_col) == 0, col(text_col)).otherwise("")
    return rows.withColumn(packed_col, encoded).withColumn(text_col, residual)


def unpack_digits(rows: DataFrame, text_col: str, packed_col: str) -> DataFrame:
    """Restore the original string column, reversing `pack_digits`."""
    digits = substr(col(packed_col).cast("string"), lit(2))
    decoded = when(col(packed_col) == 0, col(text_col)).otherwise(digits)
    return rows.withColumn(text_col, decoded).drop(packed_col)


def _get_frequent_values(
    rows: DataFrame, count: int, label_cols: Sequence[str]
) -> dict[str, list[str]]:
    """Return each column's top sampled values, most frequent first, omitting columns with none."""
    sample_df = rows.select(*label_cols).sample(
        fraction=SAMPLE_ROWS / max(count, SAMPLE_ROWS), seed=0
    )
    value_counts_df = (
        sample_df.unpivot([], label_cols, "label", "value")
        .dropna()
        .groupBy("label", "value")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(desc("count"), "value")
    )
    ranked_df = value_counts_df.select(rank.alias("rank"), "label", "value").where(
        col("rank") < 2**LABEL_BITS
    )
    frequent_values = {name: [] for name in label_cols}
    for _, name, value in sorted(ranked_df.collect()):
        frequent_values[name].append(value)
    return {name: values for name, values in frequent_values.items() if values}


def _compute_bit_offsets(bit_widths: Mapping[str, int]) -> dict[str, dict[str, int]]:
    """Map each packed column to its source columns and their bit offsets.

    Words are filled from the end, so no unused bits separate them from a column appended next.
    """
    words, free_bits = [], 0
    for name, width in reversed(bit_widths.items()):
        if width > free_bits:
            words.insert(0, {})
            free_bits = _WORD_BITS
        free_bits -= width
        words[0][name] = free_bits
    return {f"_packed_{i}": offsets for i, offsets in enumerate(words)}
