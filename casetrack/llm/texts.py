"""Vectorized text processing on UTF-8 buffers, without a Python object per text or word.

Tasks process blocks of bounded byte size. A text that exceeds the limit gets its own block, so
memory usage scales with the longest text rather than with the partition size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casetrack.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    lengths_to_offsets,
    chain,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)

BLOCK_BYTES = 1 << 20
PADDING = bytes(8)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Lookup tables of word bytes: anything but ASCII whitespace, or letters, digits and non-ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """Texts concatenated in the padded buffer `raw`. Text i is `raw[bounds[i]:bounds[i + 1]]`."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            b"".join((data[bounds[0] : bounds[-1]], PADDING)), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """A uint8 view of the buffer, excluding padding."""
        return np.frombuffer(self.raw, np.uint8, self.bounds[-1])

    @property
    def octets(self) -> np.ndarray:
        """A sliding view of the eight bytes at each offset, as little-endian uint64 values."""
        return np.ndarray(self.bounds[-1] + 1, "<u8", self.raw, strides=1)

    def head(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return up to the first eight bytes of each byte range as a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8, self.bounds[-1])

    def words(self, alphabet: bytes) -> "Words":
        """Tokenize into maximal runs of the bytes flagged in the `alphabet` lookup table."""
        return self.runs(self.classes(alphabet).view(bool))

    def runs(self, mask: np.ndarray, split_points: np.ndarray | None = None) -> "Words":
        """Return maximal runs where `mask` is true, split at text boundaries and `split_points`."""
        prev_mask = np.append(False, mask)
        next_mask = np.append(mask, False)
        is_boundary = prev_mask != next_mask
        is_boundary[self.bounds] = True
        if split_points is not None:
            is_boundary[split_points] = True
        starts = np.flatnonzero(is_boundary & next_mask)
        ends = np.flatnonzero(is_boundary & prev_mask)
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in `texts`. Text i has word indices `bounds[i]:bounds[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.texts.head(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_ids = np.flatnonzero(lengths > 8)
        if len(long_word_ids):
            num_extra_chunks = (lengths[long_word_ids] - 1) >> 3
            word_ids = long_word_ids[lengths_to_segment_ids(num_extra_chunks)]
            byte_offsets = concat_ranges(1, num_extra_chunks) << 3
            chunks = self.texts.head(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            )
            chunks = chain(byte_offsets.view(np.uint64), chunks)
            hashes[long_word_ids] += np.add.reduceat(
                chunks, lengths_to_offsets(num_extra_chunks)[:-1]
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.column_stack((self.starts, self.ends)).ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(0, offsets)),
            pa.py_buffer(self.texts.raw),
        ]
        gaps_and_words = pa.Array.from_buffers(pa.large_binary(), len(offsets), buffers)
        return gaps_and_words.take(np.arange(1, len(offsets), 2))


def iter_text_blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a text column into blocks of about `max_bytes`, yielding (row slice, texts) pairs."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in slice_by_size(sizes, max_bytes):
        yield row_slice, Texts.of(column[row_slice])


def iter_document_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into blocks of about `max_bytes` of `text`, yielding (other columns, texts)."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        for row_slice, texts in iter_text_blocks(batch["text"], max_bytes):
            yield other_columns[row_slice], texts


def with_columns(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return the record batch with the given columns added or replaced."""
    return pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | columns)


def build_list_array(lengths: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array from per-row list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
