"""Elias-Fano encoding of sorted integers, searchable in place.

Each value takes about 2 + log2(max_value / count) bits. The low bits are bit-packed. The high bits
are unary-coded: value i sets the bit at its high part plus i (Vigna, "Quasi-succinct indices",
2013).
"""

from functools import cached_property

import numpy as np

from casetrack.llm.arrays import lengths_to_offsets

_HEADER_BYTES = 16
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of non-negative 64-bit integers."""
    count, index = len(values), np.arange(len(values))
    low_bits = min(_MAX_LOW_BITS, max(0, (int(values[-1]) // count).bit_length() - 1))
    lows = (values & (1 << low_bits) - 1).view(np.uint64)
    word_idx = index * low_bits >> 6
    shift = (index * low_bits & 63).view(np.uint64)
    packed = np.zeros(_count_low_words(count, low_bits), "<u8")
    np.add.at(packed, word_idx, lows << shift)
    np.add.at(packed, word_idx + 1, lows >> 1 >> 63 - shift)
    unary = np.zeros((values[-1] >> low_bits) + count, bool)
    unary[(values >> low_bits) + index] = True
    return b"".join((np.array([count, low_bits], "<i8"), packed, np.packbits(unary)))


class EliasFano:
    """A view over an Elias-Fano buffer that reads the low bits without copying them.

    Searches arrive in batches of hundreds of thousands, so the unary part is scanned once to build
    a cached index.
    """

    def __init__(self, buffer):
        self._count, self._low_bits = np.frombuffer(buffer, "<i8", 2).tolist()
        num_words = _count_low_words(self._count, self._low_bits)
        # An unaligned 8-byte read covers all the low bits of a value that starts in its first byte.
        self._octets = np.ndarray(
            8 * num_words - 7, "<i8", buffer, _HEADER_BYTES, strides=1
        )
        self._unary = np.frombuffer(
            buffer, np.uint8, offset=_HEADER_BYTES + 8 * num_words
        )
        self._mask = (1 << self._low_bits) - 1

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        values = self._highs.take(at).astype(np.int64)
        if self._low_bits:
            values <<= self._low_bits
            values |= self._lows(at)
        return values

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or `len(self)` if there is none."""
        return self._search(targets)[0]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target, or -1 if it is not found."""
        indices, is_match = self._search(targets)
        return (indices + 1) * is_match - 1

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each target's high-bits bucket for its successor and flag exact matches."""
        buckets = np.minimum(targets >> self._low_bits, len(self._firsts) - 2)
        indices = self._firsts.take(buckets)
        is_match = np.zeros(len(targets), bool)
        remaining = self._firsts[1:].take(buckets) - indices
        active = np.flatnonzero(remaining > 0)
        starts, remaining, target_lows = (
            indices.take(active),
            remaining.take(active),
            targets.take(active),
        )
        target_lows &= self._mask
        while len(active):
            half = remaining >> 1
            lows = self._lows(starts + half)
            is_match[active.compress(lows == target_lows)] = True
            is_below = lows < target_lows
            starts += (half + 1) * is_below
            remaining = (remaining - is_below) >> 1
            indices[active] = starts
            still_active = np.flatnonzero(remaining > 0)
            active, starts, remaining, target_lows = (
                x.take(still_active) for x in (active, starts, remaining, target_lows)
            )
        return indices, is_match

    def _lows(self, at: np.ndarray) -> np.ndarray:
        bit_offsets = at * self._low_bits
        lows = self._octets[bit_offsets >> 3]
        bit_offsets &= 7
        lows >>= bit_offsets
        lows &= self._mask
        return lows

    @cached_property
    def _highs(self) -> np.ndarray:
        set_bits = np.flatnonzero(np.unpackbits(self._unary).view(bool))
        return set_bits.astype(np.uint32) - np.arange(self._count, dtype=np.uint32)

    @cached_property
    def _firsts(self) -> np.ndarray:
        return lengths_to_offsets(np.append(np.bincount(self._highs), 0))


def _count_low_words(count: int, low_bits: int) -> int:
    return count * low_bits // 64 + 2
