"""Shared NumPy helpers for executor-side code: ragged ranges, runs, lookups and hashing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_ids(is_run_start: np.ndarray) -> np.ndarray:
    """Return the run index of each row, given a mask of run starts."""
    ids = is_run_start.astype(np.int64)
    ids[:1] = 0
    return np.cumsum(ids, out=ids)


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of an array of non-negative integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique_inverse(values)
    sorted_values, order = sort_with_order(values.astype(np.int64, copy=False))
    is_run_start = run_start_mask(sorted_values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = run_ids(is_run_start)
    return sorted_values.compress(is_run_start), ranks


def sort_with_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices. Value plus index must fit in 63 bits.

    Sorting values with the index packed into their low bits is several times faster than argsort.
    """
    index_bits = len(values).bit_length()
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a low-cardinality array into unsorted unique values and inverse indices."""
    encoded = pa.array(np.ascontiguousarray(values)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


class HashIndex:
    """Lookup table over sorted hashes, keyed by their low bits, with binary search on collision."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._known = sorted_hashes
        self._mask = (2 << max(14, len(sorted_hashes).bit_length())) - 1
        slots = sorted_hashes & self._mask
        self._slots = np.zeros(self._mask + 1, np.int64)
        self._slots[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(sorted_hashes))
        )

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching queries and their indices in the sorted hashes."""
        if not len(self._known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        indices = self._slots.take(queries & self._mask)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self._known[:-1], queries[collisions])
        matches = np.flatnonzero(self._known.take(indices) == queries)
        return matches, indices.take(matches)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def rolling_reduce(
    combine: Callable, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Reduce sliding windows of `width` items by doubling; each input spans `covered` items."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
