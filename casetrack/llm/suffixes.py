"""The two executor-side steps of the suffix sort, each operating on a bounded block of bytes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from casetrack.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    rolling_reduce,
)
from casetrack.llm.texts import Texts

DIGIT_BYTES = 8
CHUNK_WINDOWS = 1 << 16


class AnchoredRuns(NamedTuple):
    """Text spans whose windows share an anchor. `sightings` is a lower bound on its occurrences."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def find_anchored_runs(
    texts: Texts, window: int, grams_per_window: int
) -> Iterator[AnchoredRuns]:
    """Group windows into runs of at most `grams_per_window` adjacent windows with the same anchor.

    A window's anchor is its minimizer: the minimum hash of its `grams_per_window` overlapping
    n-grams. Identical windows share an anchor regardless of position; adjacent ones usually do.
    """
    gram_bytes = window - grams_per_window + 1
    seed_bytes = min(gram_bytes, 8)
    boundaries = np.append(texts.bounds, texts.bounds[1:] - window + 1)
    for chunk_start in range(0, boundaries[-1], CHUNK_WINDOWS):
        chunk_size = min(CHUNK_WINDOWS, boundaries[-1] - chunk_start)
        seeds = texts.head(
            slice(chunk_start, chunk_start + chunk_size + window - seed_bytes),
            seed_bytes,
        )
        gram_hashes = rolling_reduce(_hash_pair, seeds, gram_bytes, covered=seed_bytes)
        anchors = rolling_reduce(np.minimum, gram_hashes, grams_per_window)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            boundaries[
                (boundaries >= chunk_start) & (boundaries < chunk_start + chunk_size)
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(starts, append=chunk_size)

        # If the anchor slides out of the window and the minimum is unchanged, it occurs twice in the run.
        repeat_positions = np.flatnonzero(
            (gram_hashes[: chunk_size - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        occurrences = np.ones(len(starts), np.int32)
        occurrences[np.searchsorted(starts, repeat_positions, "right") - 1] = 2

        row = np.searchsorted(texts.bounds, chunk_start + starts, "right") - 1
        within_text = chunk_start + starts + window <= texts.bounds[row + 1]
        split_counts = np.where(within_text, -(-window_counts // grams_per_window), 0)
        run = lengths_to_segment_ids(split_counts)
        split_offsets = concat_ranges(0, split_counts) * grams_per_window
        length = (
            np.minimum(window_counts[run] - split_offsets, grams_per_window)
            + window
            - 1
        )
        starts = starts[run] + split_offsets
        yield AnchoredRuns(
            row[run], chunk_start + starts, length, anchors[starts], occurrences[run]
        )


def find_duplicate_suffixes(
    texts: Texts, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the offsets of suffixes whose first `depth` bytes match another in the same group.

    This is a most-significant-digit radix sort and requires `groups` in ascending order. Each pass
    sorts the groups in which the next digit differs, then drops suffixes that have become unique.
    The suffixes remaining at `depth` are sorted, with identical windows adjacent.
    """
    for offset in range(0, depth, DIGIT_BYTES):
        digits = texts.head(starts + offset, depth - offset)
        differs = (digits[1:] != digits[:-1]) & (groups[1:] == groups[:-1])
        if not differs.any():
            continue
        needs_sort = np.zeros(groups[-1] + 1, bool)
        needs_sort[groups[1:][differs]] = True
        indices = np.flatnonzero(needs_sort[groups])
        order = indices[np.lexsort((digits[indices].byteswap(), groups[indices]))]
        starts = starts.copy()
        starts[indices], digits[indices] = starts[order], digits[order]
        is_group_start = run_start_mask(groups, digits)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[is_tied]
        groups = np.cumsum(is_group_start[is_tied])
    return starts


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two values with a cheap hash. A collision only puts different windows in one bucket."""
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed
