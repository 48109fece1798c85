"""Shingle sets and the segment signatures used to generate candidate pairs for the Jaccard join.

Similar sets differ in a bounded number of shingles. If both are hash-partitioned into more segments
than that bound, at least one segment must match. A segment whose two versions are more than one
deletion apart accounts for at least two differences (Deng, Li, Wen and Feng, "An efficient
partition based method for exact set similarity joins", 2015).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from casetrack.llm.arrays import (
    lengths_to_offsets,
    chain,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    rolling_reduce,
)
from casetrack.llm.parcels import hash_to_partition
from casetrack.llm.texts import NON_SPACE, Texts

SKETCH_WORDS = 16


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts, sorted ascending within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build the sets. A text of fewer than `width` words has one shingle, or none if blank."""
        words = texts.lowered().words(NON_SPACE)
        offsets = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = rolling_reduce(chain, padded, width)[
            concat_ranges(offsets[:-1], counts)
        ]
        bounds = lengths_to_offsets(counts).tolist()
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(lengths_to_segment_ids(counts), hashes)
        return cls(
            hashes[distinct_mask], np.diff(lengths_to_offsets(distinct_mask)[bounds])
        )

    def sketches(self) -> np.ndarray:
        """Return each set's parity sketch. Hamming distance lower-bounds the symmetric difference."""
        num_bits = 64 * SKETCH_WORDS
        bit_indices = lengths_to_segment_ids(self.sizes) * num_bits + (
            self.hashes.view(np.int64) & num_bits - 1
        )
        parity = np.zeros(len(self.sizes) * num_bits, np.uint8)
        np.add.at(parity, bit_indices, np.uint8(1))
        return np.packbits(parity & 1).view(np.int64)


@dataclass(frozen=True)
class Segments:
    """The segments of a batch of sets, for every size band in which a set can have a match.

    Each pair is searched for in the band of its smaller set. A match in that band differs from the
    set in fewer than `needed` shingles, and the band has `needed + spare` segments.
    """

    row: np.ndarray
    band: np.ndarray
    needed: np.ndarray
    spare: np.ndarray
    signatures: np.ndarray
    _shingles: np.ndarray
    _homes: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, similarity: Fraction) -> "Segments":
        """Partition the sets into segments. Band b covers the set sizes with bit length b."""
        num, den = similarity.as_integer_ratio()

        def count_required_segments(
            size: np.ndarray, other_size: np.ndarray
        ) -> np.ndarray:
            return (size + other_size) * (den - num) // (den + num) + 1

        own_band = _size_band(sets.sizes)
        min_band = _size_band(-(-sets.sizes * num // den))
        band_counts = np.where(sets.sizes > 0, own_band - min_band + 1, 0)
        row = lengths_to_segment_ids(band_counts)
        band = concat_ranges(min_band, band_counts)
        size, max_size = sets.sizes[row], (1 << band) - 1
        needed = count_required_segments(
            size, np.where(band == own_band[row], size * den // num, max_size)
        )
        # Use 25% more segments than the band's largest set needs, so frequent ones can be skipped.
        num_segments = (
            count_required_segments(max_size, max_size * den // num) * 5 // 4 + 1
        )

        shingles = sets.hashes[concat_ranges(lengths_to_offsets(sets.sizes)[row], size)]
        segment_ids = np.repeat(
            lengths_to_offsets(num_segments)[:-1], size
        ) + hash_to_partition(shingles, np.repeat(num_segments, size))
        entry_ids = lengths_to_segment_ids(num_segments)
        signatures = chain(
            band[entry_ids].view(np.uint64),
            concat_ranges(0, num_segments).view(np.uint64),
        )
        np.add.at(signatures, segment_ids, shingles)
        segment_columns = [
            column[entry_ids] for column in (row, band, needed, num_segments - needed)
        ]
        return cls(*segment_columns, signatures, shingles, segment_ids)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's shingle count and its single-deletion signatures."""
        sizes = np.bincount(self._homes, minlength=len(self.signatures))
        return sizes, self.signatures[self._homes] - self._shingles


def spelled_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's shingles as word tuples, to verify a pair exactly without hashing."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
