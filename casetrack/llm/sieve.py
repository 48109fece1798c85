"""A size-bounded Bloom filter for dropping rows with no join match before the shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_CELLS = 1 << 22
CELLS_PER_KEY = 4
_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18


class BloomFilter:
    """A broadcast Bloom filter over 64-bit hashes.

    Uses at most 32 MB. Beyond that capacity the false positive rate rises, but there are never
    false negatives.
    """

    def __init__(self, keys: DataFrame, column: str):
        num_cells = min(MAX_CELLS, 1 << (CELLS_PER_KEY * keys.count()).bit_length())
        cell_index = shiftright(column, _CELL_SHIFT).bitwiseAND(num_cells - 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _SHIFTS
        )
        cell_masks = keys.groupBy(cell_index).agg(bit_or(expr(mask_sql))).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        self._cells = keys.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter. Runs on executors."""
        cells = self._cells.value
        cell_masks = cells[hashes.view(np.int64) >> _CELL_SHIFT & len(cells) - 1]
        indices = np.flatnonzero(cell_masks)
        for shift in _SHIFTS:
            indices = indices[
                cell_masks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
