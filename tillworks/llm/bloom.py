"""A size-bounded Bloom filter, built with Spark and probed in Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillworks.operators.frames import aggregate_by

# Caps the filter at 64 MB. More hashes than cells raises the false positive rate but never causes false negatives.
MAX_CELLS = 2**23

# The upper 32 bits of a hash select a 64-bit cell. The six bits at each of these offsets select a bit in that cell.
_HASH_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes."""
        cells = np.zeros(min(2 ** (4 * rows.count()).bit_length(), MAX_CELLS), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        cell_sql = f"shiftright({hash_col}, 32) & {len(cells) - 1} AS cell"
        populated_cells = aggregate_by(
            rows, [cell_sql], bits=f"bit_or({bitmask_sql})"
        ).toArrow()
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        cells = self.cells[((hashes >> 32) & (len(self.cells) - 1)).view(np.int64)]
        indices = np.flatnonzero(cells)
        for shift in _HASH_SHIFTS:
            indices = indices[
                (cells[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices
