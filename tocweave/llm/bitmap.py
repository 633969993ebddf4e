"""A set of 64-bit hashes as a bitmap of fixed size, for tasks that leave out what cannot matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 27


class HashBitmap:
    """Never wrong about a hash that is in the set; now and then it holds another one too."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells.view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(BITMAP_BITS - 1)
        return self.cells[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0


def bitmap_of(hashes: DataFrame) -> HashBitmap:
    """The bitmap of a column `hash`. At most BITMAP_BITS / 64 rows come to the driver, however many hashes there are."""
    cell = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(BITMAP_BITS // 64 - 1)).alias("cell")
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit")
    found = hashes.select(cell, bit).groupBy("cell").agg(F.bit_or("bit")).toArrow()
    cells = np.zeros(BITMAP_BITS // 64, np.int64)
    cells[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return HashBitmap(cells)
