"""Bitmaps that tell tasks which rows can meet others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap(rows: DataFrame, number: str, slots: int) -> np.ndarray:
    """A bitmap of a fixed size, lowest bits first, with bit ``number % slots`` set for each row.

    Tasks put its pieces together, so that the driver holds its bytes and no
    rows. ``slots`` is a power of two from 2 ** 15, the bits of one piece, on.
    """
    slot = F.pmod(number, F.lit(slots)) + 1  # Spark numbers the bits of a bitmap from 1
    pieces = rows.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marks = np.zeros((slots >> 15, 1 << 12), np.uint8)
    for row in pieces.toLocalIterator():
        marks[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)
