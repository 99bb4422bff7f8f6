"""Suffix sorting of pieces of text that lie below each other, column by column.

The suffixes that start in one column are those of the next column with a byte
in front. A stable sort by that byte therefore puts them in order.
"""

from __future__ import annotations

import numpy as np


def shared_strings(columns: np.ndarray, first: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column in which each row has a string that another row has there too, or -1.

    ``columns`` holds the bytes of all rows, column by column. A row has bytes
    from column ``first`` up to column ``end``; strings are ``length`` long.
    """
    width, count = columns.shape
    order = np.arange(count)
    # How many bytes each suffix has in common with the one before it; the last entry is no suffix.
    common = np.zeros(count + 1, np.int16)
    low, high = np.full(count, -1), np.full(count, -1)
    for column in range(width - 1, -1, -1):
        byte = columns[column][order]
        moved = np.argsort(byte, kind="stable")
        byte, order = byte[moved], order[moved]
        # Two suffixes share what all those share that lay between them.
        between = np.minimum.reduceat(common, moved + 1)[:-1]
        common[1:-1] = np.where(byte[1:] == byte[:-1], between + 1, 0)
        tied = common[:-1] >= length
        if not tied.any():
            continue
        inside = (first[order] <= column) & (column + length <= end[order])
        cuts = np.flatnonzero(~tied)
        several = np.add.reduceat(inside.astype(np.int64), cuts) > 1
        found = order[inside & np.repeat(several, np.diff(cuts, append=count))]
        low[found] = column
        high[found] = np.maximum(high[found], column)
    return low, high
