"""A priority queue that keeps what exceeds its memory in sorted runs on disk."""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

BLOCK = 1000  # items of a run read at once


class SpillingQueue:
    """Gives its items, which are tuples, smallest first; it holds about ``limit`` of them in memory.

    Runs lie in the executor's own scratch folder, as Spark's spills do. They
    belong to one task, which writes them anew when it is run again.
    """

    def __init__(self, limit: int = 200_000):
        self.limit = limit
        self.fresh: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.written = 0

    def push(self, item: tuple) -> None:
        heappush(self.fresh, item)
        if len(self.fresh) > self.limit:
            self._spill()

    def first(self) -> tuple | None:
        """The smallest item, or None if there is none."""
        heads = [heap[0] for heap in (self.fresh,) if heap] + [run[0] for run in self.runs[:1]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and not (self.fresh and self.fresh[0] <= self.runs[0][0]):
            item, number, rest = self.runs[0]
            following = next(rest, None)
            if following is None:
                heappop(self.runs)
            else:
                heapreplace(self.runs, (following, number, rest))
            return item
        return heappop(self.fresh)

    def _spill(self) -> None:
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        file = tempfile.TemporaryFile(dir=scratch)
        self.fresh.sort()
        for at in range(0, len(self.fresh), BLOCK):
            pickle.dump(self.fresh[at : at + BLOCK], file)
        file.seek(0)
        rest = _items(file)
        self.written += 1
        heappush(self.runs, (next(rest), self.written, rest))
        self.fresh = []


def _items(file) -> Iterator[tuple]:
    with file:
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                return
