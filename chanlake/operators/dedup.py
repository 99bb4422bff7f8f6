"""Keeping one row per key in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, keep: str = "first") -> DataFrame:
    """Keep the first (or last) row of each key in ``order``; nulls group together.

    ``order`` holds column names (ascending) or sort expressions.

    Expressed as ``row_number() == 1`` over the key, which Spark runs as a
    partial per-key limit before the shuffle (map side) and a final one
    after it, so repeated copies of a key are dropped before they travel.
    The key is fine-grained, so a channel holding many rows does not skew it.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    if keep == "first":
        cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    else:
        if not all(isinstance(c, str) for c in order):
            raise ValueError("keep='last' takes column names")
        cols = [F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*cols)
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1).drop("_row")
