"""Shards by rendezvous hashing: each record goes to the shard it scores best.

A record's score for a shard depends on its key, the shard's number and the
shard's weight alone. Adding a shard therefore moves only the records that
score best there, and nothing moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanlake.llm.common import unit_hash

SLOT_GROUPS = 1024  # independently numbered groups within a shard


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key.

    A shard receives records in proportion to its weight; a weight of 0 gives
    it none. Null keys all go to one shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative and one must be positive")
    scores = [
        F.struct((-F.log(unit_hash(key, F.lit(shard))) / float(weight)).alias("cost"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
        if weight > 0
    ]
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], order: Sequence[str] = ()) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless position in its shard from 0.

    Slots follow a hash of the key, then the key, then the columns in
    ``order``. Rows are numbered in small groups whose first slots come from
    counts, so no task sorts a whole shard. Rows equal in the key and in
    ``order`` are numbered in any order. Columns of ``rows`` named shard or
    slot are replaced. An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    shard = shard_of(F.col(key), weights)
    group = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_GROUPS)).cast("int")
    placed = rows.select(F.struct(*kept).alias("row"), shard.alias("shard"), group.alias("slot_group"))
    sizes = rows.select(shard.alias("shard"), group.alias("slot_group")).groupBy("shard", "slot_group").count()
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and group, whatever the number of records.
    firsts = sizes.select("shard", "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "slot_group").orderBy(F.col(f"row.{key}"), *[F.col(f"row.{c}") for c in order])
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), ["shard", "slot_group"])
        .select("row.*", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )
