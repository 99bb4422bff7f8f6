"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A node stands for a sequence of first turns, and the conversations that begin
with it are its members. Subtree totals need children before parents. Nodes
are therefore sorted by falling depth and read once: each sends its totals
ahead to its parent through a priority queue, which holds them until the
parent's turn comes.

The trie is cut into shards, subtrees that at most ``shard_rows`` turns lead
into. Tasks work on whole shards. The few nodes above all shards follow in one
last pass, which starts from the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chanlake.llm.common import WORD_PATTERN, stored, with_python
from chanlake.llm.spilling_queue import SpillingQueue

NO_ENDS = hashlib.sha256().hexdigest()
BELOW, ENDS, NODE = range(3)  # what a row tells about a node, in the order it is read
ROWS_AT_ONCE = 4096
KEY = ["high", "low"]  # 128 bits that name a node


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation at every depth, the root included: its node there, and that above."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.select(
        "conv_id",
        F.lit(1).alias("said"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    nothing = [F.lit(0).cast("long").alias(name) for name in ("one", "two", "words")]
    start = conversations.select("conv_id").distinct()
    start = start.select("conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *nothing)
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("said", F.asc_nulls_first("turn"), "one", "two")
    steps = said.unionByName(start).withColumn("depth", F.row_number().over(order) - 1)
    # Order matters although XOR ignores it, because each hash covers its depth.
    mark = lambda *parts: F.when(F.col("depth") > 0, F.xxhash64("depth", *parts)).otherwise(0)
    steps = steps.withColumns({"high_mark": mark("one", "two"), "low_mark": mark("two", "one")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumns({k: F.bit_xor(f"{k}_mark").over(so_far) for k in KEY})
    above = [F.when(F.col("depth") > 0, F.col(k).bitwiseXOR(F.col(f"{k}_mark"))).alias(f"up_{k}") for k in KEY]
    left = (F.count("*").over(whole) - F.col("depth")).alias("left")
    return steps.select("conv_id", "depth", *KEY, *above, "words", left)


def _with_shard(steps: DataFrame, shard_rows: int) -> DataFrame:
    """Add the root of each step's shard: the first node that few enough turns lead into."""
    crown = steps.groupBy(*KEY).agg(F.sum("left").alias("rows")).where(F.col("rows") > shard_rows)
    steps = steps.join(crown.select(*KEY, F.lit(True).alias("crown")), KEY, "left")
    below = F.when(F.col("crown").isNull(), F.struct(*KEY))
    root = F.min_by(below, F.when(F.col("crown").isNull(), F.col("depth"))).over(Window.partitionBy("conv_id"))
    return steps.withColumn("shard", F.when(F.col("crown").isNull(), root)).drop("crown")


def _end_digests(steps: DataFrame) -> DataFrame:
    """For each node where conversations end: the digest of their ids, ascending and comma-joined."""
    ends = steps.where("left = 1").select("depth", *KEY, "shard", "conv_id")
    ends = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    schema = StructType(ends.schema.fields[:4]).add("ends_sha256", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches(map(_digest, (members for _, members in groupby(rows, itemgetter(*KEY)))), arrow)

    return ends.mapInArrow(run, schema)


def _digest(members: Iterator[dict]) -> dict:
    digest, between = hashlib.sha256(), ""
    for row in members:
        if row["conv_id"] is not None:
            digest.update(f"{between}{row['conv_id']}".encode())
            between = ","
    return row | {"ends_sha256": digest.hexdigest()}


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out = []
    for row in rows:
        out.append(row)
        if len(out) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _totals(rows: Iterator[dict], queue: SpillingQueue) -> Iterator[dict]:
    """Nodes with their subtree totals, from rows sorted by falling depth and node."""
    children = leaves = saved = 0
    ends = NO_ENDS
    for row in rows:
        if row["told"] == BELOW:
            children, leaves, saved = row["n_children"], row["n_leaves"], row["saved_tokens"]
        elif row["told"] == ENDS:
            ends = row["ends_sha256"]
        else:
            place = (-row["depth"], row["high"], row["low"])
            while (sent := queue.first()) and sent[:3] == place:
                queue.pop()
                children, leaves, saved = children + 1, leaves + sent[3], saved + sent[4]
            leaves = leaves or 1
            saved += (row["n_convs"] - 1) * row["words"]
            yield row | {"n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends}
            if not row["top"]:
                queue.push((1 - row["depth"], row["up_high"], row["up_low"], leaves, saved))
            children = leaves = saved = 0
            ends = NO_ENDS


def _sum_up(rows: DataFrame) -> DataFrame:
    """Apply ``_totals`` to each partition of ``rows``."""
    rows = rows.sortWithinPartitions(F.desc("depth"), *KEY, "told")
    schema = rows.drop("told", "words", "shard").schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in batch.to_pylist())
        yield from _batches(_totals(found, SpillingQueue()), arrow)

    return rows.mapInArrow(run, schema)


def _told(what: int) -> Column:
    return F.lit(what).alias("told")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 50_000) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member ``conv_id`` and its ``depth``, and
    has ``parent_conv_id`` (null at the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (words that need no second copy when members
    share the subtree's turns) and ``ends_sha256`` (digest of the members that
    end here).

    Turns go by ``turn``, nulls first, ties by content; a null role or text
    counts as empty. ``conversations`` names all conversations, those without
    turns included, which end at the root; by default those in ``turns``. Rows
    with a null conv_id are one conversation, whose id appears nowhere. Other
    columns are dropped. Without conversations there are no nodes.
    """
    steps = _steps(with_python(turns), turns if conversations is None else conversations)
    steps = stored(_with_shard(steps, shard_rows), "trie-steps")
    nodes = steps.groupBy(*KEY).agg(
        F.first("shard").alias("shard"),
        F.first("depth").alias("depth"),
        *[F.first(f"up_{k}").alias(f"up_{k}") for k in KEY],
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.first("words").alias("words"),
    )
    top = F.coalesce(F.struct(*KEY) == F.col("shard"), F.col("depth") == 0)
    nodes = stored(nodes.withColumn("top", top), "trie-nodes")
    rows = nodes.select("*", _told(NODE)).unionByName(_end_digests(steps).select("*", _told(ENDS)), True)
    for name in ("n_children", "n_leaves", "saved_tokens"):
        rows = rows.withColumn(name, F.lit(None).cast("long"))

    in_shards = stored(_sum_up(rows.where("shard IS NOT NULL").repartition("shard")), "trie-shards")
    roots = in_shards.where("top AND depth > 0").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low"))
    below = roots.agg(
        (F.first("depth") - 1).alias("depth"),
        F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
    )
    above = rows.where("shard IS NULL").unionByName(below.select("*", _told(BELOW)), True)
    done = in_shards.unionByName(_sum_up(above.repartition(1)))
    parents = nodes.select(*[F.col(k).alias(f"up_{k}") for k in KEY], F.col("conv_id").alias("parent_conv_id"))
    return done.join(parents, [f"up_{k}" for k in KEY], "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
