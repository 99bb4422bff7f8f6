"""Near-duplicate vectors by Euclidean p-stable hashing.

Random projections of the normalised vectors, shifted and cut into steps,
put close vectors into the same bucket of at least one of several tables.
Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanlake.llm.common import mix64, stored, with_python
from chanlake.llm.components import connected_components

LEAST_COSINE = 0.93
# At cosine 0.93 a table misses a pair with probability 0.80, all 24 with 0.005.
TABLES = 24
PROJECTIONS = 10  # per table
STEP = 2.0
BLOCK = 1024  # vectors of a bucket that are compared with as many others at once


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of a list column, normalised, in double precision."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can link: with a label, not null, not zero and finite throughout."""
    numbers = F.transform("embedding", lambda x: F.abs(x.cast("double")))
    finite = F.forall(numbers, lambda x: F.coalesce(x < float("inf"), F.lit(False)))
    return vectors.where(F.col("label").isNotNull() & finite & F.exists(numbers, lambda x: x > 0))


def bucket_codes(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """``vectors`` with ``buckets``: for each table, a hash of the label, length and steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(2).value_lengths())
            codes = np.zeros((batch.num_rows, TABLES), np.uint64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                random = np.random.default_rng([seed, int(size)])
                lines = random.standard_normal((size, TABLES * PROJECTIONS))
                shifts = random.uniform(0, STEP, TABLES * PROJECTIONS)
                steps = np.floor((_matrix(batch.column(2).take(pa.array(at))) @ lines + shifts) / STEP)
                steps = steps.astype(np.int64).astype(np.uint64).reshape(len(at), TABLES, PROJECTIONS)
                labels = np.asarray(batch.column(1).take(pa.array(at))).astype(np.int64).astype(np.uint64)
                code = mix64(labels[:, None] + np.arange(TABLES, dtype=np.uint64) * np.uint64(1 << 40) + np.uint64(size))
                for p in range(PROJECTIONS):
                    code = mix64(code * np.uint64(31) + steps[:, :, p])
                codes[at] = code
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.reshape(-1).view(np.int64)), TABLES)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.int64()))], names)

    names = ["vec_id", "label", "embedding", "copies", "buckets"]
    schema = "vec_id long, label long, embedding array<double>, copies long, buckets array<long>"
    typed = with_python(vectors).selectExpr(
        "vec_id", "cast(label as long) label", "cast(embedding as array<double>) embedding", "copies"
    )
    return typed.mapInArrow(run, schema)


def _meeting_links(ids, copies, vectors, codes, number, low, high, side, least):
    """Links inside one pair of blocks: which vectors have some, how many, and the smallest id of their group.

    A pair that shares several buckets counts in the first of them only.
    """
    a, b = np.flatnonzero(side == low), np.flatnonzero(side == high)
    linked = vectors[a] @ vectors[b].T >= least
    if low == high:
        np.fill_diagonal(linked, False)
    x, y = np.nonzero(linked)
    if number and len(x):
        first = ~(codes[a[x], :number] == codes[b[y], :number]).any(axis=1)
        x, y = x[first], y[first]
    x, y = a[x], b[y]
    links = np.bincount(x, copies[y], len(ids))
    if low != high:
        links += np.bincount(y, copies[x], len(ids))
    group = ids.copy()
    while len(x):
        new = group.copy()
        np.minimum.at(new, x, group[y])
        np.minimum.at(new, y, group[x])
        if (new == group).all():
            break
        group = new
    found = np.flatnonzero(links > 0)
    return ids[found], links[found].astype(np.int64), group[found]


def deal_meetings(coded: DataFrame) -> DataFrame:
    """``vec_id, number, block, low, high, meeting, pack``: a row for each meeting of a vector.

    A bucket is cut into blocks of about BLOCK vectors, and each pair of its
    blocks is a meeting of its own. Meetings are dealt into packs of a few
    thousand vectors, counting a vector once for each of its meetings.
    """
    places = coded.select("vec_id", F.posexplode("buckets").alias("number", "bucket"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    sizes = places.groupBy("number", "bucket").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    packs = (sizes.agg(F.sum(F.col("size") * blocks)).head()[0] or 0) // (4 * BLOCK) + 1
    bucket = Window.partitionBy("number", "bucket")
    shared = places.withColumn("size", F.count("*").over(bucket)).where(F.col("size") > 1)
    shared = shared.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    met = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    met = met.withColumn("meeting", F.xxhash64("number", "bucket", "low", "high"))
    return met.select("vec_id", "number", "block", "low", "high", "meeting", F.pmod("meeting", F.lit(packs)).alias("pack"))


def compare_buckets(coded: DataFrame, least: float) -> DataFrame:
    """``vec_id, links, nearest`` for each pair of blocks in which a vector has links.

    No task holds a whole large bucket, and linked pairs are counted where
    they are found.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("meeting")
        cuts = np.flatnonzero(np.diff(np.asarray(table["meeting"]), prepend=0, append=0))
        cuts = np.unique([0, *cuts, len(table)])
        ids, copies = np.asarray(table["vec_id"]), np.asarray(table["copies"]).astype(np.float64)
        number, block, low, high = (np.asarray(table[c]) for c in ("number", "block", "low", "high"))
        codes = np.asarray(table["buckets"].combine_chunks().flatten()).reshape(len(ids), -1)
        sizes = np.asarray(table["embedding"].combine_chunks().value_lengths())
        found = []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            s = slice(begin, end)
            if end - begin < 2 or (sizes[s] != sizes[begin]).any():
                continue
            vectors = _matrix(table["embedding"].slice(begin, end - begin).combine_chunks())
            meet = number[begin], low[begin], high[begin]
            found.append(_meeting_links(ids[s], copies[s], vectors, codes[s], *meet, block[s], least))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "links", "nearest"), columns)))

    rows = deal_meetings(coded).join(coded.select("vec_id", "embedding", "copies", "buckets"), "vec_id")
    return rows.groupBy("pack").applyInArrow(run, "vec_id long, links long, nearest long")


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, seed: int = 0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two vectors link if their labels are equal and their cosine is at least
    ``least``. A component is named by its smallest vec_id, which is kept.
    Vectors that are null, zero or not finite, and those without a label or of
    another length, link with nothing and are kept. Equal vectors are compared
    once and counted as often as they occur; rows that repeat a vec_id count
    as separate vectors.
    """
    slim = vectors.select("vec_id", "label", "embedding")
    same = ["label", "embedding"]
    classes = usable(slim).groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    coded = stored(bucket_codes(classes, seed), "vector-buckets")
    met = stored(compare_buckets(coded, least), "vector-links")
    roots = connected_components(met.select("vec_id", "nearest"))
    counts = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    known = known.select(
        *same,
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = slim.join(known, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
