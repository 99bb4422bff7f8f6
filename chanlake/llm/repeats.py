"""Remove passages that occur anywhere else, by suffix sorting.

Every string of LENGTH bytes holds an anchor, a short string chosen by the
bytes around it alone, so equal strings hold equal anchors. Only the
surroundings of anchors that occur twice can repeat. Surroundings that are
found at two places repeat throughout, which their names tell. Bytes are
gathered only for anchors that also have surroundings of their own. These are
laid below each other, anchor under anchor, and their suffixes are sorted
column by column; neighbours in that order with LENGTH bytes in common are the
repeated strings. Anchors with too many surroundings for one task have their
strings spread by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.bitmaps import bitmap
from chanlake.llm.common import mix64, stored, text_bytes, text_slices, with_python
from chanlake.llm.suffix_sort import shared_strings
from chanlake.llm.words import FACTOR, _power

LENGTH = 200  # bytes; a multiple of eight
ANCHOR = 32
WINDOW = LENGTH - ANCHOR + 1
PACK_BYTES = 8_000_000  # surroundings of one anchor whose suffixes are sorted together
VALUES = np.random.default_rng(77).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SLOTS = 1 << 26
STRING_BYTES = 500_000  # surroundings whose strings are hashed at once, which takes a hundred times their size


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each window of a width."""
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def _totals(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * _power(FACTOR, len(data)), out=total[1:])
    return total


def _hash(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the strings between places, whatever stands before them."""
    back = _power(pow(FACTOR, -1, 1 << 64), len(total))
    return mix64((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchors of a text.

    An anchor has the smallest hash in some window of WINDOW places.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = _totals(data)
    back = _power(pow(FACTOR, -1, 1 << 64), len(data) - ANCHOR + 1)
    hashes = mix64((total[ANCHOR:] - total[:-ANCHOR]) * back + np.uint64(ANCHOR))
    least = _sliding(hashes, WINDOW, np.minimum)
    edge = np.zeros(WINDOW - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _sliding(np.concatenate([edge, least, edge]), WINDOW, np.maximum))
    return hashes[chosen], chosen


def _around(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of all strings of LENGTH bytes that hold the anchors at some places of a text."""
    return np.maximum(at + ANCHOR - LENGTH, 0), np.minimum(at + LENGTH, size)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    for batch in text_slices(batches):
        data, starts = text_bytes(batch.column(1))
        yield batch.column(0).to_pylist(), [data[a:b] for a, b in zip(starts[:-1], starts[1:])]


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the anchors which occur more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _texts(batches):
            found, times = np.unique(np.concatenate([anchors(t)[0] for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["anchor", "times"])

    counts = with_python(docs).mapInArrow(run, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times"))
    return bitmap(counts.where("times > 1"), "anchor", SLOTS)


def _marked(numbers: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether a bitmap marks each number."""
    slot = (numbers % np.uint64(SLOTS)).astype(np.int64)
    return marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def _place(doc_id: np.ndarray | int, begin: np.ndarray) -> np.ndarray:
    """One number for a place in a document."""
    return mix64(mix64(np.atleast_1d(np.asarray(doc_id, np.int64)).view(np.uint64) + np.uint64(1)) + begin.astype(np.uint64))


def surroundings(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """``anchor, part, place, doc_id, begin, size`` for each marked anchor; ``part`` names the bytes around it."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            rows = []
            for doc_id, data in zip(ids, texts):
                found, at = anchors(data)
                kept = np.flatnonzero(_marked(found, shared.value))
                if len(kept):
                    begin, end = _around(at[kept], len(data))
                    part = _hash(_totals(data), begin, end)
                    numbers = found[kept], part, _place(doc_id, begin), np.full(len(kept), doc_id), begin, end - begin
                    rows.append(np.stack([n.view(np.int64) for n in numbers]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], names)

    names = ["anchor", "part", "place", "doc_id", "begin", "size"]
    return with_python(docs).mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _gathered(batches: Iterator[pa.RecordBatch], marks: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``anchor, doc_id, at, begin, bytes``: marked anchors, and the bytes around them, where these begin at marked places."""
    for ids, texts in _texts(batches):
        rows, pieces = [], []
        for doc_id, data in zip(ids, texts):
            found, at = anchors(data)
            begin, end = _around(at, len(data))
            kept = np.flatnonzero(_marked(found, marks) & _marked(_place(doc_id, begin), places))
            if len(kept):
                begin, end = begin[kept], end[kept]
                rows.append(np.stack([found[kept].view(np.int64), np.full(len(kept), doc_id), at[kept], begin]))
                pieces += [data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
        if rows:
            numbers = [pa.array(c) for c in np.concatenate(rows, axis=1)]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array(pieces, pa.binary())], ["anchor", "doc_id", "at", "begin", "bytes"])


def surrounding_bytes(docs: DataFrame, marks: np.ndarray, places: np.ndarray) -> DataFrame:
    """The rows of _gathered for all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((marks, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered(batches, *shared.value)

    return with_python(docs).mapInArrow(run, "anchor long, doc_id long, at long, begin long, bytes binary")


def _repeated(table: pa.Table) -> pa.Table:
    """``doc_id, first, last``: where strings of LENGTH bytes repeat within a pack.

    All repeated strings of some surroundings hold their anchor, and so make one stretch.
    """
    places = np.stack([np.asarray(table["doc_id"]), np.asarray(table["at"])])
    # Rows that repeat a document are no second place.
    table = table.take(pa.array(np.unique(places, axis=1, return_index=True)[1]))
    doc_id, at, begin = (np.asarray(table[c]) for c in ("doc_id", "at", "begin"))
    data, starts = text_bytes(table["bytes"])
    first = LENGTH - ANCHOR - (at - begin)
    end = first + np.diff(starts)
    rows = np.zeros((len(at), 2 * LENGTH - ANCHOR), np.uint8)
    for row, a, b, start, stop in zip(rows, first.tolist(), end.tolist(), starts[:-1].tolist(), starts[1:].tolist()):
        row[a:b] = data[start:stop]
    low, high = shared_strings(np.ascontiguousarray(rows.T), first, end, LENGTH)
    found = np.flatnonzero(low >= 0)
    origin = (begin - first)[found]
    return pa.table({"doc_id": doc_id[found], "first": origin + low[found], "last": origin + high[found] + LENGTH})


def spread_strings(docs: DataFrame, marks: np.ndarray, places: np.ndarray) -> DataFrame:
    """``doc_id, first, last`` like _repeated, for marked anchors with any number of surroundings.

    Each string of LENGTH bytes is counted under its own hash, with partial
    counts before the shuffle. An anchor that is marked by chance does no
    harm, as its strings are counted alike. Bytes are gathered and hashed in
    one Python process per task; a second one would stay in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast((marks, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(_gathered(batches, *shared.value), "bytes", STRING_BYTES):
            data, starts = text_bytes(batch.column(4))
            several = np.diff(starts) - LENGTH + 1
            row = np.repeat(np.arange(len(several)), several)
            offset = np.arange(len(row)) - (np.cumsum(several) - several)[row]
            string = _hash(_totals(data), starts[row] + offset, starts[row] + offset + LENGTH).view(np.int64)
            doc_id, at, begin = (np.asarray(batch.column(i))[row] for i in range(1, 4))
            columns = string, _place(doc_id, begin + offset).view(np.int64), doc_id, at, begin + offset
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["string", "place", "doc_id", "at", "first"]
    strings = with_python(docs).mapInArrow(run, ", ".join(f"{n} long" for n in names))
    places = strings.groupBy("string").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    found = strings.join(places.where("low <> high").select("string"), "string", "left_semi")
    stretches = found.groupBy("doc_id", "at").agg(F.min("first").alias("first"), (F.max("first") + LENGTH).alias("last"))
    return stretches.select("doc_id", "first", "last")


def split_common(parts: DataFrame, sizes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Surroundings of anchors that fit a pack, and those of all others.

    ``sizes`` (``anchor, size``) tells how many bytes lie around each anchor; by default they are counted.
    """
    if sizes is None:
        sizes = parts.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size"))
    # There is at most one such anchor for each PACK_BYTES of surroundings.
    common = F.broadcast(sizes.where(F.col("size") > PACK_BYTES).select("anchor"))
    return parts.join(common, "anchor", "left_anti"), parts.join(common, "anchor", "left_semi")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, first, last``: stretches of bytes covered by repeated strings, which may overlap."""
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    found = stored(surroundings(docs, repeated_anchors(docs)), "anchor-surroundings")
    parts = found.groupBy("anchor", "part").agg(
        F.min("place").alias("least"), F.max("place").alias("most"), F.max("size").alias("size")
    )
    parts = stored(parts, "distinct-surroundings")
    whole = found.join(parts.where("least <> most").select("part"), "part", "left_semi")
    spans = whole.select("doc_id", F.col("begin").alias("first"), (F.col("begin") + F.col("size")).alias("last"))
    # Other surroundings repeat in part at most, and only if their anchor has several.
    sizes = parts.groupBy("anchor").agg(
        F.sum("size").alias("size"), F.count("*").alias("several"), F.count_if(F.col("least") == F.col("most")).alias("single")
    )
    sizes = stored(sizes.where("several > 1 and single > 0").select("anchor", "size"), "anchor-sizes")
    size, largest = sizes.agg(F.sum("size"), F.max("size")).head()
    if not size:
        return spans
    places = parts.select(F.explode(F.array("least", "most")).alias("place"))
    places = bitmap(places, "place", SLOTS)
    few, _ = split_common(surrounding_bytes(docs, bitmap(sizes, "anchor", SLOTS), places), sizes)

    def run(table: pa.Table) -> pa.Table:
        return _repeated(table)

    packed = few.withColumn("pack", F.pmod("anchor", F.lit(size * 2 // PACK_BYTES + 1)))
    spans = spans.unionByName(packed.groupBy("pack").applyInArrow(run, "doc_id long, first long, last long"))
    if largest <= PACK_BYTES:
        return spans
    common = bitmap(sizes.where(F.col("size") > PACK_BYTES), "anchor", SLOTS)
    return spans.unionByName(spread_strings(docs, common, places))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for each row of ``docs`` (``doc_id, text``).

    ``removed`` lists the stretches (first byte, byte after the last) covered
    by strings of LENGTH bytes that also start elsewhere, in the same document
    or another. ``kept`` holds the other bytes, which may end inside a
    character. Null and short texts lose nothing. Rows that repeat a doc_id
    must repeat its text, and count as the same document. Rows without a
    doc_id are compared with nothing and lose nothing.
    """
    spans = repeated_spans(docs.where("doc_id IS NOT NULL")).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            removed, kept, sizes = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                merged = merge_spans([(s["first"], s["last"]) for s in found or []])
                ends = [0, *(last for _, last in merged)]
                begins = [*(first for first, _ in merged), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends, begins)))
                removed.append([{"first": a, "last": b} for a, b in merged])
                sizes.append(len(data))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    rows = with_python(docs).select("doc_id", "text").join(spans, "doc_id", "left")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<first:long,last:long>>, kept binary")
