"""Documents whose sets of word shingles are alike, by a join of parity sketches.

Shingles are dealt into the cells of a sketch, and each cell holds the
exclusive or of its shingles' hashes. Every shingle that only one of two sets
has changes one cell, so the cells that differ never outnumber the symmetric
difference of the sets. Two sets that are alike enough differ in at most D
shingles: of any D + 1 cells of one, the other has one that is equal. Sets
therefore meet in a join on D + 1 of their cells, within a band of sizes.

All sets order their cells alike. Before the first cell that two sets share,
every cell tells them apart, so sets meet only where what is left is enough for
a link. Frequent cells come last, so documents that share a frequent passage,
and little else, have too many cells of their own in front of it. Keys that the
same sets share count as one.

Sets that meet are compared by sketches of single parity bits, whose Hamming
distance has the same bound, and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanlake.functions.bitmaps import bitmap
from chanlake.llm.common import mix64, short_batches, stored, text_slices, with_python
from chanlake.llm.components import connected_components
from chanlake.llm.words import shingle_sets

# Two sets link when 100 * intersection >= 75 * union. Their symmetric
# difference is then at most a seventh of the sum of their sizes.
LEAST_PERCENT = 75
BAND = 4  # a band holds sizes from a power of BAND to the next
CELLS_EACH = 256  # cells per shingle of a band's largest set, so that few shingles share a cell
LEAST_BITS = 1024  # parity bits of a small set; larger ones have as many as their band's largest size
COMMON = 2, 16, 128  # times from which a shingle is common, more common and most common
COMMON_SLOTS = 1 << 26  # of the bitmap that marks the shingles of each of these
COUNTED_AT_ONCE = 4_000_000
SLICE_BYTES = 500_000  # text handled at once: hashes take many times its size, in every task of an executor
QUICK_ROUNDS = 2
NO_ID = -(1 << 63)  # stands for a null doc_id


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    total = np.stack([mix64(shingles).sum(), np.uint64(len(shingles))])
    return int(mix64(total[:1] * np.uint64(3) + total[1:]).view(np.int64)[0])


def most_different(size: int, other: int) -> int:
    """Largest symmetric difference of two linked sets of these sizes."""
    return (size + other) * (100 - LEAST_PERCENT) // (100 + LEAST_PERCENT)


def band_of(size: int) -> int:
    band = 0
    while BAND ** (band + 1) <= size:
        band += 1
    return band


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bits that each hold the parity of the number of shingles that fall on them."""
    bits = max(LEAST_BITS, BAND ** (band_of(len(shingles)) + 1))
    counts = np.bincount((shingles >> np.uint64(24)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(counts.astype(np.uint8)).view(np.int64)


def cell_keys(shingles: np.ndarray, *common: np.ndarray) -> np.ndarray:
    """Join keys of a set (ascending), each with its room and its need, as three rows.

    The keys are enough cells to meet every set that it may link with. The
    more of the arrays ``common`` (ascending) hold all shingles of a cell, the
    later it comes in an order that all sets share.

    Take the first key that two sets share. The other set lacks every shingle
    that lies in front of it alone in a cell, but for those that it has in
    cells with others. Room says what this leaves for an intersection, need
    what a link takes: two linked sets share a key at which the room of each
    is at least the need of the other.
    """
    size = len(shingles)
    band, found = band_of(size), [np.zeros((3, 0), np.int64)]
    # Linked sets of two bands meet in the band of the larger one.
    bands = [band] + [band + 1] * (100 * size >= LEAST_PERCENT * BAND ** (band + 1))
    level = np.zeros(size, np.uint64)
    for values in common:
        if len(values):
            level += values[np.minimum(np.searchsorted(values, shingles), len(values) - 1)] == shingles
    for number in bands:
        largest = min(size * 100 // LEAST_PERCENT, BAND ** (number + 1) - 1)
        different = most_different(size, largest)
        if not different:
            continue  # linked sets are equal, and have the same name
        # The leading bits of a shingle choose its cell, so ascending shingles lie cell by cell.
        cells = CELLS_EACH * BAND ** (number + 1)
        cell = shingles >> np.uint64(65 - cells.bit_length())
        cuts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        value = np.bitwise_xor.reduceat(shingles, cuts)
        key = mix64(value + cell[cuts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number))
        ranks = key >> np.uint64(2) | np.minimum.reduceat(level, cuts) << np.uint64(62)
        first = np.argsort(ranks)[: different + 1]
        alone = np.diff(cuts, append=size) == 1
        in_front = np.cumsum(alone[first]) - alone[first]
        room = 100 * size - (100 + LEAST_PERCENT) * in_front
        need = LEAST_PERCENT * size - (100 + LEAST_PERCENT) * (size - int(alone.sum()))
        found.append(np.stack([key[first].view(np.int64), room, np.full(len(first), need)]))
    return np.concatenate(found, axis=1)


def repeated_values(seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur more than once in some arrays, and how often.

    Empties the list and sorts in place, so that few copies of the values are in memory at once.
    """
    values = np.concatenate(seen)
    seen.clear()
    values.sort()
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    begins, ends = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
    return values[begins], ends - begins + 1


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text``; null doc_ids become the smallest number."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")


def describe(docs: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Per document, the size, name and parity bits of its set; and bitmaps of the common shingles.

    A task counts its shingles and passes on those that it saw twice. Each
    bitmap marks those that remain with at least as many times as COMMON says.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(seen: list[np.ndarray]) -> pa.RecordBatch:
            value, times = repeated_values(seen)
            value = value.view(np.int64)
            empty = pa.nulls(len(value), pa.int64())
            return pa.RecordBatch.from_arrays(
                [empty, pa.array(times), pa.array(value), pa.nulls(len(value), pa.list_(pa.int64()))], names
            )

        seen, waiting = [], 0
        for batch in text_slices(batches, size=SLICE_BYTES):
            sets = shingle_sets(batch.column(1))
            bits = [parity_bits(s) for s in sets]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array(bits, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
            seen += sets
            waiting += sum(map(len, sets))
            if waiting > COUNTED_AT_ONCE:
                yield counts(seen)
                waiting = 0
        if seen:
            yield counts(seen)

    names = ["doc_id", "size", "name", "bits"]
    found = stored(with_python(_numbered(docs)).mapInArrow(run, "doc_id long, size long, name long, bits array<long>"), "shingle-sets")
    sets = found.where("bits is not null")
    often = stored(found.where("bits is null").groupBy("name").agg(F.sum("size").alias("times")), "common-shingles")
    return sets, [bitmap(often.where(F.col("times") >= times), "name", COMMON_SLOTS) for times in COMMON]


def _marked(shingles: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The shingles that a bitmap marks."""
    slot = (shingles % np.uint64(COMMON_SLOTS)).astype(np.int64)
    return shingles[marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1]


def meetings(docs: DataFrame, common: list[np.ndarray]) -> DataFrame:
    """``key, name, room, need``: sets that share a key with another set which they may link with.

    Sets that share a passage share many keys. Those that the same sets have
    become one, at which each has the most room and the least need of all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in text_slices(batches, size=SLICE_BYTES):
            found, names = [], []
            for shingles in shingle_sets(batch.column(0)):
                name = set_id(shingles)
                if len(shingles) > 2 and name not in done:
                    done.add(name)  # copies meet nobody new
                    found.append(cell_keys(shingles, *(_marked(shingles, marks) for marks in shared.value)))
                    names.append(np.full(found[-1].shape[1], name))
            if found:
                key, room, need = np.concatenate(found, axis=1)
                columns = [pa.array(key), pa.array(np.concatenate(names)), pa.array(room), pa.array(need)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "name", "room", "need"])

    rows = with_python(docs).select("text").mapInArrow(run, "key long, name long, room long, need long")
    by_key = Window.partitionBy("key")
    for function, column in ((F.min, "name"), (F.max, "name"), (F.max, "room"), (F.min, "need")):
        rows = rows.withColumn(f"{function.__name__}_{column}", function(column).over(by_key))
    # Names are hashes: the upper bits of their sum tell groups of sets apart, and cannot overflow.
    rows = rows.withColumn("total", F.sum(F.shiftright("name", 28)).over(by_key))
    met = rows.where("min_name <> max_name and need <= max_room and min_need <= room")
    met = met.withColumn("key", F.xxhash64("min_name", "max_name", "total"))
    return met.groupBy("key", "name").agg(F.max("room").alias("room"), F.min("need").alias("need"))


def sets_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``name, shingles`` of the wanted sets, each read from one text that has it.

    A bitmap of fixed size tells tasks which documents those are, so that
    few other texts are cut into shingles.
    """
    slots = 1 << 24
    owners = sets.join(wanted, "name", "left_semi").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    packed = docs.sparkSession.sparkContext.broadcast(bitmap(owners, "doc_id", slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
            slot = np.asarray(batch.column(0)) % slots
            return batch.filter(pa.array(packed.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1))

        for batch in text_slices(map(marked, batches), size=SLICE_BYTES):
            kept = {set_id(s): s.tobytes() for s in shingle_sets(batch.column(1))}
            columns = [pa.array(list(kept), pa.int64()), pa.array(list(kept.values()), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["name", "shingles"])

    rows = with_python(_numbered(docs)).mapInArrow(run, "name long, shingles binary")
    return rows.join(wanted, "name", "left_semi").dropDuplicates(["name"])


def close_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a, b, apart``: pairs that sizes and parity bits allow to link, and how many bits differ."""
    for side in ("a", "b"):
        named = sketches.select(F.col("name").alias(side), F.col("size").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}"))
        pairs = pairs.join(named, side)
    words = F.least(F.size("bits_a"), F.size("bits_b"))

    def folded(bits: str) -> Column:
        """A longer sketch, cut to the length of the shorter one; parities of shared places add up."""
        places = F.sequence(F.lit(0), words - 1)
        parts = lambda i: F.sequence(i, F.size(bits) - 1, words)
        fold = lambda i: F.aggregate(parts(i), F.lit(0).cast("long"), lambda x, at: x.bitwiseXOR(F.get(bits, at)))
        return F.when(F.size(bits) == words, F.col(bits)).otherwise(F.transform(places, fold))

    differing = F.aggregate(
        F.zip_with(folded("bits_a"), folded("bits_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, n: total + n,
    )
    least, most = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    allowed = (100 * least >= LEAST_PERCENT * most) & (
        F.col("apart") * (100 + LEAST_PERCENT) <= (F.col("size_a") + F.col("size_b")) * (100 - LEAST_PERCENT)
    )
    return pairs.withColumn("apart", differing).where(allowed).select("a", "b", "apart")


class ExactCheck:
    """Compares whole sets, reading from the texts those that it has not read before."""

    def __init__(self, docs: DataFrame, described: DataFrame):
        self.docs = docs
        self.described = described
        self.sets: DataFrame | None = None

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a, b``) that link."""
        pairs = stored(pairs, "set-pairs")
        names = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
        new = stored(names if self.sets is None else names.join(self.sets, "name", "left_anti"), "set-names")
        if self.sets is None or not new.isEmpty():
            read = stored(sets_of(self.docs, self.described, new), "sets")
            self.sets = read if self.sets is None else self.sets.unionByName(read)
        for side in ("a", "b"):
            pairs = pairs.join(self.sets.select(F.col("name").alias(side), F.col("shingles").alias(f"set_{side}")), side)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = []
                for x, y in zip(batch.column(2), batch.column(3)):
                    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

        return with_python(pairs).select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def _grouped(met: DataFrame, links: DataFrame | None) -> DataFrame:
    """``met`` with ``part``, the component each set belongs to so far."""
    if links is None:
        return met.withColumn("part", F.col("name"))
    parts = connected_components(links).select(F.col("node").alias("name"), "component")
    return met.join(parts, "name", "left").select("key", "name", "room", "need", F.coalesce("component", "name").alias("part"))


def link_sets(docs: DataFrame, sets: DataFrame, met: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that connect all sets which a chain of linked sets connects.

    In quick rounds one set of each key stands for the others: that with the
    most room to spare, which has the fewest shingles of its own and is nearest
    to what the others are copies of. Each set tries the closest of those that
    it meets; this connects large groups of near copies without comparing all
    their pairs. The last round compares every pair that meets and is not
    connected yet, so no link between components is missed.
    """
    check, links = ExactCheck(docs, sets), None
    for number in range(QUICK_ROUNDS):
        grouped = _grouped(met, links)
        to_spare = (F.col("room") - F.col("need")).alias("to_spare")
        draw = F.struct(to_spare, F.xxhash64(F.lit(number), "name").alias("draw"), "name", "part", "room", "need")
        chosen = grouped.groupBy("key").agg(F.max(draw).alias("one"))
        tries = grouped.join(chosen, "key").where("part <> one.part and need <= one.room and one.need <= room")
        close = close_pairs(tries.select(F.col("name").alias("a"), F.col("one.name").alias("b")).distinct(), sketches)
        new = check.links(close.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")))
        links = stored(new if links is None else links.unionByName(new), "set-links")
    grouped = stored(_grouped(met, links), "set-meetings")
    main = grouped.groupBy("key").agg(F.min("part").alias("main"), F.max("part").alias("last")).where("main <> last")
    open_keys = grouped.join(main.select("key", "main"), "key")
    outside = open_keys.where("part <> main").alias("x")
    rest = outside.join(open_keys.alias("y"), "key").where("x.part <> y.part and x.need <= y.room and y.need <= x.room")
    rest = rest.select(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b")).distinct()
    return stored(links.unionByName(check.links(close_pairs(rest, sketches).select("a", "b"))), "set-links")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Two documents link when their shingle sets overlap by LEAST_PERCENT of
    their union. A component is named by its smallest doc_id. Documents
    without words have no shingles, link with nothing and name themselves.
    Equal sets count as one throughout, so copies cost nothing; repeated rows
    give repeated results. Null doc_ids count as the smallest.
    """
    with short_batches(docs.sparkSession):  # pairs of whole sets are long
        sets, common = describe(docs)
        met = stored(meetings(docs, common), "set-meetings")
        names = met.select("name").distinct()
        sketches = stored(sets.join(names, "name", "left_semi").dropDuplicates(["name"]).select("name", "size", "bits"), "sketches")
        links = link_sets(docs, sets, met, sketches)
    parts = connected_components(links)
    named = sets.select("doc_id", "size", "name").join(parts.withColumnRenamed("node", "name"), "name", "left")
    named = named.withColumn("part", F.coalesce("component", "name"))
    least = named.where("size > 0").groupBy("part").agg(F.min("doc_id").alias("least"))
    found = named.join(least, "part", "left")
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    given = lambda number: F.nullif(number, F.lit(NO_ID))
    return found.select(
        given(F.col("doc_id")).alias("doc_id"), F.col("size").alias("n_shingles"), given(component).alias("component_id")
    )
