"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes, one per
language. Counts, their contexts and the lower orders are joined as tables
sharded by n-gram. To score documents, their n-grams are counted and meet the
model shard by shard; each shard adds up its part of a document's log
probability. Documents are rejected above a quantile of the trusted documents'
perplexity.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.common import stored, text_bytes, text_slices, with_python

ORDER = 5
QUANTILE = 0.995
MARGIN = 1.15  # over the quantile, which few documents may decide
HELD_OUT = 5  # every fifth trusted document sets the thresholds and not the model
LEAST_DISCOUNT = 0.05  # so that every context leaves something to shorter ones
SHARDS = 61  # of the model, by language and by the two bytes before an n-gram's last
MOST_BROADCAST = 1_000_000  # fitted documents whose ids are sent to all tasks, so that texts stay where they are
COPY_BYTES = 4_000_000_000  # text scored against one copy of the model's shards
PACKED = (np.uint64, np.uint32, np.int32, np.uint32)
# The columns in which n-grams of the model and those of documents meet.
SCORING = "part int, counted boolean, lang string, size int, gram long, value float, slice long, ids array<long>, data binary"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += np.uint8(32)
LOWER[9:14] = 32


def grams(data: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of bytes as numbers, and the text that each lies in. None crosses texts.

    Both take many times the memory of the texts, so they are made in place.
    """
    folded = LOWER[data]
    count = max(len(data) - order + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(order):
        out <<= np.uint64(8)
        out |= folded[i : i + count]
    row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint32), np.diff(starts))[:count]
    whole = np.ones(count, bool)
    for i in range(1, order):
        near_end = starts[1:] - i
        whole[near_end[(near_end >= 0) & (near_end < count)]] = False
    return out[whole], row[whole]


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and how often each occurs. Sorts in place."""
    values.sort()
    heads = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[heads], np.diff(heads, append=len(values))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, fitted`` of documents labelled good and not toxic.

    ``fitted`` marks those that the model of their language is fitted on: all
    that are not held out for its threshold.
    """
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    known = docs.where("lang <> ''").select("doc_id", "lang").join(good.select("doc_id"), "doc_id", "left_semi").distinct()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0
    return known.withColumn("fitted", ~held_out)


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, times`` over all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            langs = np.array(batch.column(0).to_pylist())
            found, row = grams(*text_bytes(batch.column(1)), ORDER)
            for lang in np.unique(langs):
                value, times = run_lengths(found[(langs == lang)[row]])
                columns = [pa.array([lang] * len(value), pa.string()), pa.array(value.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "times"])

    counted = with_python(docs).select("lang", "text").mapInArrow(run, "lang string, gram long, times long")
    return counted.groupBy("lang", "gram").agg(F.sum("times").alias("times"))


def discounts(counts: DataFrame) -> DataFrame:
    """Per language, what is taken off n-grams seen once, twice and more often."""
    seen = [F.sum((F.col("times") == i).cast("double")).alias(f"n{i}") for i in range(1, 5)]
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def taken(i: int):
        value = i - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
        return F.greatest(F.least(F.coalesce(value, F.lit(i / 2)), F.lit(float(i))), F.lit(LEAST_DISCOUNT)).alias(f"d{i}")

    return counts.groupBy("lang").agg(*seen).select("lang", taken(1), taken(2), taken(3))


def fit(docs: DataFrame) -> DataFrame:
    """The model of ``docs`` (``lang, text``): ``lang, size, gram, logp, backoff``.

    ``logp`` is the log probability of the last byte after the others;
    ``backoff`` is the log weight that the n-gram, as a context, leaves to
    shorter ones. Orders below the highest count distinct bytes in front.
    """
    counts = {ORDER: stored(count_grams(docs), "gram-counts")}
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        longer = counts[size + 1]
        counts[size] = stored(longer.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("times")), "gram-counts")
    model, lower = None, None
    for size in range(1, ORDER + 1):
        rows = counts[size].join(F.broadcast(discounts(counts[size])), "lang")
        off = F.when(F.col("times") == 1, F.col("d1")).when(F.col("times") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = rows.withColumn("off", off).withColumn("context", F.shiftrightunsigned("gram", 8))
        contexts = rows.groupBy("lang", "context").agg(F.sum("times").alias("all"), F.sum("off").alias("left"))
        rows = rows.join(contexts, ["lang", "context"])
        if lower is None:
            rows = rows.withColumn("p_short", F.lit(1 / 256))
        else:
            short = F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))
            rows = rows.withColumn("short", short).join(lower, ["lang", "short"])
        p = (F.col("times") - F.col("off") + F.col("left") * F.col("p_short")) / F.col("all")
        rows = stored(rows.select("lang", "gram", "context", p.alias("p"), F.log(F.col("left") / F.col("all")).alias("gamma")), "gram-model")
        lower = rows.select("lang", F.col("gram").alias("short"), F.col("p").alias("p_short"))
        known = rows.select("lang", F.lit(size).alias("size"), "gram", F.log("p").alias("value"))
        back = rows.select("lang", F.lit(-size).alias("size"), F.col("context").alias("gram"), F.col("gamma").alias("value"))
        part = known.unionByName(back.distinct())
        model = part if model is None else model.unionByName(part)
    return model


def log_probabilities(found: np.ndarray, model: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Natural log probability of the last byte of each n-gram after its others."""
    total = np.zeros(len(found))
    open_ = np.arange(len(found))
    for size in range(ORDER, 0, -1):
        now = found[open_] & np.uint64((1 << 8 * size) - 1)
        keys, values = model[size]
        at = np.minimum(np.searchsorted(keys, now), len(keys) - 1)
        hit = keys[at] == now
        total[open_[hit]] += values[at[hit]]
        open_, now = open_[~hit], now[~hit] >> np.uint64(8)
        keys, values = model[-size]
        at = np.minimum(np.searchsorted(keys, now), len(keys) - 1)
        total[open_] += np.where(keys[at] == now, values[at], 0)
    total[open_] += np.log(1 / 256)
    return total


def pack_counts(found: np.ndarray, row: np.ndarray, times: np.ndarray) -> bytes:
    """N-grams in ascending order, with the documents that have them and how often, compressed."""
    heads = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    steps = np.diff(row, prepend=0)
    steps[heads] = row[heads]
    columns = np.diff(found[heads], prepend=np.uint64(0)), np.diff(heads, append=len(found)), steps, times
    # Bytes of equal weight lie together, as most of the higher ones are zero.
    planes = [c.astype(t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, PACKED)]
    return np.array([len(heads), len(found)]).tobytes() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, and for each of their documents: which n-gram, the document and how often."""
    several, pairs = np.frombuffer(data[:16], np.int64).tolist()
    planes = pa.decompress(data[16:], 12 * several + 8 * pairs, "zstd", asbytes=True)
    columns, at = [], 0
    for size, kind in zip((several, several, pairs, pairs), PACKED):
        width = np.dtype(kind).itemsize
        part = np.frombuffer(planes, np.uint8, size * width, at).reshape(width, size)
        columns.append(np.ascontiguousarray(part.T).view(kind).reshape(-1))
        at += size * width
    steps, per, rows, times = columns
    which = np.repeat(np.arange(several), per)
    total = np.cumsum(rows.astype(np.int64))
    heads = np.cumsum(per) - per
    return np.cumsum(steps), which, total - (total[heads] - rows[heads])[which], times


def document_counts(docs: DataFrame, langs: set[str], copies: int) -> DataFrame:
    """N-gram counts of each document, in rows of SCORING: one per slice of documents, language and shard.

    One more row per slice and language lists the ``ids`` of its documents and
    how many n-grams each has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            every = np.array([lang or "" for lang in batch.column(1).to_pylist()])
            blank = np.asarray(batch.column(1).is_null())
            for lang, null in sorted(set(zip(every.tolist(), blank.tolist()))):
                own = batch.take(pa.array(np.flatnonzero((every == lang) & (blank == null))))
                data, starts = text_bytes(own.column(2))
                found, row = grams(data, starts, ORDER)
                ids = own.column(0).to_pylist()
                name = hashlib.blake2b(repr((lang, null, ids, starts.tolist())).encode() + data.tobytes(), digest_size=8)
                name = int.from_bytes(name.digest(), "little", signed=True)
                first = name % copies * SHARDS
                same = {"counted": True, "lang": None if null else lang, "slice": name}
                counts = np.bincount(row, minlength=len(ids)).astype(np.int64)
                out.append(same | {"part": first + name % SHARDS, "ids": ids, "data": counts.tobytes()})
                if lang not in langs or not len(found):
                    continue
                found <<= np.uint64(24)
                found |= row
                found, times = run_lengths(found)
                row = (found & np.uint64((1 << 24) - 1)).astype(np.int64)
                found >>= np.uint64(24)
                shard = ((found >> np.uint64(8) & np.uint64(0xFFFF)) + np.uint64(zlib.crc32(lang.encode()))) % np.uint64(SHARDS)
                order = np.argsort(shard.astype(np.uint8), kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(SHARDS + 1))
                for i, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if begin < end:
                        at = order[begin:end]
                        out.append(same | {"part": first + i, "data": pack_counts(found[at], row[at], times[at])})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        [("part", pa.int32()), ("counted", pa.bool_()), ("lang", pa.string()), ("size", pa.int32()), ("gram", pa.int64())]
        + [("value", pa.float32()), ("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("data", pa.binary())]
    )
    return with_python(docs).select("doc_id", "lang", "text").mapInArrow(run, SCORING)


def model_shards(model: DataFrame, copies: int) -> DataFrame:
    """The model in rows of SCORING. Each shard also has all n-grams of one and two bytes, which are few."""
    before = F.when(F.col("size") > 0, F.shiftrightunsigned("gram", 8)).otherwise(F.col("gram")).bitwiseAND(F.lit(0xFFFF))
    own = F.array(F.pmod(before + F.crc32(F.col("lang").cast("binary")), F.lit(SHARDS)).cast("int"))
    shards = F.when(F.abs("size") > 2, own).otherwise(F.sequence(F.lit(0), F.lit(SHARDS - 1)))
    rows = model.withColumn("shard", F.explode(shards)).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return rows.selectExpr(
        f"cast(copy * {SHARDS} + shard as int) part", "false counted", "lang", "size", "gram", "cast(value as float) value",
        "cast(null as long) slice", "cast(null as array<long>) ids", "cast(null as binary) data",
    )


def _tables(rows: pa.Table) -> dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """A shard of the model as sorted arrays per language and size."""
    none = np.array([np.iinfo(np.uint64).max]), np.zeros(1, np.float32)
    rows = rows.sort_by([("lang", "ascending"), ("size", "ascending"), ("gram", "ascending")])
    out: dict[str, dict] = {}
    for lang in rows["lang"].unique().to_pylist():
        own = rows.filter(pc.equal(rows["lang"], lang))
        sizes, keys, values = (np.asarray(own[c]) for c in ("size", "gram", "value"))
        out[lang] = dict.fromkeys([*range(-ORDER, 0), *range(1, ORDER + 1)], none)
        for size in np.unique(sizes).tolist():
            begin, end = np.searchsorted(sizes, [size, size + 1])
            out[lang][size] = keys[begin:end].astype(np.uint64), values[begin:end]
    return out


def partial_scores(rows: DataFrame) -> DataFrame:
    """``part, slice, lang, ids, data``: log probabilities that each shard adds to the documents of a slice.

    ``rows`` are those of SCORING. A task reads one shard of the model at a
    time and then the counts that meet it. Rows with ``ids`` pass unchanged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, read, model = None, [], {}
        for batch in batches:
            state = np.asarray(batch.column(0)).astype(np.int64) * 2 + np.asarray(batch.column(1).cast(pa.int8()))
            cuts = [0, *(np.flatnonzero(np.diff(state)) + 1).tolist(), len(state)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if begin == end:
                    continue
                part, counted = divmod(int(state[begin]), 2)
                if part != now:
                    now, read, model = part, [], {}
                if not counted:
                    read.append(batch.slice(begin, end - begin).select(["lang", "size", "gram", "value"]))
                    continue
                if read:
                    model, read = _tables(pa.Table.from_batches(read)), []
                own = batch.slice(begin, end - begin).select(["part", "slice", "lang", "ids", "data"])
                sums = []
                for lang, ids, data in zip(own["lang"].to_pylist(), own["ids"].is_valid().to_pylist(), own["data"].to_pylist()):
                    if not ids:
                        found, which, row, times = unpack_counts(data)
                        data = np.bincount(row, log_probabilities(found, model[lang])[which] * times).tobytes()
                    sums.append(data)
                yield pa.RecordBatch.from_arrays([*own.columns[:4], pa.array(sums, pa.binary())], own.schema.names)

    sorted_rows = rows.repartition("part").sortWithinPartitions("part", "counted")
    return sorted_rows.mapInArrow(run, "part int, slice long, lang string, ids array<long>, data binary")


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity`` of each row of ``docs``, per byte of the whole text.

    Null for texts shorter than ORDER bytes and for languages without a model.
    """
    langs = {row["lang"] for row in model.where("size = 1").select("lang").distinct().collect()}
    copies = (docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // COPY_BYTES + 1
    parts = partial_scores(model_shards(model, copies).unionByName(document_counts(docs, langs, copies)))

    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        listed = [r for r in rows if r["ids"] is not None]
        ids, lang = listed[0]["ids"], listed[0]["lang"]
        # Slices that are equal throughout share a name: both sums and counts are then repeated.
        counts = sum(np.frombuffer(r["data"], np.int64) for r in listed)
        total = np.zeros(len(ids))
        for r in rows:
            if r["ids"] is None:
                part = np.frombuffer(r["data"], np.float64)
                total[: len(part)] += part
        score = pa.array(np.exp(-total / np.maximum(counts, 1)), mask=(counts == 0) | (lang not in langs))
        one = pa.table({"doc_id": pa.array(ids, pa.int64()), "lang": pa.array([lang] * len(ids), pa.string()), "perplexity": score})
        return pa.concat_tables([one] * len(listed))

    return parts.groupBy("slice").applyInArrow(run, "doc_id long, lang string, perplexity double")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for each row of ``docs``.

    A document is rejected if its perplexity exceeds the threshold of its
    language: the given quantile over all trusted documents that the model was
    not fitted on, with a small margin.
    Documents that cannot be judged are kept: those without text or language,
    and those of languages without trusted text.
    """
    trusted = stored(trusted_documents(docs, labels), "trusted")
    fitted = trusted.where("fitted").select("doc_id", "lang")
    fitted = F.broadcast(fitted) if fitted.count() <= MOST_BROADCAST else fitted
    model = fit(docs.join(fitted, ["doc_id", "lang"], "left_semi"))
    scores = stored(perplexities(docs, model), "perplexities")
    known = scores.where("perplexity is not null").join(trusted.where("not fitted"), ["doc_id", "lang"], "left_semi")
    limits = known.groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10000) * MARGIN).alias("threshold"))
    judged = scores.join(F.broadcast(limits), "lang", "left")
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))
