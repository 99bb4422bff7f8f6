"""Document fingerprints from closed syncmers.

A document is read as a sequence of tokens. A run of TOKENS tokens is a
closed syncmer if the smallest hash among its inner runs of INNER tokens lies
at its first or last place. Whether a run is chosen depends on the run alone,
so an edit changes only the runs that it touches, and documents that share a
passage share its anchors. The fingerprint keeps the smallest anchor hashes,
a sample of anchors on which any two documents agree.

All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanlake.llm.common import let

TOKENS = 3  # tokens in an anchor
INNER = 1  # tokens in the inner runs that decide on an anchor
ANCHORS = 64  # anchors kept in a fingerprint

# Letters of scripts written without spaces are tokens of their own; long
# unbroken runs are cut, so that an edit leaves the part before it alone.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN_PATTERN = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,12}}"


def anchors(text: Column) -> Column:
    """Hashes of a text's closed syncmers, ascending and distinct.

    A text with fewer than TOKENS tokens has one anchor for all of them; a
    null, empty or blank text has none.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))
    hashes = F.transform(tokens, lambda t: F.xxhash64(t))

    def chosen(h: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(h) - (TOKENS - 1))
        inner = range(TOKENS - INNER + 1)

        def at(i: Column) -> Column:
            runs = [
                F.element_at(h, i + j) if INNER == 1 else F.xxhash64(*[F.element_at(h, i + j + x) for x in range(INNER)])
                for j in inner
            ]
            least = F.least(*runs)
            whole = F.xxhash64(*[F.element_at(h, i + j) for j in range(TOKENS)])
            return F.when((runs[0] == least) | (runs[-1] == least), whole)

        long = F.transform(places, at)
        short = F.transform(F.filter(F.array(h), lambda x: F.size(x) > 0), lambda x: F.xxhash64(x))
        return F.when(F.size(h) >= TOKENS, long).otherwise(short)

    return F.array_sort(F.array_distinct(F.array_compact(let(hashes, chosen))))


def sketch(text: Column) -> Column:
    """The fingerprint of a text as an array of its ANCHORS smallest anchors."""
    return F.slice(anchors(text), 1, ANCHORS)


def as_string(sketched: Column) -> Column:
    """A fingerprint in hexadecimal digits; empty for a text without tokens."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two documents have in common, 0 to 1.

    Among the smallest anchors of both documents together, the share that
    both have. Two documents without anchors are alike.
    """

    def share(union: Column) -> Column:
        both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
        return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))

    return let(F.slice(F.array_sort(F.array_union(a, b)), 1, ANCHORS), share)


def with_next(docs: DataFrame, key: str, columns: list[str], groups: int) -> DataFrame:
    """Add ``next``, the named columns of the row with the next larger key.

    After the last row comes the first. Null keys sort first; rows with equal
    keys follow in the order of ``columns``. The keys are cut at quantiles
    into ``groups`` ranges; the first row of a range is also sent to the range
    before it, so each range is ordered by itself.
    """
    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    steps = [i / groups for i in range(1, groups)] or [0.5]
    cuts = docs.agg(F.percentile_approx(place, steps, 10 * groups).alias("cuts")).head()["cuts"] or []
    known = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    placed = docs.withColumn("part", F.size(F.filter(known, lambda c: c < place)))
    # One number per range fits the driver, whatever the table's size.
    heads = {r["part"]: r["head"] for r in placed.groupBy("part").agg(F.min(place).alias("head")).collect()}
    if not heads:
        return docs.withColumn("next", F.struct(*columns))
    parts = sorted(heads)
    back = F.create_map(*[F.lit(x) for i, p in enumerate(parts) for x in (heads[p], parts[i - 1])])
    ahead = docs.where(place.isin(list(heads.values()))).withColumn("part", back[place])
    rows = placed.withColumn("ahead", F.lit(False)).unionByName(ahead.withColumn("ahead", F.lit(True)))
    following = Window.partitionBy("part").orderBy("ahead", key, *columns)
    led = rows.withColumn("next", F.lead(F.struct(*columns)).over(following))
    return led.where(~F.col("ahead")).drop("part", "ahead")
