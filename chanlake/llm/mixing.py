"""Mix sources to target weights by Pareto order sampling.

Each document has an expected number of copies. Its whole copies are certain.
For the fraction that is left, documents are ranked by their random odds
divided by their inclusion odds, and the first ones are taken until the words
they add reach the words expected of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanlake.llm.common import WORD_PATTERN, stored, unit_hash

MOST_COPIES = 3
SOURCE_WEIGHTS = (1, 2, 3)  # repeating, by source name
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words the mix takes from each source.

    ``sources`` has one row per ``source`` (null allowed) with its
    ``source_size``. Sources in code-point order, null last, weigh 1, 2, 3,
    repeating, and share the total size by weight. No target exceeds
    ``most_copies`` times its source's size; the excess goes to the others by
    weight. Targets then equal ``least(limit, level * weight)`` for one level,
    which a running sum over the sources finds.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * float(most_copies))
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level))
    common = F.max("level").over(everything)
    return levels.withColumn(
        "target", F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))
    ).select("source", "source_size", "target")


def pareto_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Choose ``copies`` for each row from its ``expected`` number of copies.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``expected``. A row gets
    its whole expected copies, and one more with a probability close to the
    fraction. Per source, the extra copies add up to the expected words within
    half a document. The choice depends on doc_id and seed only, so reruns
    agree. Negative or null expectations count as 0; rows that tie in rank are
    taken in order of size.

    Ranks are binned, and only the bin where a source reaches its words is
    sorted, so a source with a third of all rows is never sorted in one task.
    """
    expected = F.greatest(F.coalesce(F.col("expected"), F.lit(0.0)), F.lit(0.0))
    rows = docs.withColumn("whole", F.floor(expected)).withColumn("part", expected - F.floor(expected))
    draw = unit_hash(F.lit(seed), F.col("doc_id"))
    odds = (draw / (1 - draw)) / (F.col("part") / (1 - F.col("part")))
    rows = rows.withColumn("rank", F.when(F.col("part") > 0, odds / (1 + odds)).otherwise(1.0))
    rows = rows.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    rows = rows.withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    by_bin = rows.groupBy("source_key", "bin").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("part")).alias("wanted")
    )
    source = Window.partitionBy("source_key")
    up_to = source.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = by_bin.select(
        "source_key",
        "bin",
        F.sum("wanted").over(source).alias("wanted"),
        F.sum("words").over(up_to).alias("reached"),
        (F.sum("words").over(up_to) - F.col("words")).alias("before"),
    )
    placed = rows.join(bins, ["source_key", "bin"])
    edge = (F.col("before") < F.col("wanted")) & (F.col("reached") > F.col("wanted")) & (F.col("part") > 0)
    inside = placed.where(~edge).withColumn("more", (F.col("part") > 0) & (F.col("reached") <= F.col("wanted")))
    ranked = Window.partitionBy("source_key", "bin").orderBy("rank", "size", "doc_id")
    earlier = F.coalesce(F.sum("size").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at_edge = placed.where(edge).withColumn(
        "more", F.col("before") + earlier + F.col("size") / 2 <= F.col("wanted")
    )
    chosen = inside.unionByName(at_edge)
    return chosen.select(*docs.columns, (F.col("whole") + F.col("more").cast("int")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Copies per document for a mix in which sources have their target weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``; any of them may be null.
    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    input row, repeated rows included. Documents without words get the copies
    of their source and add nothing. The texts are read once.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    known = targets.withColumnRenamed("source", "target_source")
    aimed = sized.join(known, sized["source"].eqNullSafe(known["target_source"])).drop("target_source")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return pareto_copies(aimed.withColumn("expected", share), seed).drop("expected")
