"""Word tokens and term reports over raw message texts.

A token is a maximal run of Unicode letters, digits and '_' in the
lower-cased text. Reports count occurrences of tokens of at least four
characters. Ties in top-k reports go to the token seen first: message order
(lake file, position in file), then position in the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.dates import parse_iso_timestamp
from chanlake.functions.text import MIN_TOKEN_LENGTH, word_tokens
from chanlake.operators.messages import INGEST_ORDER

SAMPLE_SIZE = 1000
TOP_K = 10


def tokenize(raw: DataFrame) -> DataFrame:
    """One row per token occurrence (any length): channel, message id, position, token."""
    return raw.where(F.col("message_text").isNotNull()).select(
        "channel_name",
        "message_id",
        F.posexplode(word_tokens("message_text")).alias("pos", "token"),
    ).withColumn("pos", F.col("pos").cast("int"))


def _long_tokens(raw: DataFrame, *columns: str) -> DataFrame:
    """Occurrences of report tokens, with the given columns of their message."""
    toks = raw.select(*columns, F.explode(word_tokens("message_text")).alias("token"))
    return toks.where(F.length("token") >= MIN_TOKEN_LENGTH)


def token_counts(raw: DataFrame) -> DataFrame:
    """Per token: occurrences and number of messages containing it.

    Each message lists its tokens twice, once with and once without
    repetitions, so tasks hold one row per token and none per message.
    """
    words = raw.select(word_tokens("message_text").alias("words")).where("words IS NOT NULL")
    lists = words.select(F.posexplode(F.array("words", F.array_distinct("words"))).alias("distinct", "words"))
    toks = lists.select("distinct", F.explode("words").alias("token")).where(F.length("token") >= MIN_TOKEN_LENGTH)
    return toks.groupBy("token").agg(F.sum(1 - F.col("distinct")).alias("count"), F.sum("distinct").alias("messages"))


def _most_frequent(raw: DataFrame, k: int, *by: str) -> DataFrame:
    """``rank, token, count``: the ``k`` most frequent report tokens, of each group if ``by`` names columns.

    Only tokens with equal counts are looked up again for where they occur
    first; finding that for every token would sort all occurrences.
    """
    counts = _long_tokens(raw, *by).groupBy(*by, "token").agg(F.count("*").alias("count"))
    # How many tokens share a count, and how many are more frequent.
    higher = Window.partitionBy(*by).orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    shared = counts.groupBy(*by, "count").agg(F.count("*").alias("tokens"))
    shared = shared.withColumn("above", F.coalesce(F.sum("tokens").over(higher), F.lit(0))).where(F.col("above") < k)
    top = _join(counts, shared, *by, "count")

    # Without repetitions, the tokens of a message keep the order of their first occurrences.
    tied = top.where("tokens > 1").select(*by, "token")
    places = raw.select(*by, *INGEST_ORDER, F.posexplode(F.array_distinct(word_tokens("message_text"))).alias("pos", "token"))
    first = _join(places, tied, *by, "token").groupBy(*by, "token").agg(F.min(F.struct(*INGEST_ORDER, "pos")).alias("first_seen"))
    most = Window.partitionBy(*by).orderBy(F.desc("count"), "first_seen")
    ranked = _join(top, first, *by, "token", how="left").withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "token", "count")


def _join(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on equal keys, nulls included; keys appear once."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    return left.join(right, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how).drop(*[f"_{key}" for key in keys])


def top_tokens_full_corpus(raw: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent report tokens over all raw texts."""
    return _most_frequent(raw, k)


def sample_texts(raw: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` raw messages with non-null text in ingest order, numbered from 1.

    Order-by-limit runs as a per-task top-n and a final merge of at most
    ``n`` rows per task.
    """
    first = raw.where(F.col("message_text").isNotNull()).orderBy(*INGEST_ORDER).limit(n)
    w = Window.orderBy(*INGEST_ORDER)
    return first.select(
        F.row_number().over(w).cast("int").alias("seq"), "channel_name", "message_id", "message_text", *INGEST_ORDER
    )


def top_tokens(raw: DataFrame, k: int = TOP_K, sample: int | None = SAMPLE_SIZE) -> DataFrame:
    """The ``k`` most frequent report tokens in the first ``sample`` texts.

    ``sample=None`` counts the whole corpus.
    """
    if sample is None:
        return top_tokens_full_corpus(raw, k)
    texts = sample_texts(raw, sample).drop("seq")
    return top_tokens_full_corpus(texts, k)


def top_tokens_per_channel(raw: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent report tokens of each channel."""
    return _most_frequent(raw, k, "channel_name")


def trending_tokens(raw: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` report tokens of each week that grew most over the week before.

    Weeks start on Monday in UTC. A token absent from the calendar week before
    counts as 0 there, whatever older weeks hold. Ties go to the higher count,
    then to the token first by code point.
    """
    posted = parse_iso_timestamp("message_date")
    week = F.date_trunc("week", posted).cast("date").alias("week_start")
    toks = raw.where(posted.isNotNull()).select(week, F.explode(word_tokens("message_text")).alias("token"))
    counts = toks.where(F.length("token") >= MIN_TOKEN_LENGTH).groupBy("week_start", "token").agg(F.count("*").alias("count"))
    week_before = Window.partitionBy("token").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    grown = counts.withColumn("previous", F.coalesce(F.sum("count").over(week_before), F.lit(0))).where("count > previous")
    most = Window.partitionBy("week_start").orderBy(F.desc(F.col("count") - F.col("previous")), F.desc("count"), "token")
    ranked = grown.withColumn("rank", F.row_number().over(most).cast("int")).where(F.col("rank") <= k)
    return ranked.select("week_start", "rank", "token", "count", "previous")
