"""How channels develop: first and last posts, views gained, and texts they copy from each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.dates import collection_day, parse_iso_timestamp
from chanlake.functions.text import strip_handle, word_tokens
from chanlake.operators.dedup import first_per_key
from chanlake.operators.messages import INGEST_ORDER


def channel_first_seen(tracked: DataFrame, lake_posts: DataFrame) -> DataFrame:
    """First and last post time and collection day of each tracked channel.

    Channels without landed posts have nulls, which shows handles that were
    renamed or never collected.
    """
    handles = tracked.select(strip_handle("channel_username").alias("channel_name")).distinct()
    posted, collected = parse_iso_timestamp("message_date"), collection_day("lake_file")
    seen = lake_posts.groupBy("channel_name").agg(
        F.min(posted).alias("first_post"),
        F.max(posted).alias("last_post"),
        F.min(collected).alias("first_collected"),
        F.max(collected).alias("last_collected"),
    )
    return handles.join(seen, "channel_name", "left")


def channel_view_growth(lake_posts: DataFrame) -> DataFrame:
    """Views that each channel's posts gained per collection day.

    A post's reading on a day is its last counter landed that day; missing
    and negative counters are no readings. Its gain is the difference from its
    reading before, however long ago.
    """
    readings = (
        lake_posts.where("views >= 0")
        .groupBy("channel_name", "message_id", collection_day("lake_file").alias("collection_day"))
        .agg(F.max(F.struct(*INGEST_ORDER, "views"))["views"].alias("views"))
    )
    of_post = Window.partitionBy("channel_name", "message_id").orderBy("collection_day")
    gains = readings.withColumn("gain", F.col("views") - F.lag("views").over(of_post)).where("gain is not null")
    return gains.groupBy("channel_name", "collection_day").agg(
        F.count("gain").alias("posts"), F.sum("gain").alias("views_gained")
    )


def cross_posted_texts(lake_posts: DataFrame) -> DataFrame:
    """Texts posted by two or more channels, and the post that had each first.

    Texts are compared by their word tokens, so case, spacing, punctuation and
    emoji do not matter; channel names by their lower-case form. Counts are
    taken per text and channel first, so a text that one channel repeats often
    sends one row per task.
    """
    posts = first_per_key(lake_posts.withColumn("channel", F.lower("channel_name")), ["channel", "message_id"], INGEST_ORDER)
    time = parse_iso_timestamp("message_date")
    posts = posts.select(
        F.array_join(word_tokens("message_text"), " ").alias("text"),
        "channel",
        F.struct(time.isNull().alias("undated"), time.alias("time"), "channel", "message_id").alias("post"),
    )
    by_channel = posts.where("text <> ''").groupBy("text", "channel").agg(F.count("*").alias("posts"), F.min("post").alias("post"))
    texts = by_channel.groupBy("text").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("channels"), F.min("post").alias("first")
    )
    return texts.where("channels > 1").select(
        "text",
        "posts",
        "channels",
        F.col("first.channel").alias("first_channel"),
        F.col("first.message_id").alias("first_message_id"),
        F.col("first.time").alias("first_post_time"),
    )


def plain_handle(name: Column) -> Column:
    """A channel's handle without white space, then '@', at its ends; its case is kept."""
    return F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), "^@+|@+$", "")


def missing_post_ranges(*collected: DataFrame) -> DataFrame:
    """Unbroken runs of post ids that no collection brought, per channel, up to its largest id.

    Each input has channel_name and message_id. Channels compare in lower case
    and without '@'; nulls and ids below 1 are ignored. Only distinct ids are
    sorted, so repeated collections of a post cost nothing after the first
    step.
    """
    name = F.lower(F.regexp_replace("channel_name", "^@+|@+$", "")).alias("channel_name")
    ids = [posts.select(name, "message_id").where("channel_name IS NOT NULL AND message_id >= 1") for posts in collected]
    ids = reduce(DataFrame.unionByName, ids).distinct()
    before = F.lag("message_id", 1, 0).over(Window.partitionBy("channel_name").orderBy("message_id"))
    gaps = ids.select("channel_name", (before + 1).alias("first_id"), (F.col("message_id") - 1).alias("last_id"))
    return gaps.where("first_id <= last_id").withColumn("missing", F.col("last_id") - F.col("first_id") + 1)


def unify_channel_names(lake_posts: DataFrame, tracked: DataFrame) -> DataFrame:
    """Raw messages in which all spellings of a channel's handle are one channel.

    A tracked channel has the handle it is tracked under (of several, the first
    by code point), any other its handle in lower case. Of a post landed under
    several spellings, the record landed first stays.
    """
    handle = plain_handle(F.col("channel_username"))
    known = tracked.groupBy(F.lower(handle).alias("_handle")).agg(F.min(handle).alias("_tracked"))
    posts = lake_posts.withColumn("_handle", F.lower(plain_handle(F.col("channel_name"))))
    first = first_per_key(posts, ["_handle", "message_id"], ["lake_file", "file_pos"]).join(known, "_handle", "left")
    return first.withColumn("channel_name", F.coalesce("_tracked", "_handle")).select(lake_posts.columns)
