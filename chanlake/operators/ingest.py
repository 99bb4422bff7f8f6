"""Turning fetched posts into lake records, and validating landed records.

Fetched posts are what the channel client returns: one row per post per
fetch, with the handle as configured ('@name'). The collector keeps, per
channel and collection day, the newest posts and lands them as lake records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.dates import format_iso_utc, is_unreadable_date
from chanlake.functions.text import strip_handle
from chanlake.operators.dedup import first_per_key

# Posts kept per channel and collection day.
POSTS_PER_CHANNEL = 100

LAKE_COLUMNS = [
    "message_id",
    "channel_name",
    "channel_title",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
]


def image_path_for(channel, message_id, root: str = "data/raw/images") -> F.Column:
    """Where a post's photo is stored: '<root>/<channel>/<id>.jpg'."""
    return F.concat(F.lit(root + "/"), channel, F.lit("/"), message_id.cast("string"), F.lit(".jpg"))


def normalize_messages(fetched: DataFrame, image_root: str = "data/raw/images") -> DataFrame:
    """Shape every fetched post as a lake record (repeats kept).

    The handle loses its '@' at both ends, the date is formatted as UTC ISO
    text, missing view and forward counters become 0 and photo posts get
    their image path.
    """
    name = strip_handle("channel_username")
    return fetched.select(
        F.col("id").alias("message_id"),
        name.alias("channel_name"),
        "channel_title",
        format_iso_utc("date").alias("message_date"),
        F.col("message").alias("message_text"),
        F.col("has_photo").alias("has_media"),
        F.when(F.col("has_photo"), image_path_for(name, F.col("id"), image_root)).alias("image_path"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("forwards", F.lit(0)).cast("bigint").alias("forwards"),
        "fetched_at",
    )


def active_channels(tracked: DataFrame) -> DataFrame:
    """Cleaned handles of the channels the collector follows and that are active."""
    return tracked.where(F.col("active")).select(strip_handle("channel_username").alias("channel_name")).distinct()


def _latest_fetch_order():
    """Latest fetch first; the other columns decide between fetches at one time."""
    columns = ["fetched_at", "views", "forwards", "date", "has_photo", "message", "channel_title", "channel_username"]
    return [F.col(c).desc_nulls_last() for c in columns]


def collect_channel_posts(fetched: DataFrame, tracked: DataFrame, limit: int = POSTS_PER_CHANNEL) -> DataFrame:
    """Lake records per collection day: the newest ``limit`` posts of each active channel.

    An id fetched twice on one day keeps its latest fetch. Tracked channels
    are a small fixed list joined by exact cleaned handle.
    """
    posts = fetched.withColumn("channel_name", strip_handle("channel_username")).withColumn(
        "collection_day", F.to_date("fetched_at")
    )
    posts = posts.join(active_channels(tracked), "channel_name", "left_semi")
    one = first_per_key(posts, ["collection_day", "channel_name", "id"], _latest_fetch_order())
    w = Window.partitionBy("collection_day", "channel_name").orderBy(F.col("id").desc())
    newest = one.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
    return normalize_messages(newest.drop("channel_name")).withColumn(
        "collection_day", F.to_date("fetched_at")
    ).select("collection_day", *LAKE_COLUMNS)


def latest_per_channel(fetched: DataFrame, tracked: DataFrame, limit: int = POSTS_PER_CHANNEL) -> DataFrame:
    """The newest ``limit`` posts of each active tracked channel among fetched posts."""
    posts = fetched.withColumn("channel_name", strip_handle("channel_username"))
    posts = posts.join(active_channels(tracked), "channel_name", "left_semi")
    one = first_per_key(posts, ["channel_name", "id"], _latest_fetch_order())
    w = Window.partitionBy("channel_name").orderBy(F.col("id").desc())
    return (
        one.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select(
            "channel_name",
            F.col("id").alias("message_id"),
            F.col("rank").cast("int").alias("rank"),
            "date",
            "views",
            "fetched_at",
        )
    )


def new_fetched_posts(fetched: DataFrame, raw: DataFrame) -> DataFrame:
    """Fetched posts with no raw message of the same exact channel and id."""
    posts = fetched.select(strip_handle("channel_username").alias("channel_name"), F.col("id").alias("message_id"), "fetched_at", "date")
    known = raw.select("channel_name", "message_id")
    return (
        posts.join(known, ["channel_name", "message_id"], "left_anti")
        .groupBy("channel_name", "message_id")
        .agg(F.min("fetched_at").alias("first_fetched_at"), F.min("date").alias("date"))
    )


# Quarantine reasons, in the order the rules are tried.
NO_CHANNEL, NO_ID, BAD_DATE, NO_DATE, NEGATIVE_VIEWS = "no_channel", "no_id", "bad_date", "no_date", "negative_views"


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first rule a landed record fails, or null when it passes all."""
    return (
        F.when(F.col("channel_name").isNull() | F.col("channel_name").rlike(r"^\s*$"), F.lit(NO_CHANNEL))
        .when(F.col("message_id").isNull(), F.lit(NO_ID))
        .when(is_unreadable_date("message_date"), F.lit(BAD_DATE))
        .when(F.col("message_date").isNull(), F.lit(NO_DATE))
        .when(F.col("views") < 0, F.lit(NEGATIVE_VIEWS))
    )


def quarantine_lake_records(lake_posts: DataFrame) -> DataFrame:
    """Landed records that cannot be keyed or dated (or have negative views), with the reason."""
    return (
        lake_posts.withColumn("reason", quarantine_reason(lake_posts))
        .where(F.col("reason").isNotNull())
        .select("lake_file", "file_pos", "channel_name", "message_id", "message_date", "reason")
    )


def split_quarantine(lake_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records unchanged, quarantined records with reason)."""
    tagged = lake_posts.withColumn("_reason", quarantine_reason(lake_posts))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, bad
