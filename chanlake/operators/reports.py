"""Reports over raw messages and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.dates import iso_weekday, parse_iso_timestamp
from chanlake.functions.paths import canonical_long
from chanlake.functions.text import channel_key, keyword_like_pattern_text
from chanlake.operators.search import SEARCH_LIMIT
from chanlake.operators.warehouse import star_join


def channel_activity(fct: DataFrame, channels: DataFrame, dates: DataFrame, channel: str) -> DataFrame:
    """Posts per day for one channel (exact name), newest day first.

    The channel filter is also applied to the fact's computed key, a literal
    after constant folding, so a stored fact table is pruned at the scan.
    """
    facts = fct.where(F.col("channel_key") == channel_key(F.lit(channel)))
    dims = channels.where(F.col("channel_name") == F.lit(channel))
    star = star_join(facts, dims, dates)
    return (
        star.groupBy(F.col("date_day").alias("date"))
        .agg(F.count("message_id").alias("post_count"))
        .select("date", "post_count", F.lit(channel).alias("channel_name"))
        .orderBy(F.col("date").desc())
    )


def channel_activity_all(fct: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Posts per channel and day for every channel; no zero rows."""
    return (
        star_join(fct, channels, dates)
        .groupBy("channel_name", F.col("date_day").alias("date"))
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


def batch_activity_requests(requests: DataFrame, activity_all: DataFrame) -> DataFrame:
    """Answer every logged activity request: daily counts of the requested channel.

    An equi-join on the exact channel name; unknown channels give no rows.
    """
    req = requests.where(
        (F.col("endpoint") == "/api/channels/activity") & F.col("channel_name").isNotNull()
    ).select("request_id", "channel_name")
    return req.join(activity_all, "channel_name").select("request_id", "date", "post_count")


def visual_content_stats(fct_images: DataFrame) -> DataFrame:
    """Detection fact rows per image category."""
    return fct_images.groupBy("image_category").agg(F.count(F.lit(1)).alias("count"))


def _search_order():
    return [F.col("post_time").desc_nulls_first(), F.col("channel_name").asc_nulls_first(), F.col("message_id").asc_nulls_first()]


def search_messages(raw: DataFrame, keyword: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The newest ``limit`` raw messages whose text matches the keyword pattern.

    Case-insensitive LIKE on '%keyword%'. Undated messages sort first, ties
    by channel then id. Spark runs order-by-limit as a per-task top-k and a
    final merge, so no task sorts the full match set.
    """
    pattern = keyword_like_pattern_text(keyword)
    matches = raw.where(F.col("message_text").isNotNull() & F.col("message_text").ilike(pattern)).select(
        "message_id", "channel_name", parse_iso_timestamp("message_date").alias("post_time"), "message_text"
    )
    return (
        matches.orderBy(*_search_order())
        .limit(limit)
        .select("message_id", "channel_name", F.to_date("post_time").alias("date"), "message_text")
    )


def _dated_staged(stg: DataFrame) -> DataFrame:
    return stg.where(F.col("message_date").isNotNull()).withColumn("date", F.to_date("message_date"))


def channel_daily_engagement(stg: DataFrame) -> DataFrame:
    """Daily posts, photo posts, views and forwards per channel."""
    return (
        _dated_staged(stg)
        .groupBy("channel_name", "date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("has_image")).alias("photo_posts"),
            F.sum("view_count").alias("total_views"),
            F.sum("forward_count").alias("total_forwards"),
        )
    )


def weekday_activity(stg: DataFrame) -> DataFrame:
    """Posts and mean views per channel and ISO weekday."""
    return (
        _dated_staged(stg)
        .withColumn("day_of_week", iso_weekday("date"))
        .groupBy("channel_name", "day_of_week")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("view_count").alias("avg_views"))
        .withColumn("is_weekend", F.col("day_of_week").isin(6, 7))
    )


def monthly_channel_summary(stg: DataFrame) -> DataFrame:
    """Monthly posts, photo posts, mean views and mean text length per channel."""
    return (
        _dated_staged(stg)
        .groupBy("channel_name", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("has_image")).alias("photo_posts"),
            F.avg("view_count").alias("avg_views"),
            F.avg("message_length").alias("avg_length"),
        )
    )


def engagement_by_image_category(stg: DataFrame, raw_detections: DataFrame) -> DataFrame:
    """Posts and their mean views and forwards, per channel and what the photo shows.

    An image belongs to the post of its own channel and id. A post with images
    of several categories counts once in each; one without counts under null.
    """
    shown = raw_detections.select("channel_name", canonical_long("message_id").alias("message_id"), "image_category").distinct()
    return (
        stg.select("channel_name", "message_id", "view_count", "forward_count")
        .join(shown, ["channel_name", "message_id"], "left")
        .groupBy("channel_name", "image_category")
        .agg(F.count("*").alias("posts"), F.avg("view_count").alias("avg_views"), F.avg("forward_count").alias("avg_forwards"))
    )
