"""The star schema: channel and date dimensions, message and detection facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.dates import date_key, day_name, iso_weekday
from chanlake.functions.paths import canonical_long
from chanlake.functions.text import channel_key


def dim_channels(stg: DataFrame) -> DataFrame:
    """One row per staged channel: MD5 key, staged post count, mean non-null views.

    Partial aggregation runs before the shuffle, so a channel holding a large
    share of the rows sends one partial row per task.
    """
    return stg.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.avg("view_count").alias("avg_views"),
    ).select("channel_name", channel_key("channel_name").alias("channel_key"), "total_posts", "avg_views")


def calendar(days: DataFrame, day_col: str = "date_day") -> DataFrame:
    """Calendar attributes of a column of dates."""
    d = F.col(day_col)
    dow = iso_weekday(d)
    return days.select(
        d.alias("date_day"),
        date_key(d).alias("date_key"),
        day_name(d).alias("day_name"),
        dow.alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def dim_dates(stg: DataFrame) -> DataFrame:
    """One row per UTC day with a staged post; days without posts are not filled."""
    days = stg.select(F.to_date("message_date").alias("date_day")).where(F.col("date_day").isNotNull()).distinct()
    return calendar(days)


def fct_messages(stg: DataFrame) -> DataFrame:
    """One row per staged message; channel and date keys are computed, not looked up."""
    return stg.select(
        "message_id",
        channel_key("channel_name").alias("channel_key"),
        date_key(F.col("message_date")).alias("date_key"),
        "view_count",
        "forward_count",
        "message_length",
        "has_image",
        "has_media",
    )


def star_join(fct: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Message facts inner-joined to both dimensions; undated messages drop out.

    The date dimension holds one row per calendar day, a bound that does not
    grow with the data, so it is broadcast. The channel dimension is left to
    adaptive execution, which broadcasts it only when its measured size is
    under the broadcast threshold and otherwise keeps a shuffle join.
    """
    return (
        fct.join(channels.select("channel_key", "channel_name"), "channel_key")
        .join(F.broadcast(dates), "date_key")
        .select(
            "channel_name",
            "message_id",
            "channel_key",
            "date_key",
            "date_day",
            "day_of_week",
            "is_weekend",
            "view_count",
            "forward_count",
            "has_image",
        )
    )


def fct_image_detections(raw_detections: DataFrame, stg: DataFrame, match_channel: bool = False) -> DataFrame:
    """Detections left-joined to staged messages.

    By default the join is on message id alone, compared as text, so an id
    shared by k channels gives k rows (the warehouse's documented behaviour).
    With ``match_channel`` the channel must match too and each image gives
    one row. The text comparison is done on numbers: the detection id is
    kept only when it is the canonical decimal text of a bigint.
    """
    msgs = stg.select(
        F.col("message_id").alias("m_id"),
        F.col("channel_name").alias("m_channel"),
        channel_key("channel_name").alias("channel_key"),
        date_key(F.col("message_date")).alias("date_key"),
    )
    det = raw_detections.withColumn("_id_num", canonical_long("message_id"))
    cond = det["_id_num"] == msgs["m_id"]
    if match_channel:
        cond = cond & (det["channel_name"] == msgs["m_channel"])
    joined = det.join(msgs, cond, "left")
    cols = [
        "message_id",
        "channel_key",
        "date_key",
        "detected_class",
        F.col("confidence").alias("confidence_score"),
        "image_category",
    ]
    if match_channel:
        cols = ["image_path"] + cols
    return joined.select(*cols)
