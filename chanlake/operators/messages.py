"""Raw and staged messages.

Raw messages are the landed records with one row per exact
``(channel_name, message_id)``: the earliest landed copy (lake file path,
then position in file). Staging keeps raw messages that carry text (empty
text stays), parses the post time and derives length and image flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.dates import parse_iso_timestamp
from chanlake.operators.dedup import first_per_key

MESSAGE_KEY = ["channel_name", "message_id"]
INGEST_ORDER = ["lake_file", "file_pos"]

STAGED_COLUMNS = [
    "message_id",
    "channel_name",
    "channel_title",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "view_count",
    "forward_count",
    "message_length",
    "has_image",
]


def dedup_messages(lake_posts: DataFrame, keep: str = "first", order=INGEST_ORDER) -> DataFrame:
    """One row per exact (channel_name, message_id): the first (or last) landed copy."""
    return first_per_key(lake_posts, MESSAGE_KEY, order, keep)


def raw_messages(lake_posts: DataFrame) -> DataFrame:
    """The raw message table: the earliest landed copy of each post."""
    return dedup_messages(lake_posts, "first")


def with_post_time(df: DataFrame, text_col: str = "message_date", out_col: str = "post_time") -> DataFrame:
    return df.withColumn(out_col, parse_iso_timestamp(text_col))


def stg_messages(raw: DataFrame) -> DataFrame:
    """Staging view over raw messages with non-null text.

    message_date becomes the parsed post time (null when unreadable); views
    and forwards are renamed unchanged (null and negative kept).
    """
    return raw.where(F.col("message_text").isNotNull()).select(
        "message_id",
        "channel_name",
        "channel_title",
        parse_iso_timestamp("message_date").alias("message_date"),
        "message_text",
        "has_media",
        "image_path",
        F.col("views").alias("view_count"),
        F.col("forwards").alias("forward_count"),
        F.length("message_text").cast("int").alias("message_length"),
        F.col("image_path").isNotNull().alias("has_image"),
    )


def staged_from_lake(lake_posts: DataFrame) -> DataFrame:
    return stg_messages(raw_messages(lake_posts))
