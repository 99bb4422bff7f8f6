"""Audits of the lake and the image store: mismatches, orphans, repeats, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.dates import collection_day, parse_iso_timestamp
from chanlake.functions.paths import forward_slashes, last_segment, parent_segment, strip_extension
from chanlake.operators.messages import INGEST_ORDER, MESSAGE_KEY

MISSING_PATH, PATH_WITHOUT_MEDIA, FOREIGN_PATH = "missing_path", "path_without_media", "foreign_path"


def _own_suffix() -> F.Column:
    return F.concat(F.lit("/"), F.col("channel_name"), F.lit("/"), F.col("message_id").cast("string"), F.lit(".jpg"))


def media_path_mismatch(raw: DataFrame) -> DataFrame:
    """Raw messages whose photo flag and path disagree, or whose path names another post."""
    path = forward_slashes("image_path")
    reason = (
        F.when(F.col("has_media") & F.col("image_path").isNull(), F.lit(MISSING_PATH))
        .when(~F.col("has_media") & F.col("image_path").isNotNull(), F.lit(PATH_WITHOUT_MEDIA))
        .when(~path.endswith(_own_suffix()), F.lit(FOREIGN_PATH))
    )
    return (
        raw.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("channel_name", "message_id", "has_media", "image_path", "reason")
    )


def stored_images(image_store: DataFrame) -> DataFrame:
    """Image files named '<channel>/<message_id>.jpg' (exact case), with their ids as text."""
    return image_store.where(F.col("path").endswith(".jpg")).select(
        "path",
        parent_segment("path").alias("channel_name"),
        F.regexp_replace(last_segment("path"), r"\.jpg$", "").alias("message_id"),
        "length",
        "modificationTime",
    )


def pending_media(raw: DataFrame, image_store: DataFrame) -> DataFrame:
    """Photo posts with no stored '<channel>/<id>.jpg' file: the downloads still to do."""
    stored = stored_images(image_store).select(
        F.col("channel_name").alias("s_channel"), F.col("message_id").alias("s_id")
    )
    photos = raw.where(F.col("has_media"))
    cond = (photos["channel_name"] == stored["s_channel"]) & (photos["message_id"].cast("string") == stored["s_id"])
    return photos.join(stored, cond, "left_anti").select("channel_name", "message_id", "image_path")


def pending_detections(image_store: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored '.jpg' images that no detector run has read successfully, with their failed runs.

    Images and runs meet on channel folder and file name; the folders above
    differ between machines.
    """
    key = lambda path: F.substring_index(path, "/", -2)
    history = runs.groupBy(key(forward_slashes("image_path")).alias("image")).agg(
        F.count("*").alias("runs"), F.count_if(F.col("error").isNull()).alias("read"), F.max("run_at").alias("last_failed_at")
    )
    images = image_store.where(F.col("path").endswith(".jpg")).select("path", "length", key(F.col("path")).alias("image"))
    open_images = images.join(history, "image", "left").where("coalesce(read, 0) = 0")
    return open_images.select(
        "path",
        parent_segment("path").alias("channel_name"),
        F.regexp_replace(last_segment("path"), r"\.jpg$", "").alias("message_id"),
        "length",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        "last_failed_at",
    )


def orphan_images(raw: DataFrame, image_store: DataFrame) -> DataFrame:
    """Stored files (any extension) that belong to no raw message of their channel."""
    files = image_store.select(
        "path",
        parent_segment("path").alias("channel_name"),
        strip_extension(last_segment("path")).alias("message_id"),
    )
    keys = raw.select(F.col("channel_name").alias("r_channel"), F.col("message_id").cast("string").alias("r_id"))
    cond = (files["channel_name"] == keys["r_channel"]) & (files["message_id"] == keys["r_id"])
    return files.join(keys, cond, "left_anti")


def shared_message_ids(stg: DataFrame) -> DataFrame:
    """Message ids used by two or more channels among staged messages."""
    return (
        stg.groupBy("message_id")
        .agg(F.count_distinct("channel_name").alias("channel_count"))
        .where(F.col("channel_count") >= 2)
    )


def recollection_report(lake_posts: DataFrame) -> DataFrame:
    """Posts landed more than once: copies, files, first and last views, text changes."""
    order = [F.col(c) for c in INGEST_ORDER]
    agg = lake_posts.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("lake_file").alias("files"),
        F.min(F.struct(*order, F.col("views").alias("v"))).alias("first"),
        F.max(F.struct(*order, F.col("views").alias("v"))).alias("last"),
        F.count_distinct("message_text").alias("_texts"),
        F.max(F.col("message_text").isNull().cast("int")).alias("_has_null"),
    )
    return agg.where(F.col("copies") >= 2).select(
        *MESSAGE_KEY,
        "copies",
        "files",
        F.col("first.v").alias("first_views"),
        F.col("last.v").alias("last_views"),
        ((F.col("_texts") + F.col("_has_null")) >= 2).alias("text_changed"),
    )


def image_coverage_by_channel(raw: DataFrame, image_store: DataFrame, runs: DataFrame) -> DataFrame:
    """Per channel with photo posts: recorded paths, stored files and successful detections."""
    photos = raw.where(F.col("has_media")).select(
        "channel_name", "message_id", F.col("image_path").isNotNull().alias("with_path")
    )
    stored = (
        image_store.select(
            parent_segment("path").alias("channel_name"),
            last_segment("path").alias("file"),
        )
        .where(F.col("file").endswith(".jpg"))
        .select("channel_name", F.regexp_replace("file", r"\.jpg$", "").alias("id_text"))
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    ok_runs = runs.where(F.col("error").isNull()).select(forward_slashes("image_path").alias("p"))
    detected = (
        ok_runs.select(
            parent_segment("p").alias("channel_name"),
            last_segment("p").alias("file"),
        )
        .where(F.col("file").endswith(".jpg"))
        .select("channel_name", F.regexp_replace("file", r"\.jpg$", "").alias("id_text"))
        .distinct()
        .withColumn("detected", F.lit(True))
    )
    p = photos.withColumn("id_text", F.col("message_id").cast("string"))
    joined = p.join(stored, ["channel_name", "id_text"], "left").join(detected, ["channel_name", "id_text"], "left")
    return joined.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("photo_posts"),
        F.count_if("with_path").alias("with_path"),
        F.count_if(F.coalesce("stored", F.lit(False))).alias("stored"),
        F.count_if(F.coalesce("detected", F.lit(False))).alias("detected"),
    )


def collection_lag(raw: DataFrame) -> DataFrame:
    """Per channel: days between posting and first collection of its posts."""
    lag = raw.select(
        "channel_name",
        F.datediff(collection_day("lake_file"), F.to_date(parse_iso_timestamp("message_date"))).alias("lag_days"),
        parse_iso_timestamp("message_date").isNotNull().alias("dated"),
    ).where(F.col("dated"))
    return lag.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_days") > 2).alias("late_messages"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
    )


def channel_titles(lake_posts: DataFrame) -> DataFrame:
    """Every (channel, title) pair landed, with first and last collection day and record count."""
    return (
        lake_posts.withColumn("day", collection_day("lake_file"))
        .groupBy("channel_name", "channel_title")
        .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"), F.count(F.lit(1)).alias("records"))
    )


def api_request_volume(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Requests per endpoint and UTC day, and how many the warehouse can answer."""
    channels = (
        raw.select(F.col("channel_name").alias("known_channel"))
        .where(F.col("known_channel").isNotNull())
        .distinct()
        .withColumn("known", F.lit(True))
    )
    r = requests.join(channels, requests["channel_name"] == channels["known_channel"], "left")
    answerable = (
        F.when(F.col("endpoint") == "/api/channels/activity", F.coalesce(F.col("known"), F.lit(False)))
        .when(F.col("endpoint") == "/api/search/messages", F.col("keyword").isNotNull())
        .otherwise(F.lit(True))
    )
    return r.groupBy("endpoint", F.to_date("requested_at").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(answerable).alias("answerable")
    )
