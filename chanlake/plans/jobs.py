"""Report jobs over a folder of stored tables.

Each function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the report as a lazy DataFrame.
Inputs are the landed lake records (``lake_posts``), the landing file
listing (``lake_files``), fetched posts, the image store, detector runs,
tracked channels and API request logs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.dates import parse_iso_timestamp
from chanlake.operators import (
    audits,
    channels,
    detections,
    ingest,
    loading,
    messages,
    quality,
    reports,
    search,
    sketches,
    tokens,
    warehouse,
)
from chanlake.plans import pipeline, publishing
from chanlake.plans.incremental_marts import IncrementalMarts
from chanlake.session import prepare, work_dir
from chanlake.sources import lake
from chanlake.sources.files import write_detections_csv, write_message_lake
from chanlake.sources.incremental import ResumableRawLoad, _exists
from chanlake.sources.tables import read_table, replace_table, store
from chanlake.streaming import jobs as stream_jobs

# Default report parameters.
DEFAULT_CHANNEL = "babyhub"
DEFAULT_KEYWORD = "vitamin"
WATCHED_KEYWORDS = ("vitamin", "insulin", "50%", "discount")
DEFAULT_AS_OF = dt.date(2025, 1, 15)


def _lake(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "lake_posts")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return messages.staged_from_lake(_lake(spark, root))


def _staged_once(spark: SparkSession, root: str) -> DataFrame:
    """Staged messages without text, stored once for jobs that read them several times.

    Dimensions and facts built from one staged set would each repeat the
    deduplication shuffle (their column sets differ, so Spark cannot reuse
    it); a reliable checkpoint in the shared checkpoint folder runs it once.
    """
    work_dir(spark, "staged")
    stg = _staged(spark, root).drop("message_text")
    return stg.checkpoint(eager=True)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "detector_runs")


# -- cleaning ---------------------------------------------------------------


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """First landed copy of each post."""
    return messages.dedup_messages(_lake(spark, root), "first")


def dedup_messages_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Last landed copy of each post (the newest view counts)."""
    return messages.dedup_messages(_lake(spark, root), "last")


def parse_message_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record with its date text parsed (unreadable gives null)."""
    return _lake(spark, root).select(
        "lake_file", "file_pos", "channel_name", "message_id", "message_date",
        parse_iso_timestamp("message_date").alias("post_time"),
    )


# -- star schema ----------------------------------------------------------------


def stg_messages(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).select(*messages.STAGED_COLUMNS)


def dim_channels(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_channels(_staged(spark, root))


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_dates(_staged(spark, root))


def fct_messages(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fct_messages(_staged(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    stg = _staged_once(spark, root)
    return warehouse.star_join(warehouse.fct_messages(stg), warehouse.dim_channels(stg), warehouse.dim_dates(stg))


def channel_activity(spark: SparkSession, root: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Posts per day for one channel.

    The channel is part of the dedup key, so filtering the landed records by
    channel first gives the same raw rows for it and lets the Parquet scan
    skip the other channels.
    """
    lake = _lake(spark, root).where(F.col("channel_name") == F.lit(channel))
    stg = messages.staged_from_lake(lake)
    return reports.channel_activity(
        warehouse.fct_messages(stg), warehouse.dim_channels(stg), warehouse.dim_dates(stg), channel
    )


def channel_activity_all(spark: SparkSession, root: str) -> DataFrame:
    stg = _staged_once(spark, root)
    return reports.channel_activity_all(warehouse.fct_messages(stg), warehouse.dim_channels(stg), warehouse.dim_dates(stg))


def batch_activity_requests(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "api_requests")
    return reports.batch_activity_requests(requests, channel_activity_all(spark, root))


# -- detections ---------------------------------------------------------------


def parse_image_paths(spark: SparkSession, root: str) -> DataFrame:
    return detections.parse_image_paths(_runs(spark, root))


def summarize_detections(spark: SparkSession, root: str) -> DataFrame:
    return detections.summarize_detections(_runs(spark, root))


def classify_images(spark: SparkSession, root: str) -> DataFrame:
    return detections.classify_images(_runs(spark, root))


def build_raw_detections(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replace the raw detection table and its CSV copy; without a successful run both stay as they are."""
    table = table or work_dir(spark, "raw-detections")
    found = detections.raw_detections(_runs(spark, root))
    if _runs(spark, root).where("error IS NULL").isEmpty():
        return stored_or_empty(found, table)
    replace_table(found, table, skip_empty=False)
    write_detections_csv(stored_or_empty(found, table), f"{table}_csv")
    return stored_or_empty(found, table)


def latest_detection_per_image(spark: SparkSession, root: str) -> DataFrame:
    return detections.latest_detection_per_image(_runs(spark, root))


def category_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return detections.category_changes_between_runs(_runs(spark, root))


def detection_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return detections.detection_class_counts(_runs(spark, root))


def detection_categories_by_model(spark: SparkSession, root: str) -> DataFrame:
    return detections.detection_categories_by_model(_runs(spark, root))


def visual_content_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return detections.visual_content_by_channel(_runs(spark, root))


def fct_image_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detection fact joined on message id alone (ids shared by channels repeat)."""
    return warehouse.fct_image_detections(detections.raw_detections(_runs(spark, root)), _staged(spark, root))


def fct_image_detections_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Detection fact joined on channel and message id: one row per image."""
    return warehouse.fct_image_detections(
        detections.raw_detections(_runs(spark, root)), _staged(spark, root), match_channel=True
    )


def visual_content_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.visual_content_stats(fct_image_detections(spark, root))


# -- search and engagement ------------------------------------------------------------


def search_messages(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return reports.search_messages(messages.raw_messages(_lake(spark, root)), keyword)


def batch_search_requests(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "api_requests")
    return search.batch_search_requests(requests, _raw(spark, root))


def search_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How many messages each logged search keyword matches, to find those that channels never use."""
    return search.search_hit_rate(read_table(spark, root, "api_requests"), _raw(spark, root))


def product_mentions(spark: SparkSession, root: str) -> DataFrame:
    return search.product_mentions(read_table(spark, root, "api_requests"), _raw(spark, root))


def channel_daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_daily_engagement(_staged(spark, root))


def engagement_by_image_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.engagement_by_image_category(_staged(spark, root), detections.raw_detections(_runs(spark, root)))


def weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_activity(_staged(spark, root))


def monthly_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_channel_summary(_staged(spark, root))


# -- text -------------------------------------------------------------------------


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return messages.raw_messages(_lake(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return tokens.tokenize(_raw(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    return tokens.token_counts(_raw(spark, root))


def top_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokens.top_tokens(_raw(spark, root))


def top_tokens_full_corpus(spark: SparkSession, root: str) -> DataFrame:
    return tokens.top_tokens_full_corpus(_raw(spark, root))


def top_tokens_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return tokens.top_tokens_per_channel(_raw(spark, root))


def trending_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokens.trending_tokens(_raw(spark, root))


def sample_texts(spark: SparkSession, root: str) -> DataFrame:
    return tokens.sample_texts(_raw(spark, root)).select("seq", "channel_name", "message_id", "message_text")


# -- checks ------------------------------------------------------------------------


def check_stg_message_id_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_staged(spark, root), "message_id")


def check_negative_views(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_non_negative(_staged(spark, root)).select("channel_name", "message_id", "view_count")


def check_future_messages(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_not_future(_staged(spark, root), as_of).select("channel_name", "message_id", "message_date")


def check_detection_message_id_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(fct_image_detections(spark, root), "message_id")


def quality_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    stg = _staged_once(spark, root)
    return quality.quality_report(
        stg,
        warehouse.dim_channels(stg),
        warehouse.dim_dates(stg),
        warehouse.fct_messages(stg),
        warehouse.fct_image_detections(detections.raw_detections(_runs(spark, root)), stg),
        as_of,
    )


# -- ingest and audits -------------------------------------------------------------


def normalize_messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return ingest.normalize_messages(read_table(spark, root, "fetched_posts"))


def collect_channel_posts(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land the newest fetched posts as one JSON file per day and channel, and return what the files hold."""
    prepare(spark)
    lake_root = lake_root or work_dir(spark, "message-lake")
    posts = ingest.collect_channel_posts(read_table(spark, root, "fetched_posts"), read_table(spark, root, "tracked_channels"))
    written = store(write_message_lake(posts, lake_root), work_dir(spark, "landed-files"))
    if written.isEmpty():
        return posts
    day, file = F.split("source_file", "/")[F.size(F.split("source_file", "/")) - 2], F.substring_index("source_file", "/", -2)
    landed = lake.lake_records(lake.landing_files(spark, lake_root)).withColumn("_file", file)
    landed = landed.join(written.select(F.substring_index("path", "/", -2).alias("_file")), "_file", "left_semi")
    return landed.select(day.cast("date").alias("collection_day"), *ingest.LAKE_COLUMNS)


def latest_per_channel(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return ingest.latest_per_channel(read_table(spark, root, "fetched_posts"), read_table(spark, root, "tracked_channels"))


def new_fetched_posts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.new_fetched_posts(read_table(spark, root, "fetched_posts"), _raw(spark, root))


def quarantine_lake_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store sound records under ``target/clean`` and the others, with a reason, under ``target/quarantine``."""
    target = target or work_dir(spark, "validated")
    clean, bad = ingest.split_quarantine(_lake(spark, root))
    store(clean, f"{target}/clean")
    bad = store(bad, f"{target}/quarantine")
    return bad.select("lake_file", "file_pos", "channel_name", "message_id", "message_date", "reason")


def media_path_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return audits.media_path_mismatch(_raw(spark, root))


def read_images(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return audits.stored_images(read_table(spark, root, "image_store"))


def pending_media(spark: SparkSession, root: str) -> DataFrame:
    return audits.pending_media(_raw(spark, root), read_table(spark, root, "image_store"))


def orphan_images(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_images(_raw(spark, root), read_table(spark, root, "image_store"))


def pending_detections(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return audits.pending_detections(read_table(spark, root, "image_store"), read_table(spark, root, "detector_runs"))


def channel_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_first_seen(read_table(spark, root, "tracked_channels"), _lake(spark, root))


def channel_view_growth(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_view_growth(_lake(spark, root))


def missing_post_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Post ids that neither the lake, new landing files nor fetched posts hold."""
    fetched = read_table(spark, root, "fetched_posts").select(F.col("channel_username").alias("channel_name"), F.col("id").alias("message_id"))
    return channels.missing_post_ranges(_lake(spark, root), lake.lake_records(_files(spark, root)), fetched)


def unify_channel_names(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish raw messages with one name per channel, and marts and reports built from them."""
    target = target or work_dir(spark, "unified")
    posts = channels.unify_channel_names(_lake(spark, root), read_table(spark, root, "tracked_channels"))
    publishing.publish_reports(spark, posts, _runs(spark, root), target)
    raw = publishing.published(spark, target, "raw_messages")
    return raw.withColumnsRenamed({"lake_file": "source_file", "file_pos": "source_pos"}).select(*loading.RAW_COLUMNS)


def cross_posted_texts(spark: SparkSession, root: str) -> DataFrame:
    return channels.cross_posted_texts(_lake(spark, root))


def shared_message_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.shared_message_ids(_staged(spark, root))


def recollection_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.recollection_report(_lake(spark, root))


def image_coverage_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return audits.image_coverage_by_channel(
        _raw(spark, root), read_table(spark, root, "image_store"), read_table(spark, root, "detector_runs")
    )


def collection_lag(spark: SparkSession, root: str) -> DataFrame:
    return audits.collection_lag(_raw(spark, root))


def channel_titles(spark: SparkSession, root: str) -> DataFrame:
    return audits.channel_titles(_lake(spark, root))


def api_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct channel names of the raw table equal those of the landed records,
    so the landed records are read directly without deduplicating them."""
    return audits.api_request_volume(read_table(spark, root, "api_requests"), _lake(spark, root))


# -- approximate -------------------------------------------------------------------


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_tokens(_raw(spark, root))


def approx_distinct_posts_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_posts_per_channel(_lake(spark, root))


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_view_quantiles(_staged(spark, root))


# -- landing files -------------------------------------------------------------------


def _files(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "lake_files")


def read_message_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the readable landing files, before cleaning."""
    return lake.lake_records(_files(spark, root))


def lake_file_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per landing file; skipped and invalid files are stored apart and logged."""
    target = work_dir(spark, "file-report")
    report = store(lake.lake_file_report(_files(spark, root)), f"{target}/all")
    lake.store_bad_files(report, f"{target}/bad")
    return report


def load_raw_messages(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replace the raw message table by the records of the landing files: the first per channel and id.

    Files that cannot be read are listed beside the table and logged. If no
    file has a record, the table stays as it is.
    """
    table = table or work_dir(spark, "raw-messages")
    lake.store_bad_files(lake.lake_file_report(_files(spark, root)), f"{table}_bad_files")
    records = lake.lake_records(_files(spark, root), parse_dates=True)
    raw = loading.load_raw_messages(records)
    if not records.isEmpty():
        replace_table(raw, table, skip_empty=False)
    return stored_or_empty(raw, table)


def resume_raw_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge landing files into the stored raw messages, each file once.

    Called again with the same ``table``, it continues after the last merged
    batch, also after a stop. The first call starts from the landed lake.
    """
    load = ResumableRawLoad(spark, table or work_dir(spark, "raw-load"))
    load.start(loading.existing_from_lake(_lake(spark, root)))
    return load.run(_files(spark, root))


def incremental_mart_refresh(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Bring the stored marts up to date with the landing files; returns the channel dimension.

    The first call with a ``marts_root`` builds the marts from the landed lake
    and the recorded detector runs; later ones only add files not merged yet.
    """
    marts = IncrementalMarts(spark, marts_root or work_dir(spark, "marts"))
    marts.start(loading.existing_from_lake(_lake(spark, root)), detections.raw_detections(_runs(spark, root)))
    marts.merge(_files(spark, root))
    return marts.table("dim_channels").select("channel_name", "channel_key", "total_posts", "avg_views")


def publish_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store marts and report answers, published together under ``target``; returns the answers."""
    target = target or work_dir(spark, "published")
    publishing.publish_reports(spark, _lake(spark, root), _runs(spark, root), target)
    return publishing.published_answers(spark, target)


# -- streams ---------------------------------------------------------------------------


def stream_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    return stream_jobs.stream_raw_messages(spark, root)


def stream_keyword_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for the default watch list over the landed posts."""
    return stream_jobs.stream_keyword_alerts(spark, root, WATCHED_KEYWORDS)


def stream_channel_activity(spark: SparkSession, root: str) -> DataFrame:
    return stream_jobs.stream_channel_activity(spark, root)


def stream_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_jobs.stream_token_counts(spark, root)


def stream_visual_content_stats(spark: SparkSession, root: str) -> DataFrame:
    return stream_jobs.stream_visual_content_stats(spark, root)


# -- detection and end-to-end runs ----------------------------------------------------


def build_warehouse(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build the marts into a fresh folder under the checkpoint folder and return the checks."""
    target = work_dir(spark, "warehouse")
    raw = messages.raw_messages(_lake(spark, root))
    raw = store(raw, f"{target}/raw_messages")
    dets = store(detections.raw_detections(_runs(spark, root)), f"{target}/raw_detections")
    return pipeline.build_warehouse(spark, raw, dets, target, as_of)


def daily_refresh(
    spark: SparkSession,
    root: str,
    as_of: dt.date | None = None,
    run_dir: str | None = None,
    detector_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """One scheduled run; returns the checks of the rebuilt marts.

    Messages are checked against ``as_of``, by default today in UTC. Give a
    run that may have to be resumed its own ``run_dir``: called again with
    it, the job continues after the last finished step. Without one, each
    call starts a new run. With a ``detector_factory``, images without a
    successful detector run are put through its detector first.
    """
    prepare(spark)
    return pipeline.daily_refresh(
        spark,
        read_table(spark, root, "lake_files"),
        read_table(spark, root, "lake_posts"),
        read_table(spark, root, "image_store"),
        read_table(spark, root, "detector_runs"),
        run_dir or work_dir(spark, "daily-refresh"),
        as_of or dt.datetime.now(dt.timezone.utc).date(),
        detector_factory,
    )


def stored_or_empty(df: DataFrame, path: str) -> DataFrame:
    """The table stored at ``path`` with the columns of ``df``, or no rows if there is none."""
    found = df.sparkSession.read.schema(df.schema)
    return found.parquet(path) if _exists(df.sparkSession, path) else df.sparkSession.createDataFrame([], df.schema)
