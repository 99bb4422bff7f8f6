"""Stored marts and ready report answers, published together.

Each run writes a new version of all tables and commits it last. Readers take
the last committed version, so they see either the run before or the new one,
never a mix, and no row of an older run is left in a newer one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import detections, messages, reports, tokens
from chanlake.plans.pipeline import build_marts
from chanlake.sources.incremental import _touch, committed_versions
from chanlake.sources.tables import store

ACTIVITY, VISUAL, TERMS = "channel_activity", "visual_content", "top_terms"
ENDPOINTS = {ACTIVITY: "/api/channels/activity", VISUAL: "/api/reports/visual-content", TERMS: "/api/reports/top-products"}


def publish_reports(spark: SparkSession, lake_posts: DataFrame, detector_runs: DataFrame, root: str) -> None:
    """Build the marts once, and answer the reports from what was stored."""
    version = max(committed_versions(spark, root), default=0) + 1
    put = lambda df, name: store(df, f"{root}/v{version:08d}/{name}")
    raw = put(messages.raw_messages(lake_posts), "raw_messages")
    found = put(detections.raw_detections(detector_runs), "raw_detections")
    marts = {name: put(df, name) for name, df in build_marts(messages.stg_messages(raw), found).items()}
    activity = reports.channel_activity_all(marts["fct_messages"], marts["dim_channels"], marts["dim_dates"])
    put(activity.select(F.col("channel_name").alias("label"), "date", F.col("post_count").alias("count")), ACTIVITY)
    no_date = F.lit(None).cast("date").alias("date")
    visual = reports.visual_content_stats(marts["fct_image_detections"])
    put(visual.select(F.col("image_category").alias("label"), no_date, "count"), VISUAL)
    put(tokens.top_tokens_full_corpus(raw).select(F.col("token").alias("label"), no_date, "count"), TERMS)
    _touch(spark, f"{root}/_committed_{version}")


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart or report table of the last committed run."""
    return spark.read.parquet(f"{root}/v{committed_versions(spark, root)[-1]:08d}/{name}")


def published_answers(spark: SparkSession, root: str) -> DataFrame:
    """All ready answers: ``report, label, date, count``."""
    answers = [published(spark, root, name).select(F.lit(end).alias("report"), "*") for name, end in ENDPOINTS.items()]
    return reduce(DataFrame.unionByName, answers)
