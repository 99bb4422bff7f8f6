"""End-to-end jobs: the warehouse build and the daily refresh.

Both write every run to a new folder and never overwrite a path they are
reading. Raw messages are written once and read back, so the deduplication
shuffle runs once and every mart starts from stored data.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.paths import forward_slashes, last_segment, parent_segment
from chanlake.operators import detections, loading, messages, quality, vision, warehouse
from chanlake.session import prepare
from chanlake.sources import lake
from chanlake.sources.files import write_detections_csv
from chanlake.sources.incremental import _exists, _touch
from chanlake.sources.tables import materialize

log = logging.getLogger(__name__)

MART_NAMES = ["dim_channels", "dim_dates", "fct_messages", "fct_image_detections"]


class QualityCheckFailed(RuntimeError):
    pass


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once (skipped when a previous attempt committed it) and read it back."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_marts(stg: DataFrame, raw_detections: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_channels": warehouse.dim_channels(stg),
        "dim_dates": warehouse.dim_dates(stg),
        "fct_messages": warehouse.fct_messages(stg),
        "fct_image_detections": warehouse.fct_image_detections(raw_detections, stg),
    }


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    raw_detections: DataFrame,
    target: str,
    as_of: dt.date,
    fail_on_violation: bool = False,
) -> DataFrame:
    """Full refresh of the star schema from raw messages and detections.

    Publishes staging as the view ``stg_messages``, writes the four marts
    under ``target`` and returns the fifteen checks run on the stored marts.
    With ``fail_on_violation`` the checks run first and a failure raises
    before anything is written.
    """
    prepare(spark)
    stg = materialize(messages.stg_messages(raw), "stg_messages", "view")
    marts = build_marts(stg, raw_detections)
    if fail_on_violation:
        pre = quality.quality_report(
            stg, marts["dim_channels"], marts["dim_dates"], marts["fct_messages"], marts["fct_image_detections"], as_of
        )
        failed = pre.where(~F.col("passed")).limit(1).collect()
        if failed:
            raise QualityCheckFailed(f"check failed: {failed[0].asDict()}")
    stored = {name: materialize(df, name, "table", f"{target.rstrip('/')}/{name}") for name, df in marts.items()}
    return quality.quality_report(
        stg, stored["dim_channels"], stored["dim_dates"], stored["fct_messages"], stored["fct_image_detections"], as_of
    )


def daily_refresh(
    spark: SparkSession,
    lake_files: DataFrame,
    lake_posts: DataFrame,
    image_store: DataFrame,
    detector_runs: DataFrame,
    run_dir: str,
    as_of: dt.date,
    detector_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """The scheduled run: load landing files, enrich new images, rebuild marts, check.

    Each step writes into ``run_dir`` and is skipped when a previous attempt
    of the same run already finished it, so a run that failed midway is
    rerun from where it stopped. Without a detector, only recorded detector
    runs count.
    """
    prepare(spark)
    run_dir = run_dir.rstrip("/")
    lake.store_bad_files(lake.lake_file_report(lake_files), f"{run_dir}/bad_files")
    # 1. raw messages: landed lake rows, plus new records from landing files
    existing = loading.existing_from_lake(lake_posts)
    raw_new = loading.merge_new_records(existing, lake.lake_records(lake_files)).select(*loading.RAW_COLUMNS)
    raw = _stored(spark, raw_new, f"{run_dir}/raw_messages")
    raw = raw.withColumnRenamed("source_file", "lake_file").withColumnRenamed("source_pos", "file_pos")
    # 2. detections: latest successful run per image, plus new images run through the detector
    dets = detections.raw_detections(detector_runs)
    if detector_factory:
        # an image is identified by its channel folder and file name, whatever the root
        done = detector_runs.where(F.col("error").isNull()).select(
            parent_segment(forward_slashes("image_path")).alias("ch"), last_segment(forward_slashes("image_path")).alias("fn")
        )
        jpgs = vision.stored_jpegs(image_store)
        fresh_images = (
            jpgs.withColumn("ch", parent_segment("path"))
            .withColumn("fn", last_segment("path"))
            .join(done, ["ch", "fn"], "left_anti")
            .drop("ch", "fn")
        )
        fresh = vision.enrich_images(fresh_images, detector_factory)
        dets = dets.unionByName(fresh)
    dets = _stored(spark, dets, f"{run_dir}/raw_detections")
    write_detections_csv(dets, f"{run_dir}/raw_detections_csv")
    # 3. marts and checks
    report = build_warehouse(spark, raw, dets, f"{run_dir}/marts", as_of)
    out = _stored(spark, report, f"{run_dir}/quality_report")
    _touch(spark, f"{run_dir}/_DONE")
    return out
