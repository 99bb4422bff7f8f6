"""Detector output: path parsing, per-run summaries, latest run per image.

``detector_runs`` holds one row per image per run. Images are re-run on
later days (and the model changed), so most reports use each image's latest
successful run: error null, latest ``run_at``, ties to the higher ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import detections as D
from chanlake.functions.paths import forward_slashes, image_message_id, parent_segment
from chanlake.operators.dedup import first_per_key

D_BOXES_TYPE = "array<struct<class_name:string,confidence:double>>"


def parse_image_paths(runs: DataFrame) -> DataFrame:
    """Channel and message id text from each run's image path (either separator)."""
    norm = forward_slashes("image_path")
    return runs.select(
        "run_id",
        norm.alias("norm_path"),
        parent_segment(norm).alias("channel_name"),
        image_message_id(norm).alias("message_id"),
    )


def successful_runs(runs: DataFrame) -> DataFrame:
    """Runs without error, with normalized path and boxes (null boxes as none)."""
    return runs.where(F.col("error").isNull()).withColumn("norm_path", forward_slashes("image_path")).withColumn(
        "boxes", F.coalesce(F.col("boxes"), F.array().cast(D_BOXES_TYPE))
    )


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Each image's latest successful run (one row per normalized path)."""
    ok = successful_runs(runs)
    return first_per_key(ok, ["norm_path"], [F.col("run_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()])


def summarize_detections(runs: DataFrame) -> DataFrame:
    """Per successful run: primary class, mean confidence, box count, class list."""
    ok = successful_runs(runs)
    return ok.select(
        "run_id",
        D.primary_class("boxes").alias("detected_class"),
        D.mean_confidence("boxes").alias("confidence"),
        D.box_count("boxes").alias("box_count"),
        D.joined_classes("boxes").alias("all_classes"),
    )


def classify_images(runs: DataFrame) -> DataFrame:
    """Per successful run: which of person, bottle and cup it contains, and its category."""
    ok = successful_runs(runs)
    hp, hb, hc = D.has_class("boxes", D.PERSON), D.has_class("boxes", D.BOTTLE), D.has_class("boxes", D.CUP)
    return ok.select(
        "run_id",
        hp.alias("has_person"),
        hb.alias("has_bottle"),
        hc.alias("has_cup"),
        D.category(hp, hb, hc).alias("image_category"),
    )


def detection_rows(latest: DataFrame) -> DataFrame:
    """Raw detection rows from latest successful runs (see :func:`raw_detections`)."""
    return latest.select(
        image_message_id("norm_path").alias("message_id"),
        parent_segment("norm_path").alias("channel_name"),
        D.primary_class("boxes").alias("detected_class"),
        D.mean_confidence("boxes").alias("confidence"),
        D.image_category("boxes").alias("image_category"),
        D.joined_classes("boxes").alias("all_classes"),
        "image_path",
    )


def raw_detections(runs: DataFrame) -> DataFrame:
    """One classified detection row per image, from its latest successful run.

    Images whose runs all failed give no row. ``image_path`` is the chosen
    run's path as given; ids come from the normalized path.
    """
    return detection_rows(latest_successful_runs(runs))


def latest_detection_per_image(runs: DataFrame) -> DataFrame:
    """Per image: run counts, failed runs and the latest successful run's details.

    One aggregation per image: the latest successful run is the maximum of
    (run_at, run_id) among runs without error, so no join is needed.
    """
    norm = runs.withColumn("norm_path", forward_slashes("image_path"))
    ok = F.col("error").isNull()
    best = F.max(
        F.when(
            ok,
            F.struct(
                F.col("run_at").alias("run_at"),
                F.col("run_id").alias("run_id"),
                F.col("model_version").alias("model_version"),
                F.size(F.coalesce("boxes", F.array())).cast("int").alias("box_count"),
            ),
        )
    )
    agg = norm.groupBy("norm_path").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~ok).alias("failed_runs"),
        best.alias("b"),
    )
    return agg.select(
        F.col("norm_path").alias("image_path"),
        "runs",
        "failed_runs",
        F.col("b.run_id").alias("run_id"),
        F.col("b.run_at").alias("run_at"),
        F.col("b.model_version").alias("model_version"),
        F.col("b.box_count").alias("box_count"),
    )


def category_changes_between_runs(runs: DataFrame) -> DataFrame:
    """Pairs of consecutive successful runs of an image whose category differs."""
    ok = successful_runs(runs).select(
        F.col("norm_path").alias("image_path"),
        "run_id",
        "run_at",
        F.col("model_version").alias("model"),
        D.image_category("boxes").alias("category"),
    )
    w = Window.partitionBy("image_path").orderBy(F.col("run_at").asc_nulls_first(), F.col("run_id").asc_nulls_first())
    prev = (
        ok.withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("prev_category", F.lag("category").over(w))
        .withColumn("prev_model", F.lag("model").over(w))
    )
    return prev.where(F.col("prev_run_id").isNotNull() & (F.col("prev_category") != F.col("category"))).select(
        "image_path", "prev_run_id", "run_id", "prev_category", "category", "prev_model", "model"
    )


def detection_class_counts(runs: DataFrame) -> DataFrame:
    """Per object class over latest successful runs: boxes, images, mean confidence."""
    latest = latest_successful_runs(runs)
    boxes = latest.select("norm_path", F.explode("boxes").alias("b")).select(
        "norm_path", F.col("b.class_name").alias("class_name"), F.col("b.confidence").alias("confidence")
    )
    per_image = boxes.groupBy("class_name", "norm_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("confidence").alias("s"), F.count("confidence").alias("c")
    )
    return per_image.groupBy("class_name").agg(
        F.sum("n").alias("boxes"),
        F.count(F.lit(1)).alias("images"),
        (F.sum("s") / F.sum("c")).alias("mean_confidence"),
    )


def visual_content_by_channel(runs: DataFrame) -> DataFrame:
    """Images per channel (from the path) and category, each image counted once."""
    latest = latest_successful_runs(runs)
    return (
        latest.select(parent_segment("norm_path").alias("channel_name"), D.image_category("boxes").alias("image_category"))
        .groupBy("channel_name", "image_category")
        .agg(F.count(F.lit(1)).alias("images"))
    )


def detection_categories_by_model(runs: DataFrame) -> DataFrame:
    """Successful runs per detector model version and image category.

    Images are re-run after a model change, so comparing category shares
    across versions shows how the change moved the categories.
    """
    ok = successful_runs(runs)
    return ok.groupBy("model_version", D.image_category("boxes").alias("image_category")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("norm_path").alias("images")
    )
