"""Distributed object detection over stored images.

The caller supplies a detector factory: a picklable callable returning an
object with ``detect(image_bytes) -> list[(class_name, confidence)]``. Each
task builds the detector once and runs it over Arrow batches of images
(``mapInPandas``). An image the detector cannot read raises and gives no
row; an image with no objects gives a row with no boxes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import detections as D
from chanlake.functions.paths import image_message_id, parent_segment
from chanlake.session import ship_package

log = logging.getLogger(__name__)

DETECTION_SCHEMA = "image_path string, boxes array<struct<class_name:string,confidence:double>>"


class UnreadableImage(ValueError):
    """Raised by a detector for bytes that are not a decodable image."""


def detect_objects(images: DataFrame, detector_factory: Callable[[], object]) -> DataFrame:
    """One row of boxes per readable image: (image_path, boxes).

    ``images`` has ``path`` and ``content`` columns (a binary file listing).
    Images for which the detector raises :class:`UnreadableImage` give no row;
    any other error fails the job.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for batch in batches:
            paths, boxes = [], []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    found = detector.detect(bytes(content) if content is not None else b"")
                except UnreadableImage as exc:
                    log.warning("image %s skipped: %s", path, exc)
                    continue
                paths.append(path)
                boxes.append([{"class_name": c, "confidence": float(s)} for c, s in found])
            yield pd.DataFrame({"image_path": pd.Series(paths, dtype=object), "boxes": pd.Series(boxes, dtype=object)})

    ship_package(images.sparkSession)
    return images.select("path", "content").mapInPandas(run, DETECTION_SCHEMA)


def stored_jpegs(image_store: DataFrame) -> DataFrame:
    """Image files the detector processes: names ending in '.jpg' (exact case)."""
    return image_store.where(F.col("path").endswith(".jpg"))


def classified_detections(detected: DataFrame) -> DataFrame:
    """Raw detection rows from detector output: ids from the path, summary and category."""
    norm = F.translate(F.col("image_path"), "\\", "/")
    return detected.select(
        image_message_id(norm).alias("message_id"),
        parent_segment(norm).alias("channel_name"),
        D.primary_class("boxes").alias("detected_class"),
        D.mean_confidence("boxes").alias("confidence"),
        D.image_category("boxes").alias("image_category"),
        D.joined_classes("boxes").alias("all_classes"),
        "image_path",
    )


def enrich_images(image_store: DataFrame, detector_factory: Callable[[], object]) -> DataFrame:
    """Detect and classify every stored .jpg image: one raw detection row per readable image."""
    return classified_detections(detect_objects(stored_jpegs(image_store), detector_factory))
