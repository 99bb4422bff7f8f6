"""File sources and sinks: binary image listings, the JSON lake layout and CSV output."""

from __future__ import annotations

import json
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.ingest import LAKE_COLUMNS
from chanlake.session import ship_package
from chanlake.sources.incremental import _fs


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Binary listing of every '*.jpg' under ``root``: path, modificationTime, length, content.

    Zero-byte files are listed too; the detector rejects them one by one.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.jpg")
        .load(root)
    )


def write_detections_csv(df: DataFrame, path: str) -> bool:
    """Write detections as CSV with a header (no index); no write when there are none."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", "").csv(path)
    return True


def write_message_lake(records: DataFrame, root: str) -> DataFrame:
    """Write one UTF-8 JSON array per collection day and channel at ``<root>/<day>/<channel>.json``.

    ``records`` has ``collection_day`` and the lake record columns. Posts are
    written newest first. A group is one channel's posts of one day, which
    the collector caps, so each file is built by one task. A rerun replaces
    only the files of the same day and channel; every file is written under a
    temporary name and then renamed, so readers never see half a file.
    A ``root`` without a scheme lies in Spark's default file system, for
    tasks as well. Returns one row per file written: path and records.
    """
    filesystem, folder = _fs(records.sparkSession, root)
    parts = filesystem.makeQualified(folder).toUri()
    root = f"{parts.getScheme()}://{parts.getAuthority() or ''}{parts.getPath()}"
    cols = ["collection_day", *LAKE_COLUMNS]

    def write_group(group: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        group = group.sort_values("message_id", ascending=False)
        recs = []
        for row in group[LAKE_COLUMNS].itertuples(index=False):
            rec = {}
            for name, value in zip(LAKE_COLUMNS, row):
                if value is None or (isinstance(value, float) and pd.isna(value)):
                    rec[name] = None
                elif hasattr(value, "item"):
                    rec[name] = value.item()
                else:
                    rec[name] = value
            recs.append(rec)
        day, channel = group["collection_day"].iloc[0], group["channel_name"].iloc[0]
        folder = f"{base}/{day}"
        target = f"{folder}/{channel}.json"
        tmp = f"{folder}/.{channel}.json.tmp"
        filesystem.create_dir(folder, recursive=True)
        with filesystem.open_output_stream(tmp) as fh:
            fh.write(json.dumps(recs, ensure_ascii=False, indent=4).encode("utf-8"))
        filesystem.move(tmp, target)
        return pd.DataFrame({"path": [target], "records": [len(recs)]})

    ship_package(records.sparkSession)
    grouped = records.select(*cols).withColumn("collection_day", F.col("collection_day").cast("string"))
    return grouped.groupBy("collection_day", "channel_name").applyInPandas(write_group, "path string, records long")
