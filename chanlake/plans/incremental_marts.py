"""The star schema kept up to date from new landing files.

A full build stores the base: raw messages, their facts, and per channel the
sums and counts behind its means. It is never written again. Each refresh adds
new landing files to the posts landed since, and stores what follows from those
alone as a new version; both dimensions are merged from base and landed
totals. Readers see the last committed version, so a refresh that stops midway
changes nothing, and the next one starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.paths import canonical_long
from chanlake.functions.text import channel_key
from chanlake.operators import messages, warehouse
from chanlake.operators.dedup import first_per_key
from chanlake.operators.loading import RAW_COLUMNS, RAW_KEY, SOURCE_ORDER
from chanlake.sources.incremental import _exists, _touch, committed_versions
from chanlake.sources.lake import lake_records
from chanlake.sources.tables import store

TOTALS = ["posts", "views", "viewed"]


def channel_totals(stg: DataFrame) -> DataFrame:
    """Per channel: posts, and the sum and number of known views. Totals of parts add up."""
    sums = [F.count("message_id"), F.sum("view_count"), F.count("view_count")]
    return stg.groupBy("channel_name").agg(*[s.alias(name) for s, name in zip(sums, TOTALS)])


def channels_from_totals(totals: DataFrame) -> DataFrame:
    """The channel dimension, from any number of partial totals per channel."""
    whole = totals.groupBy("channel_name").agg(*[F.sum(name).alias(name) for name in TOTALS])
    mean = F.try_divide(F.col("views").cast("double"), F.col("viewed"))
    return whole.select("channel_name", channel_key("channel_name").alias("channel_key"), F.col("posts").alias("total_posts"), mean.alias("avg_views"))


def _post_days(stg: DataFrame) -> DataFrame:
    return stg.select(F.to_date("message_date").alias("date_day")).where("date_day IS NOT NULL").distinct()


def _with_message(detections: DataFrame, stg: DataFrame, how: str) -> DataFrame:
    """Detections whose message is (``left_semi``) or is not (``left_anti``) among ``stg``."""
    ids = stg.select(F.col("message_id").alias("_posted")).distinct()
    return detections.join(ids, canonical_long(detections["message_id"]) == ids["_posted"], how)


class IncrementalMarts:
    """Marts under ``root``: ``dim_channels, dim_dates, fct_messages, fct_image_detections``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, part: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{part}/{name}")

    def _latest(self) -> str | None:
        versions = committed_versions(self.spark, self.root)
        return f"v{versions[-1]:08d}" if versions else None

    def start(self, raw: DataFrame, detections: DataFrame) -> None:
        """Build the base from raw messages and detections, unless there is one."""
        if not _exists(self.spark, f"{self.root}/_BASE"):
            put = lambda df, name: store(df, f"{self.root}/base/{name}")
            stg = messages.stg_messages(put(raw.select(*RAW_COLUMNS), "raw_messages"))
            detections = put(detections, "raw_detections")
            put(channel_totals(stg), "channel_totals")
            put(_post_days(stg), "days")
            put(warehouse.fct_messages(stg), "fct_messages")
            put(warehouse.fct_image_detections(_with_message(detections, stg, "left_semi"), stg), "fct_image_detections")
            put(_with_message(detections, stg, "left_anti"), "waiting_detections")
            _touch(self.spark, f"{self.root}/_BASE")
        if not self._latest():
            self._write(1, self.spark.createDataFrame([], "path string"), self._read("base", "raw_messages").limit(0))

    def merge(self, files: DataFrame) -> None:
        """Add the landing files that no earlier call added; posts of the base stay as they are.

        Of several new copies of a post, the first by path and position counts,
        whichever call brings it.
        """
        latest = self._latest()
        merged = self._read(latest, "merged_files")
        fresh = files.join(merged, "path", "left_anti")
        if fresh.isEmpty():
            return
        known = self._read("base", "raw_messages").select(*[F.col(k).alias(f"_{k}") for k in RAW_KEY])
        new = lake_records(fresh).select(*RAW_COLUMNS)
        same = [new[k].eqNullSafe(known[f"_{k}"]) for k in RAW_KEY]
        landed = self._read(latest, "raw_messages").unionByName(new.join(known, same[0] & same[1], "left_anti"))
        self._write(int(latest[1:]) + 1, merged.unionByName(fresh.select("path").distinct()), first_per_key(landed, RAW_KEY, SOURCE_ORDER))

    def _write(self, version: int, merged: DataFrame, landed: DataFrame) -> None:
        put = lambda df, name: store(df, f"{self.root}/v{version:08d}/{name}")
        put(merged, "merged_files")
        stg = messages.stg_messages(put(landed, "raw_messages"))
        put(channels_from_totals(self._read("base", "channel_totals").unionByName(channel_totals(stg))), "dim_channels")
        put(warehouse.calendar(self._read("base", "days").union(_post_days(stg)).distinct()), "dim_dates")
        put(warehouse.fct_messages(stg), "fct_messages")
        # An id may belong to posts of several channels, so linked detections can gain rows too.
        linked = _with_message(self._read("base", "raw_detections"), stg, "left_semi")
        waiting = _with_message(self._read("base", "waiting_detections"), stg, "left_anti")
        put(warehouse.fct_image_detections(linked.unionByName(waiting), stg), "fct_image_detections")
        _touch(self.spark, f"{self.root}/_committed_{version}")

    def table(self, name: str) -> DataFrame:
        """A mart, or ``raw_messages``, as of the last refresh."""
        current = self._read(self._latest(), name)
        return current if name.startswith("dim_") else self._read("base", name).unionByName(current)
