"""Streams give the batch answer however input is split; sketches stay within bounds;
the detector stage drops only unreadable images; the lake writer round-trips."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from chanlake.operators import vision
from chanlake.plans import jobs, pipeline
from chanlake.sources.files import write_message_lake
from tests.conftest import data_dir


def _split_table(spark, src_root, name, dest, parts, order):
    """Copy a table into ``parts`` files named like it, in arrival order."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    os.makedirs(dest, exist_ok=True)
    n = df.count()
    ordered = df.orderBy(*order).collect()
    step = math.ceil(n / parts)
    schema = df.schema
    paths = []
    for i in range(parts):
        chunk = ordered[i * step : (i + 1) * step]
        path = os.path.join(dest, f"{name}-part{i}.parquet")
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(path + ".dir")
        paths.append(path)
    return paths


def test_daily_refresh_resumes_after_a_failure(spark, tmp_path, monkeypatch):
    root, run_dir = data_dir("sf0.001"), str(tmp_path / "run")
    whole = jobs.daily_refresh(spark, root).collect()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the marts")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "build_warehouse", stop)
        with pytest.raises(RuntimeError):
            jobs.daily_refresh(spark, root, run_dir=run_dir)
    stored = sorted(os.listdir(f"{run_dir}/raw_messages"))
    assert sorted(jobs.daily_refresh(spark, root, run_dir=run_dir).collect()) == sorted(whole)
    assert sorted(os.listdir(f"{run_dir}/raw_messages")) == stored


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"SELECT channel_name, count(DISTINCT message_id) FROM read_parquet('{root}/lake_posts.parquet') GROUP BY 1"
        ).fetchall()
    )
    got = {r["channel_name"]: r["est_posts"] for r in jobs.approx_distinct_posts_per_channel(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_five_percent(spark):
    root = data_dir("sf0.01")
    stg = {}
    for r in jobs.stg_messages(spark, root).where("view_count IS NOT NULL").select("channel_name", "view_count").collect():
        stg.setdefault(r["channel_name"], []).append(r["view_count"])
    got = {r["channel_name"]: r for r in jobs.approx_view_quantiles(spark, root).collect()}
    assert got.keys() == stg.keys()
    for ch, values in stg.items():
        values.sort()
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(1, math.ceil(p * len(values))) - 1]
            assert abs(got[ch][col] - exact) <= 0.05 * abs(exact) + 1e-9, (ch, col, got[ch][col], exact)


def test_approx_top_tokens_bounds(spark):
    root = data_dir("sf0.01")
    exact = {r["token"]: r["count"] for r in jobs.token_counts(spark, root).collect()}
    n = sum(exact.values())
    got = jobs.approx_top_tokens(spark, root).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r["est_count"] - exact[r["token"]]) <= 0.001 * n
    c20 = sorted(exact.values(), reverse=True)[19]
    must = {t for t, c in exact.items() if c > c20 + 0.002 * n}
    assert must <= {r["token"] for r in got}


class _FailingOn:
    """Made-up detector for the test: fails on one image, finds nothing on another."""

    def detect(self, data):
        if data == b"bad":
            raise vision.UnreadableImage("cannot decode")
        if data == b"empty":
            return []
        return [("bottle", 0.75), ("person", 0.5)]


def _failing_factory():
    return _FailingOn()


def test_detector_drops_only_failed_images(spark):
    images = spark.createDataFrame(
        [("x/a/1.jpg", b"ok"), ("x/a/2.jpg", b"bad"), ("x\\b\\3.jpg", b"empty")], "path string, content binary"
    )
    rows = {r["image_path"]: r for r in vision.classified_detections(vision.detect_objects(images, _failing_factory)).collect()}
    assert set(rows) == {"x/a/1.jpg", "x\\b\\3.jpg"}
    a = rows["x/a/1.jpg"]
    assert (a["message_id"], a["channel_name"], a["detected_class"], a["confidence"], a["image_category"], a["all_classes"]) == (
        "1", "a", "bottle", 0.625, "promotional", "bottle, person"
    )
    b = rows["x\\b\\3.jpg"]
    assert (b["channel_name"], b["detected_class"], b["confidence"], b["image_category"], b["all_classes"]) == (
        "b", "none", 0.0, "other", ""
    )


def test_write_message_lake_round_trip(spark, tmp_path):
    root = data_dir("sf0.001")
    posts = jobs.collect_channel_posts(spark, root)
    out = str(tmp_path / "lake")
    written = write_message_lake(posts, out).collect()
    assert sum(r["records"] for r in written) == posts.count()
    # a rerun of the same days and channels replaces the same files only
    again = write_message_lake(posts, out).collect()
    assert sorted(r["path"] for r in again) == sorted(r["path"] for r in written)
    back = []
    for r in written:
        with open(r["path"], encoding="utf-8") as fh:
            recs = json.load(fh)
        ids = [x["message_id"] for x in recs]
        assert ids == sorted(ids, reverse=True)
        day = os.path.basename(os.path.dirname(r["path"]))
        back += [(day, x["channel_name"], x["message_id"], x["views"]) for x in recs]
    want = [(str(r["collection_day"]), r["channel_name"], r["message_id"], r["views"]) for r in posts.collect()]
    assert sorted(back) == sorted(want)
