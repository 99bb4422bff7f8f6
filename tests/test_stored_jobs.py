"""Jobs that write: what they store, what a rerun or a restart changes, and what readers see.

All posts, files and detections here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from chanlake.operators import channels, detections, messages, reports, tokens, vision
from chanlake.plans import jobs, pipeline, publishing
from chanlake.sources.files import read_images
from tests.conftest import data_dir, spark_rows

POST = (
    "message_id long, channel_name string, channel_title string, message_date string, message_text string, "
    "has_media boolean, image_path string, views long, forwards long, lake_file string, file_pos int"
)
RUN = "run_id long, image_path string, run_at timestamp, model_version string, boxes array<struct<class_name:string,confidence:double>>, error string"
FILE = "path string, modified_at timestamp, size long, content string"
NOON = dt.datetime(2024, 5, 1, 12)


def post(channel, number, text="hello", date="2024-01-01T10:00:00Z", views=1, file="raw/x/2024-01-02/a/a.json", pos=0):
    return (number, channel, channel, date, text, False, None, views, 0, file, pos)


def landing(path, *records, at=NOON):
    return (path, at, 1, json.dumps([dict(zip(("channel_name", "message_id", "message_text", "views", "message_date"), r)) for r in records]))


def run(number, path, *classes, error=None):
    return (number, path, NOON, "m1", None if error else [(c, 0.5) for c in classes], error)


def save(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_published_answers_follow_the_last_run(spark, tmp_path):
    root = str(tmp_path / "published")
    runs = spark.createDataFrame([run(1, "x/a/1.jpg", "cup"), run(2, "x/a/5.jpg", error="unreadable")], RUN)
    old = spark.createDataFrame([post("a", 1, "vitamin vitamin"), post("a", 2, "soap", None)], POST)
    publishing.publish_reports(spark, old, runs, root)
    day = dt.date(2024, 1, 1)
    activity, visual, terms = "/api/channels/activity", "/api/reports/visual-content", "/api/reports/top-products"
    want = {(activity, "a", day, 1), (visual, "product_display", None, 1), (terms, "vitamin", None, 2), (terms, "soap", None, 1)}
    assert {tuple(r) for r in publishing.published_answers(spark, root).collect()} == want
    before = publishing.published_answers(spark, root)
    new = spark.createDataFrame([post("b", 1, "soap")], POST)
    publishing.publish_reports(spark, new, runs.limit(0), root)
    got = {tuple(r) for r in publishing.published_answers(spark, root).collect()}
    assert got == {(activity, "b", day, 1), (terms, "soap", None, 1)}
    assert {tuple(r) for r in before.collect()} == want  # a reader of the old run is not disturbed


def test_load_replaces_its_table_unless_nothing_is_read(spark, tmp_path):
    folder, table = str(tmp_path / "in"), str(tmp_path / "raw")
    for files, want in [
        ([landing("l/1.json", ("a", 1, "x", 1, None)), ("l/2.json", NOON, 0, "")], [(1, "x")]),
        ([landing("l/3.json", ("a", 2, "y", 1, None))], [(2, "y")]),
        ([("l/4.json", NOON, 0, "[]"), ("l/5.json", NOON, 0, "{")], [(2, "y")]),
    ]:
        save(spark.createDataFrame(files, FILE), folder, "lake_files")
        out = jobs.load_raw_messages(spark, folder, table)
        assert [(r["message_id"], r["message_text"]) for r in out.collect()] == want
    assert [r["path"] for r in spark.read.parquet(f"{table}_bad_files").collect()] == ["l/5.json"]
    assert jobs.load_raw_messages(spark, folder, str(tmp_path / "new")).count() == 0


def test_detections_and_their_csv(spark, tmp_path):
    folder, table = str(tmp_path / "in"), str(tmp_path / "found")
    save(spark.createDataFrame([run(1, 'x/a "b"/1.jpg', "cup", "person"), run(2, "x/a/2.jpg")], RUN), folder, "detector_runs")
    want = spark_rows(jobs.build_raw_detections(spark, folder, table))
    csv = spark.read.csv(f"{table}_csv", header=True, escape='"', schema=spark.read.parquet(table).schema)
    assert spark_rows(csv.fillna("", ["all_classes"])) == want and len(want) == 2
    save(spark.createDataFrame([run(3, "x/a/3.jpg", error="unreadable")], RUN), folder, "detector_runs")
    assert spark_rows(jobs.build_raw_detections(spark, folder, table)) == want


def test_collected_posts_read_back_from_their_files(spark, tmp_path):
    from chanlake.operators import ingest
    from chanlake.sources.tables import read_table

    root, target = data_dir("odd"), str(tmp_path / "lake")
    os.makedirs(f"{target}/2020-01-01")
    (tmp_path / "lake" / "2020-01-01" / "a.json").write_text("[]")
    want = spark_rows(ingest.collect_channel_posts(read_table(spark, root, "fetched_posts"), read_table(spark, root, "tracked_channels")))
    for _ in range(2):
        assert spark_rows(jobs.collect_channel_posts(spark, root, target)) == want
    assert want and (tmp_path / "lake" / "2020-01-01" / "a.json").read_text() == "[]"


def test_quarantine_loads_the_other_records_unchanged(spark, tmp_path):
    folder, target = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [post("a", 1), post(" ", 2), post("a", None), post("a", 4, date="soon"), post("a", 5, date=None), post("a", 6, views=-1), post("a", 1)]
    save(spark.createDataFrame(rows, POST), folder, "lake_posts")
    bad = jobs.quarantine_lake_records(spark, folder, target)
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_date", "negative_views", "no_channel", "no_date", "no_id"]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/clean").collect()] == [rows[0], rows[6]]


def test_trending_tokens_by_calendar_week(spark):
    # Mondays: 1, 8 and 22 January. Nothing is posted in the week of the 15th.
    texts = [
        ("2024-01-01T00:00:00Z", "soap soap soap milk the"),
        ("2024-01-08T00:00:00Z", "soap soap soap soap milk zinc"),
        ("2024-01-14T23:59:59Z", "balm"),
        ("2024-01-22T10:00:00Z", "soap milk milk"),
        ("unreadable", "soap soap soap soap soap"),
    ]
    raw = spark.createDataFrame([post("a", i, text, date) for i, (date, text) in enumerate(texts)], POST)
    got = sorted((r["week_start"].day, r["rank"], r["token"], r["count"], r["previous"]) for r in tokens.trending_tokens(raw, 2).collect())
    assert got == [(1, 1, "soap", 3, 0), (1, 2, "milk", 1, 0), (8, 1, "soap", 4, 3), (8, 2, "balm", 1, 0), (22, 1, "milk", 2, 0), (22, 2, "soap", 1, 0)]


def test_engagement_keeps_channels_apart(spark):
    stg = messages.stg_messages(spark.createDataFrame([post("a", 7, views=10), post("b", 7, views=None), post("a", 8, views=2), post("a", 9, None)], POST))
    runs = [run(1, "x/a/7.jpg", "cup"), run(2, "y/a/7.jpg", "bottle"), run(3, "z/a/7.jpg", "dog"), run(4, "x/b/007.jpg", "cup"), run(5, "x/a/9.jpg")]
    got = reports.engagement_by_image_category(stg, detections.raw_detections(spark.createDataFrame(runs, RUN))).collect()
    assert {tuple(r) for r in got} == {("a", "product_display", 1, 10.0, 0.0), ("a", "other", 1, 10.0, 0.0), ("a", None, 1, 2.0, 0.0), ("b", None, 1, None, 0.0)}


def test_missing_ranges(spark):
    ids = lambda rows: spark.createDataFrame(rows, "channel_name string, message_id long")
    first = ids([("@Shop", 3), ("shop", 3), ("shop", 9), ("full", 1), (None, 5), ("shop", None), ("shop", 0)])
    got = channels.missing_post_ranges(first, ids([("SHOP@", 4), ("full", 2), ("late", 2)]))
    assert {tuple(r) for r in got.collect()} == {("shop", 1, 2, 2), ("shop", 5, 8, 4), ("late", 1, 1, 1)}


def test_spellings_become_one_channel(spark, tmp_path):
    folder, target = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [post("SHOP", 1, "second", pos=1), post("shop", 1, "first"), post(" @Care ", 1), post("Other", 1), post("other", 2)]
    save(spark.createDataFrame(rows, POST), folder, "lake_posts")
    save(spark.createDataFrame([("@Shop",), ("shop@",), ("@caRe",)], "channel_username string"), folder, "tracked_channels")
    save(spark.createDataFrame([run(1, "x/a/1.jpg", "cup")], RUN), folder, "detector_runs")
    got = jobs.unify_channel_names(spark, folder, target)
    assert sorted((r["channel_name"], r["message_id"], r["message_text"]) for r in got.collect()) == [
        ("Shop", 1, "first"), ("caRe", 1, "hello"), ("other", 1, "hello"), ("other", 2, "hello")
    ]
    totals = {r["channel_name"]: r["total_posts"] for r in publishing.published(spark, target, "dim_channels").collect()}
    assert totals == {"Shop": 1, "caRe": 1, "other": 2}


class _CupOrFailure:
    """Made-up detector for the test."""

    def detect(self, data):
        if data == b"bad":
            raise vision.UnreadableImage("cannot decode")
        return [("cup", 0.5)]


def test_daily_refresh_detects_new_images_only(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "run")
    save(spark.createDataFrame([post("a", 1), post("a", 2), post("a", 3)], POST), folder, "lake_posts")
    save(spark.createDataFrame([landing("l/1.json", ("a", 4, "new", 1, None))], FILE), folder, "lake_files")
    save(spark.createDataFrame([run(1, "x/a/1.jpg", "person", "bottle"), run(2, "x/a/2.jpg", error="unreadable")], RUN), folder, "detector_runs")
    images = [(f"file:/y/a/{n}.jpg", NOON, 3, content) for n, content in [(1, b"old"), (2, b"now"), (3, b"bad"), (4, b"new")]]
    save(spark.createDataFrame(images, "path string, modificationTime timestamp, length long, content binary"), folder, "image_store")
    checks = jobs.daily_refresh(spark, folder, dt.date(2025, 1, 1), out, _CupOrFailure)
    assert checks.count() == 15 and checks.where("not passed").count() == 0
    found = spark.read.parquet(f"{out}/marts/fct_image_detections").collect()
    assert sorted((r["message_id"], r["image_category"]) for r in found) == [("1", "promotional"), ("2", "product_display"), ("4", "product_display")]


def test_checks_can_stop_a_build(spark, tmp_path):
    raw = spark.createDataFrame([post("a", 1), post("b", 1)], POST)
    found = detections.raw_detections(spark.createDataFrame([run(1, "x/a/1.jpg")], RUN))
    with pytest.raises(pipeline.QualityCheckFailed):
        pipeline.build_warehouse(spark, raw, found, str(tmp_path / "marts"), dt.date(2025, 1, 1), fail_on_violation=True)
    assert not (tmp_path / "marts").exists()
