"""Channel development and unfinished detections, on small made-up tables with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from chanlake.operators import audits, channels

POSTS = "channel_name string, message_id long, message_date string, message_text string, views long, lake_file string, file_pos int"


def lake(day: int) -> str:
    return f"raw/channel_messages/2024-05-0{day}/s/x.json"


def posts(spark):
    rows = [
        ("shop", 1, "2024-05-01T10:00:00Z", "New SOAP, 5 birr!", 10, lake(1), 0),
        ("shop", 1, "2024-05-01T10:00:00Z", "New SOAP, 5 birr!", 25, lake(2), 0),
        ("shop", 1, "2024-05-01T10:00:00Z", "New SOAP, 5 birr!", 24, lake(2), 1),
        ("shop", 1, "2024-05-01T10:00:00Z", "New SOAP, 5 birr!", -1, lake(3), 0),
        ("shop", 1, "2024-05-01T10:00:00Z", "New SOAP, 5 birr!", 30, lake(4), 0),
        ("shop", 2, "not a date", "new soap 5 birr", None, lake(2), 2),
        ("Shop", 3, None, "only here", 4, lake(2), 3),
        ("care", 1, "2024-04-30 09:00:00", "new  soap 5 birr \U0001f9fc", 7, lake(3), 1),
        ("care", 2, None, "...", 7, lake(3), 2),
        ("care", 3, None, None, 7, lake(3), 3),
    ]
    return spark.createDataFrame(rows, POSTS)


def test_first_seen(spark):
    tracked = spark.createDataFrame([("@shop",), ("shop@",), ("@quiet",)], "channel_username string")
    got = sorted(map(tuple, channels.channel_first_seen(tracked, posts(spark)).collect()))
    time = dt.datetime(2024, 5, 1, 10)
    assert [r[0] for r in got] == ["quiet", "shop"] and got[0][1:] == (None,) * 4
    assert got[1][3:] == (dt.date(2024, 5, 1), dt.date(2024, 5, 4))
    assert got[1][1] == got[1][2] and got[1][1].minute == time.minute


def test_view_growth(spark):
    got = sorted(map(tuple, channels.channel_view_growth(posts(spark)).collect()))
    assert got == [("shop", dt.date(2024, 5, 2), 1, 14), ("shop", dt.date(2024, 5, 4), 1, 6)]
    assert channels.channel_view_growth(posts(spark).limit(0)).count() == 0


def test_cross_posted_texts(spark):
    (row,) = channels.cross_posted_texts(posts(spark)).collect()
    assert tuple(row)[:5] == ("new soap 5 birr", 3, 2, "care", 1)


def test_pending_detections(spark):
    images = [("file:/a/shop/1.jpg", 5), ("file:/a/shop/2.jpg", 0), ("file:/a/shop/3.jpg", 5), ("file:/a/shop/4.JPG", 5)]
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    runs = [("b\\shop\\1.jpg", early, None), ("b/shop/1.jpg", late, "bad"), ("b/shop/2.jpg", early, "bad"), ("b/shop/2.jpg", late, "bad")]
    got = audits.pending_detections(
        spark.createDataFrame(images, "path string, length long"),
        spark.createDataFrame(runs, "image_path string, run_at timestamp, error string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("file:/a/shop/2.jpg", "shop", "2", 0, 2, late),
        ("file:/a/shop/3.jpg", "shop", "3", 5, 0, None),
    ]
