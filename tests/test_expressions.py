"""Column expressions: date parsing, tokens, keyword patterns, paths, categories."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chanlake.functions import detections as D
from chanlake.functions.dates import iso_weekday, parse_iso_timestamp
from chanlake.functions.paths import canonical_long, image_message_id, parent_segment
from chanlake.functions.text import keyword_like_pattern, keyword_like_pattern_text, word_tokens

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-02-29T10:00:00+00:00", dt.datetime(2024, 2, 29, 10)),
        ("2024-02-29 10:00:00Z", dt.datetime(2024, 2, 29, 10)),
        ("2024-02-29T10:00:00.5", dt.datetime(2024, 2, 29, 10, 0, 0, 500000)),
        ("2024-02-29T10:00:00+03:00", dt.datetime(2024, 2, 29, 7)),
        ("2024-13-01T00:00:00", None),
        ("2023-02-29T00:00:00", None),
        ("2024-01-01T25:00:00", None),
        ("2024-01-01T24:00:00", None),
        ("2024-01-01", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_iso_timestamp(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_timestamp("s").alias("t")).first()["t"]
    assert got == want


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(iso_weekday("d").alias("w"), F.weekofyear("d").alias("k")).collect()
    assert [(r["w"], r["k"]) for r in rows] == [(7, 53), (1, 1)]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abcXYZ_ 0129é.-!መድሃኒት\n")), max_size=30))
def test_tokens_match_python_word_regex(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(word_tokens("s").alias("t")).first()["t"]
    assert got == re.findall(r"\w+", text.lower())


@pytest.mark.parametrize(
    "keyword,text,matches",
    [
        ("vitamin", "Big VITAMIN sale", True),
        ("50%", "save 50% now", True),
        ("50%", "save 50 now", True),
        ("50\\%", "save 50 now", False),
        ("50\\%", "save 50% now", True),
        ("v_t", "vat", True),
        ("a\\b", "ab", True),
        ("", "anything", True),
        ("x\\\\y", "x\\y", True),
        ("end\\", "the end", False),
        ("end\\", "the end%", True),
    ],
)
def test_keyword_pattern(spark, keyword, text, matches):
    df = spark.createDataFrame([(keyword, text)], "k string, t string")
    got = df.withColumn("p", keyword_like_pattern("k")).select(
        F.col("t").ilike(keyword_like_pattern_text(keyword)).alias("a"), F.expr("t ILIKE p").alias("b")
    ).first()
    assert got["a"] == matches and got["b"] == matches


def test_paths_and_ids(spark):
    df = spark.createDataFrame([("data/raw/images\\ch\\007.jpg",), ("1.jpg",), ("a/b/12.jpg",)], "p string")
    norm = F.translate("p", "\\", "/")
    rows = df.select(
        parent_segment(norm).alias("c"), image_message_id(norm).alias("m"), canonical_long(image_message_id(norm)).alias("n")
    ).collect()
    assert [(r["c"], r["m"], r["n"]) for r in rows] == [("ch", "007", None), (None, "1", 1), ("b", "12", 12)]


def test_all_eight_class_combinations(spark):
    rows = []
    for p in (0, 1):
        for b in (0, 1):
            for c in (0, 1):
                boxes = [(n, 0.5) for n, on in (("person", p), ("bottle", b), ("cup", c)) if on]
                rows.append((p, b, c, boxes))
    df = spark.createDataFrame(rows, "p int, b int, c int, boxes array<struct<class_name:string,confidence:double>>")
    got = {(r["p"], r["b"], r["c"]): r["cat"] for r in df.select("p", "b", "c", D.image_category("boxes").alias("cat")).collect()}
    for (p, b, c), cat in got.items():
        want = "promotional" if p and b else "product_display" if (b or c) and not p else "other"
        assert cat == want


def test_empty_boxes_summary(spark):
    df = spark.createDataFrame([([],)], "boxes array<struct<class_name:string,confidence:double>>")
    r = df.select(
        D.primary_class("boxes").alias("a"), D.mean_confidence("boxes").alias("b"), D.joined_classes("boxes").alias("c")
    ).first()
    assert (r["a"], r["b"], r["c"]) == ("none", 0.0, "")
