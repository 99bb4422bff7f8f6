"""Near-duplicate vectors against all pairs, and pages through archives and back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pyarrow as pa
import pytest

from chanlake.llm import queries, vectors, warc
from chanlake.llm.components import connected_components
from tests.llm.tables import prose, write


def test_components(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 90), (95, 100), (7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    want = {i: 0 for i in range(1, 51)} | {95: 90, 100: 90, 201: 200}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(5)
    rows = []
    for group in range(30):
        centre = rng.standard_normal(24)
        for _ in range(group + 1):
            rows.append((centre + rng.standard_normal(24) * 0.1, group % 3))
    rows += [(rows[-1][0], rows[-1][1])] * 20 + [(rows[5][0] * 7, rows[5][1]), (rows[5][0], None)]
    data = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    data += [(9000, None, 1), (9001, [0.0] * 24, 1), (9002, [float("nan")] * 24, 1), (9003, [None] * 24, 1), (9004, [1.0], 1), (9005, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in data], "vec_id long, embedding array<float>, label int, links string")
    got = {r[0]: tuple(r[1:]) for r in vectors.near_duplicates(table).collect()}
    matrix = np.array([r[1] for r in data[: len(rows)]], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    label = np.array([-1 if r[2] is None else r[2] for r in data[: len(rows)]])
    near = (matrix @ matrix.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(near, False)
    root = np.arange(len(rows))
    while True:
        new = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
        if (new == root).all():
            break
        root = new
    want = {i: (int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(rows))}
    want |= {i: (0, i, True) for i in range(9000, 9006)}
    assert got == want


def test_packs_stay_small_when_many_vectors_share_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    coded = spark.range(800).selectExpr("id vec_id", "array_repeat(7L, 4) buckets")
    sizes = [r["count"] for r in vectors.deal_meetings(coded).groupBy("pack").count().collect()]
    assert sum(sizes) == 800 * 4 * 50 and max(sizes) < 8 * 4 * 16


def test_archives_give_pages_back(spark, tmp_path):
    long = prose(3, 12000)
    texts = ["<p>a</p>", None, "", "<p>a</p>", "WARC/1.1\r\n\r\n0\r\n\r\n", long, "é" * 30000, long, "last\n", "<p>a</p>"]
    rows = [{"page_id": i * 2, "url": None if i % 4 == 1 else f"http://example.org/{i}", "html": t} for i, t in enumerate(texts)]
    root = write(tmp_path, "pages", rows, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]))
    got = {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, root).collect()}
    last = {t or "": i * 2 for i, t in enumerate(texts)}
    for i, t in enumerate(texts):
        data, first = (t or "").encode(), last[t or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i * 2] == (len(data), digest, "response" if first == i * 2 else "revisit", None if first == i * 2 else first)


def test_archives_keep_repeated_rows_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (1, "u", "y"), (None, None, "x")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    read = warc.read_archives(spark, str(tmp_path / "a"))
    assert sorted((r["type"], bytes(r["payload"] or b"-")) for r in read.collect()) == [
        ("response", b"x"), ("response", b"x"), ("response", b"y"), ("revisit", b"-")
    ]
    warc.write_archives(pages.limit(0), str(tmp_path / "b"), "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_broken_segments_are_named(spark, tmp_path):
    # The archive is damaged on purpose: one continuation is taken out, one length is wrong.
    records = warc.page_records("<urn:page:1:1:a>", None, "x" * 50000, None, "2024-01-01T00:00:00Z")
    wrong = warc.page_records("<urn:page:2:1:b>", None, "y" * 50000, None, "2024-01-01T00:00:00Z")
    wrong[-1] = wrong[-1].replace("Total-Length: 5", "Total-Length: 4")
    data = "".join(r + warc.END for r in [records[0], *records[2:], *reversed(wrong)])
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(data.encode()))
    errors = {r["record_id"]: (r["payload"], r["error"]) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert errors == {
        "<urn:page:1:1:a>": (None, "segments are missing or repeated"),
        "<urn:page:2:1:b>": (None, "the total length differs"),
    }


def test_broken_framing_is_refused():
    assert warc.unchunked(warc.chunked("héllo" * 3000).encode()).decode() == "héllo" * 3000
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
