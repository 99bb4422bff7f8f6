"""Landing-file parsing against a plain-Python reading of the same files."""

from __future__ import annotations

import json

import duckdb
import pytest
from chanlake.plans import jobs
from tests.conftest import data_dir, rows_of, spark_rows

FIELDS = ["message_id", "channel_name", "channel_title", "message_date", "message_text", "has_media", "image_path", "views", "forwards"]
TYPES = {"message_id": int, "views": int, "forwards": int, "has_media": bool}


def _value(rec, name):
    v = rec.get(name)
    want = TYPES.get(name, str)
    if v is None:
        return None
    if want is int:
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if want is bool:
        return v if isinstance(v, bool) else None
    return v if isinstance(v, str) else None


def _eligible(path):
    name = path.rsplit("/", 1)[-1]
    return path.endswith(".json") and not name.startswith(("_", "."))


def _parse(content):
    """(status, records) of one file's text, read with the json module."""
    try:
        value = json.loads(content)
    except ValueError:
        return "invalid", []
    if isinstance(value, dict):
        return "ok", [value]
    if isinstance(value, list) and value and all(isinstance(e, dict) for e in value):
        return "ok", value
    return "empty", []


def _files(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT path, size, content FROM read_parquet('{data_dir(folder)}/lake_files.parquet')").fetchall()


def expected_records(folder):
    out = []
    for path, _, content in _files(folder):
        if not _eligible(path):
            continue
        _, recs = _parse(content)
        for pos, rec in enumerate(recs):
            out.append((path, pos, *[_value(rec, f) for f in FIELDS]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_file_report(spark, folder):
    want = []
    for path, size, content in _files(folder):
        if not _eligible(path):
            want.append((path, "skipped", 0, size))
            continue
        status, recs = _parse(content)
        want.append((path, status, len(recs), size))
    got = spark_rows(jobs.lake_file_report(spark, data_dir(folder)))
    assert got == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_read_message_lake(spark, folder):
    got = spark_rows(jobs.read_message_lake(spark, data_dir(folder)))
    assert got == rows_of(expected_records(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_raw_messages_keeps_first_per_key(spark, folder):
    recs = sorted(expected_records(folder), key=lambda r: (r[0], r[1]))
    first = {}
    for r in recs:
        first.setdefault((r[3], r[2]), r)
    got = jobs.load_raw_messages(spark, data_dir(folder))
    assert got.count() == len(first)
    keys = {(r["channel_name"], r["message_id"]): (r["source_file"], r["source_pos"]) for r in got.collect()}
    assert keys == {k: (v[0], v[1]) for k, v in first.items()}
