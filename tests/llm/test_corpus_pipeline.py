"""All stages of the corpus pipeline, one after the other, on small made-up tables."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.tables import DOCUMENT_SCHEMA, documents, write

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())])
SECRET = "abcdefghijkl0123"  # made up for this test


@pytest.mark.parametrize("filled", [True, False], ids=["rows", "empty"])
def test_each_stage_keeps_what_it_should(spark, tmp_path, monkeypatch, filled):
    docs = documents() if filled else []
    if filled:
        docs.append({**docs[0], "doc_id": 5000, "text": f"Made up for the test: password = {SECRET} and no more"})
    write(tmp_path, "labels", [], LABEL_SCHEMA)
    after, store = {}, corpus_pipeline.stored

    def keep(df, name):
        after[name] = store(df, name)
        return after[name]

    monkeypatch.setattr(corpus_pipeline, "stored", keep)
    tokens = corpus_pipeline.run(spark, write(tmp_path, "documents", docs, DOCUMENT_SCHEMA)).collect()
    judged, single, clean, mixed = (
        {r["doc_id"]: r["text"] for r in after[name].collect()} for name in ("quality-classifier", "near-copies", "secret-scan", "source-mix")
    )
    texts = {d["doc_id"]: d["text"] for d in docs}
    assert judged == texts  # nothing can be judged without trusted text
    later_copies = {3 * i + 1 for i in (45, 51, 52)} if filled else set()
    assert single == {i: t for i, t in texts.items() if i not in later_copies}
    assert clean.keys() == single.keys()
    assert {i for i in clean if clean[i] != single[i]} == ({5000} if filled else set())
    assert not filled or SECRET not in clean[5000]
    assert mixed.items() <= clean.items() and bool(mixed) == filled
    assert {r["doc_id"] for r in tokens} == mixed.keys()
    assert all(r["n_tokens"] == len(r["ids"]) for r in tokens)
    assert all(after[name].columns == DOCUMENT_SCHEMA.names for name in ("near-copies", "secret-scan", "source-mix"))
