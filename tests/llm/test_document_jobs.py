"""Jobs that return one row per document, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chanlake.llm import fingerprints, queries
from tests.llm.tables import DOCUMENT_SCHEMA, documents, write

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["rows", "empty"])
def root(request, tmp_path_factory):
    rows = documents() if request.param == "rows" else []
    return rows, write(tmp_path_factory.mktemp(request.param), "documents", rows, DOCUMENT_SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def test_fingerprints(spark, root):
    docs, folder = root
    text = F.coalesce("text", F.lit(""))
    longer = F.concat(text, F.lit(" and a few more words at the end"))
    own, other = fingerprints.sketch(text), fingerprints.sketch(longer)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "text", fingerprints.as_string(own).alias("print"), fingerprints.likeness(own, own).alias("same"), fingerprints.likeness(own, other).alias("near")
    )
    prints = {}
    for row in rows.collect():
        assert prints.setdefault(row["text"] or "", row["print"]) == row["print"]
        assert row["same"] == 1 and 0 <= row["near"] <= 1
        assert row["near"] > 0.7 or len(set((row["text"] or "").split())) < 60
    assert len(rows.collect()) == len(docs)


def test_source_mix(spark, root):
    docs, folder = root
    got = by_id(queries.source_mix(spark, folder))
    assert set(got) == {d["doc_id"] for d in docs}
    sizes = defaultdict(int)
    for d in docs:
        size = len(WORD.findall(d["text"] or ""))
        assert got[d["doc_id"]]["size"] == size
        sizes[d["source"]] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left = {}, set(order)
    while left:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = {s for s in left if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in above} or share
        left = left - above if above else set()
    taken, largest = defaultdict(int), defaultdict(int)
    for d in docs:
        row = got[d["doc_id"]]
        assert row["source_size"] == sizes[d["source"]]
        assert row["target"] == pytest.approx(target[d["source"]])
        assert row["taken"] <= 3 * row["size"] and row["taken"] == row["size"] * row["copies"]
        taken[d["source"]] += row["taken"]
        largest[d["source"]] = max(largest[d["source"]], row["size"])
    for s in order:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    assert got == by_id(queries.source_mix(spark, folder))


def test_secrets(spark, root):
    docs, folder = root
    for row in by_id(queries.document_secrets(spark, folder)).values():
        assert (row["n_assign"], row["n_access"], row["n_hex"], row["spans"]) == (0, 0, 0, "")
        assert row["base_sha256"] == sha("")


def test_shards(spark, root):
    docs, folder = root
    got = by_id(queries.document_shards(spark, folder))
    assert set(got) == {d["doc_id"] for d in docs}
    slots = defaultdict(list)
    for d in docs:
        row, data = got[d["doc_id"]], (d["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= row["shard"] < 8 and row["grown_shard"] in (row["shard"], 8)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pieces(spark, root):
    import sentencepiece

    docs, folder = root
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(queries.document_pieces(spark, folder))
    assert set(got) == {d["doc_id"] for d in docs}
    for d in docs:
        ids, row = model.encode(d["text"] or ""), got[d["doc_id"]]
        want = (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids) if ids else ""))
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == want, d["text"]


def test_pieces_take_one_python_process(spark, root, capsys):
    queries.document_pieces(spark, root[1]).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
