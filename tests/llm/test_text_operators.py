"""Near copies, repeated passages and the quality classifier on small made-up texts."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from chanlake.functions.bitmaps import bitmap
from chanlake.llm import jaccard, quality, queries, repeats
from chanlake.llm.suffix_sort import shared_strings
from tests.llm.tables import DOCUMENT_SCHEMA, documents, prose, write


def test_near_copies_match_all_pairs(spark, tmp_path):
    docs = documents()
    for i in range(12):
        words = prose(500, 120).split()
        words[10 * i] = "changed"
        docs.append({**docs[0], "doc_id": 1000 + i, "text": " ".join(words)})
    got = {r[0]: (r[1], r[2]) for r in queries.near_copy_documents(spark, write(tmp_path, "documents", docs, DOCUMENT_SCHEMA)).collect()}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for d in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (d["text"] or "").translate(lower))
        sets[d["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        new = {
            i: min([root[i]] + [root[j] for j, b in sets.items() if a and b and 100 * len(a & b) >= 75 * len(a | b)])
            for i, a in sets.items()
        }
        if new == root:
            break
        root = new
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("cells_each", [1, jaccard.CELLS_EACH])
def test_linked_sets_of_any_size_share_a_key(monkeypatch, cells_each):
    monkeypatch.setattr(jaccard, "CELLS_EACH", cells_each)  # with one cell for each shingle, many share a cell
    random = np.random.default_rng(5)
    for size in [3, 5, 7, 15, 63, 70, 200, 250, 255, 256, 800, 1023, 4000]:
        for own in {0, size // 7, size // 4}:  # shingles of the smaller set that the larger one lacks
            both = size - own
            union = both * 100 // 75
            drawn = random.permutation(np.unique(random.integers(0, 1 << 63, union, dtype=np.uint64) * np.uint64(2)))
            smaller, larger = np.sort(drawn[:size]), np.sort(np.concatenate([drawn[:both], drawn[size:]]))
            if len(smaller) < 3 or np.array_equal(smaller, larger):
                continue
            for common in (drawn[:0], np.sort(drawn[: both // 2]), np.sort(drawn[: both])):
                (key, room, need), (other, other_room, other_need) = (jaccard.cell_keys(s, common) for s in (smaller, larger))
                _, a, b = np.intersect1d(key, other, return_indices=True)
                assert ((need[a] <= other_room[b]) & (other_need[b] <= room[a])).any(), (size, own, len(common))


def test_sets_meet_for_more_than_a_shared_passage_and_only_once(spark):
    passage, copied = prose(600, 60), prose(601, 200)
    texts = [prose(610 + i, 240) + passage for i in range(20)] + [copied, copied + "changed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    met = jaccard.meetings(docs, jaccard.describe(docs)[1]).collect()
    assert len(met) == len({r["name"] for r in met}) == 2  # the two copies, at one key


def test_repeated_passages_match_all_strings(spark, tmp_path):
    docs = documents()
    shared = prose(7, 60)
    docs += [{**docs[0], "doc_id": 2000 + i, "text": prose(800 + i, 30) + shared + prose(900 + i, 20)} for i in range(4)]
    got = {r[0]: tuple(r)[1:] for r in queries.repeated_passages(spark, write(tmp_path, "documents", docs, DOCUMENT_SCHEMA)).collect()}
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in docs}
    times: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - 199):
            times[t[i : i + 200]] = times.get(t[i : i + 200], 0) + 1
    for doc_id, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if times[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        assert got[doc_id] == (len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest())


def test_surroundings_of_a_common_anchor_are_spread(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "PACK_BYTES", 3000)
    place = "named_struct('doc_id', id, 'begin', 0L)"
    columns = "if(id < 90, 1L, id div 2) anchor", "id part", "1L times", f"{place} least", f"{place} most", "cast(repeat('x', 300) as binary) bytes"
    few, common = repeats.split_common(spark.range(100).selectExpr(*columns))
    assert {r["anchor"] for r in few.collect()} == set(range(45, 50))
    assert [r["anchor"] for r in common.collect()] == [1] * 90
    test_repeated_passages_match_all_strings(spark, tmp_path)


def test_repeated_values_are_counted_in_little_memory():
    seen = [np.arange(i, 400_000 + i, dtype=np.uint64) for i in range(3)]
    tracemalloc.start()
    value, times = jaccard.repeated_values(seen)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert value.tolist() == list(range(1, 400_001)) and sorted(set(times)) == [2, 3] and times.sum() == 1_199_998
    assert most < 2.5 * 1_200_000 * 8 and not seen


def test_copies_are_removed_without_gathering_their_bytes(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("surroundings that are equal throughout need no sorting")

    monkeypatch.setattr(repeats, "surrounding_bytes", refuse)
    docs = spark.createDataFrame([(i, prose(i % 4, 90)) for i in range(12)] + [(20, prose(20, 90))], "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    assert kept.pop(20) == prose(20, 90).encode() and set(kept.values()) == {b""}


def test_strings_around_common_anchors_take_one_python_process(spark, capsys):
    docs = spark.createDataFrame([(1, prose(1, 90))], "doc_id long, text string")
    marks = np.full(repeats.SLOTS >> 3, 255, np.uint8)
    repeats.spread_strings(docs, marks, marks).explain()
    passes = [part.count("MapInArrow") for part in capsys.readouterr().out.split("Exchange")]
    assert max(passes) == 1


def test_near_copies_pass_few_rows_to_python_at_once(spark, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, links = spark.conf.get(setting), jaccard.ExactCheck.links

    def noted(self, pairs):
        seen.append(int(spark.conf.get(setting)))
        return links(self, pairs)

    monkeypatch.setattr(jaccard.ExactCheck, "links", noted)
    docs = spark.createDataFrame([(i, prose(1, 60)) for i in range(3)], "doc_id long, text string")
    assert {r["component_id"] for r in jaccard.near_copies(docs).collect()} == {0}
    assert set(seen) == {1000} and spark.conf.get(setting) == before


def test_ngrams_are_made_in_little_memory():
    text = np.random.default_rng(3).integers(32, 127, 400_000).astype(np.uint8)
    starts = np.append(np.arange(0, 400_000, 1000), 400_000)
    tracemalloc.start()
    found, row = quality.grams(text, starts, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 400 * 996 and np.bincount(row).tolist() == [996] * 400
    assert most < 30 * len(text)


def test_ngrams_cross_no_text():
    texts = [b"", b"ab", b"Abcdef", b"c", b"", b"xy z\tq", b"abcd"]
    starts = np.cumsum([0, *map(len, texts)])
    found, row = quality.grams(np.frombuffer(b"".join(texts), np.uint8), starts, 5)
    lower = [t.lower().replace(b"\t", b" ") for t in texts]
    expected = [(int.from_bytes(t[i : i + 5]), n) for n, t in enumerate(lower) for i in range(len(t) - 4)]
    assert list(zip(found.tolist(), row.tolist())) == expected


def test_shared_strings_match_all_pairs():
    random = np.random.default_rng(5)
    rows = random.integers(0, 2, (60, 40)).astype(np.uint8)
    first, end = random.integers(0, 8, 60), random.integers(30, 41, 60)
    low, high = shared_strings(np.ascontiguousarray(rows.T), first, end, 8)
    for i in range(60):
        found = [
            at for at in range(first[i], end[i] - 7)
            if any(j != i and first[j] <= at <= end[j] - 8 and (rows[i, at : at + 8] == rows[j, at : at + 8]).all() for j in range(60))
        ]
        assert (low[i], high[i]) == ((found[0], found[-1]) if found else (-1, -1))


def test_classifier_keeps_text_like_the_trusted(spark):
    rows = [(i, prose(i, 80), "en") for i in range(60)]
    rows += [(100 + i, re.sub(r"\s", "&&% ", prose(i, 80)), "en") for i in range(10)]
    rows += [(200, None, "en"), (201, "x", "en"), (202, prose(1, 50), None), (203, prose(1, 50), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(100, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality.classify(docs, labels).collect()}
    assert sum(kept[i] for i in range(60)) >= 57 and not any(kept[100 + i] for i in range(10))
    assert all(kept[i] for i in range(200, 204))


def test_rare_languages_keep_their_trusted_documents(spark):
    rows = [(i, "en" if i < 2000 else "fr") for i in range(2040)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in rows], "doc_id long, quality int, toxic int")
    found = quality.trusted_documents(docs, labels).collect()
    assert len(found) == len(rows)
    fitted = {lang: sum(r["fitted"] for r in found if r["lang"] == lang) for lang in ("en", "fr")}
    assert 1560 < fitted["en"] < 1640 and 24 <= fitted["fr"] < 40


def test_documents_are_scored_without_fetching_the_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPY_BYTES", 20_000)
    rows = [(i, prose(i, 60), ["en", "fr", None][i % 3]) for i in range(90)]
    rows += [(7, prose(7, 60), "fr"), (7, prose(8, 60), "fr"), (None, prose(9, 60), "en"), (500, "abc", "en"), (501, None, "en"), (502, prose(1, 9), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = quality.fit(docs.where("doc_id < 60 and lang is not null")).persist()
    tables = {"en": {}, "fr": {}}
    for r in model.collect():
        tables[r["lang"]].setdefault(r["size"], {})[r["gram"]] = r["value"]

    def perplexity(text, lang):
        data = re.sub(rb"[\t-\r]", b" ", (text or "").encode()).lower()
        total = 0.0
        for i in range(len(data) - 4):
            for size in range(5, 0, -1):
                gram = data[i + 5 - size : i + 5]
                if (value := tables[lang][size].get(int.from_bytes(gram))) is not None:
                    total += value
                    break
                total += tables[lang][-size].get(int.from_bytes(gram[:-1]), 0)
            else:
                total += np.log(1 / 256)
        return float(np.exp(-total / (len(data) - 4))) if len(data) > 4 else None

    def refuse(*_):
        raise AssertionError("the model can be larger than the driver's memory")

    monkeypatch.setattr(type(docs), "toArrow", refuse)
    order = lambda found: sorted(found, key=lambda r: (str(r[:2]), r[2] or 0))
    got = order(tuple(r) for r in quality.perplexities(docs, model).collect())
    want = order((i, lang, perplexity(text, lang) if lang in tables else None) for i, text, lang in rows)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert np.allclose([r[2] or 0 for r in got], [r[2] or 0 for r in want], rtol=1e-5)


def test_bitmaps_are_built_without_fetching_rows(spark, monkeypatch):
    numbers = [0, 1, 7, 8, 32767, 32768, 65535, 65536, -1, -65536, (1 << 63) - 1, -(1 << 63)]
    rows = spark.createDataFrame([(n,) for n in numbers] * 2, "number long")

    def refuse(*_):
        raise AssertionError("the rows can be larger than the driver's memory")

    monkeypatch.setattr(type(rows), "toPandas", refuse)
    monkeypatch.setattr(type(rows), "collect", refuse)
    marks = np.unpackbits(bitmap(rows, "number", 1 << 16), bitorder="little")
    assert np.flatnonzero(marks).tolist() == sorted({n % (1 << 16) for n in numbers})
    docs = spark.createDataFrame([(i, prose(5, 60)) for i in range(3)], "doc_id long, text string")
    assert repeats.repeated_anchors(docs).any()
