"""Rows without an id among repeated texts. All texts are made up for the test."""

from __future__ import annotations

from chanlake.llm.jaccard import near_copies
from chanlake.llm.repeats import remove_repeats

LINE = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"term{i}" for i in range(60))
ROWS = [(None, LINE), (None, OTHER), (7, LINE), (8, OTHER + " more"), (9, "short"), (None, None)]


def test_near_copies_name_the_component_of_a_null_id_null(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_copies(docs).collect()), key=str)
    assert got == sorted([(None, 56, None), (None, 56, None), (7, 56, None), (8, 57, None), (9, 1, 9), (None, 0, None)], key=str)


def test_rows_without_id_lose_nothing(spark):
    docs = spark.createDataFrame([*ROWS, (10, f"{LINE} end")], "doc_id long, text string")
    got = {(r["doc_id"], r["n_bytes"]): len(r["kept"]) for r in remove_repeats(docs).collect()}
    assert got[None, len(LINE)] == len(LINE) and got[None, 0] == 0
    assert got[7, len(LINE)] == 0 and got[10, len(LINE) + 4] == 4 and got[9, 5] == 5
