"""Small made-up tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = "the of river stone green walk under light Über naïve été 水 data-set cloud_9 over again seven".split()


def prose(seed: int, words: int) -> str:
    """Made-up text with mixed white space."""
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + str(r.randrange(300)) * r.randrange(2) + r.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(words))


def documents() -> list[dict]:
    """Documents with nulls, empty and blank texts, a long one, copies and equal beginnings."""
    texts = [prose(i, 5 + 7 * i) for i in range(40)]
    texts += [None, "", " ", "\n\t ", "one", "one", "two words", " leading", "trailing ", "▁marked▁text", "水水水水火"]
    texts += [texts[20], texts[20] + " more", prose(99, 9000), "x" * 5000, " odd space\x0bhere\x1c", "é é 😀 \x00 end"]
    return [
        {
            "doc_id": 3 * i + 1,
            "text": t,
            "lang": [None, "en", "fr"][i % 3],
            "source": [None, "b", "a", "c", "é", "Z"][i % 6] if i % 5 else "a",
            "n_chars": None if t is None else len(t),
        }
        for i, t in enumerate(texts)
    ]


DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int64())]
)


def write(folder, name: str, rows: list[dict], schema: pa.Schema) -> str:
    """Store rows as a table that jobs can read; returns the folder."""
    pq.write_table(pa.Table.from_pylist(rows, schema), str(folder / f"{name}.parquet"), row_group_size=20)
    return str(folder)
