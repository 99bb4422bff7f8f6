"""Find license notices in texts, with or without typing errors.

A notice of n characters may differ from a text in k = n // EDIT_LENGTH
characters. Cut into k + 1 pieces, at least one piece of it then stands in
the text unchanged. Each place of a piece is a candidate, which is compared
with the whole notice: first as it is, then by bounded-error matching.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.common import text_slices, with_python

EDIT_LENGTH = 10  # characters of a notice for each character that may be wrong
# Digits, letters and all beyond ASCII make words; A to Z count as a to z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """Words that announce a license; those in ``fixed`` tell it from others and allow no error."""

    label: str
    words: str
    fixed: tuple[str, ...] = ()

    @property
    def edits(self) -> int:
        return len(self.words) // EDIT_LENGTH

    def pieces(self) -> list[tuple[int, str]]:
        """The seeds of a search: where each starts in the notice, and its characters."""
        cuts = [len(self.words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])]


SHORT_NOTICES = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("2",)),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = SHORT_NOTICES + (
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl-2", "gnu general public license version 2", ("2",)),
    Notice("gpl-3", "gnu general public license version 3", ("3",)),
    Notice("lgpl", "gnu lesser general public license", ("lesser",)),
    Notice("mpl-2", "mozilla public license version 2", ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)

FOUND = "array<struct<label:string,words:string,edits:int,first_word:int,start:int,end:int>>"


class Matcher:
    """Finds one notice in texts whose words are joined by single spaces."""

    def __init__(self, notice: Notice):
        self.notice = notice
        self.pieces = notice.pieces()
        self.whole = f" {notice.words} "
        self.pattern = regex.compile(f"(?e) (?:{regex.escape(notice.words, literal_spaces=True)}){{e<={notice.edits}}} ")

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Start and end of each match, spaces around it included, and its edits."""
        begins = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                begins.add(at - offset - 1)
                at = text.find(piece, at + 1)
        size, slack = len(self.whole), self.notice.edits
        begins = sorted(begins)
        exact = [b for b in begins if b >= 0 and text.startswith(self.whole, b)]
        found = [(b, b + size, 0) for b in exact]
        if slack and len(begins) > len(exact):
            # What lies between exact matches may hold others; neighbours share a space.
            for low, high in zip([0, *(b + size - 1 for b in exact)], [*(b + 1 for b in exact), len(text)]):
                near = begins[bisect_left(begins, low - slack) : bisect_right(begins, high - size + 2 * slack)]
                for first, last in _joined(near, size + 2 * slack):
                    for m in self.pattern.finditer(text, max(first - slack, low), min(last + size + slack, high), overlapped=True):
                        if m.start() >= low and set(self.notice.fixed) <= set(m.group().split()):
                            found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
                            low = m.end() - 1
        return sorted(found)


def _joined(values: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of ascending values at most ``gap`` apart."""
    if not values:
        return
    first = last = values[0]
    for value in values[1:]:
        if value - last > gap:
            yield first, last
            first = value
        last = value
    yield first, last


def scan(text: str, matchers: Sequence[Matcher]) -> tuple[int, list[dict]]:
    """Number of words in ``text``, and the notices in it by place."""
    words = text.encode().translate(FOLD).split(b" ")
    words = [w for w in words if w] if b"" in words else words
    joined = f" {b' '.join(words).decode()} "
    found = [
        (joined.count(" ", 0, start), joined.count(" ", 0, end - 1), order, edits)
        for order, matcher in enumerate(matchers)
        for start, end, edits in matcher.find(joined)
    ]
    out, spans, done = [], WORD.finditer(text), 0
    ends: dict[int, tuple[int, int]] = {}
    for place in sorted({p for first, last, _, _ in found for p in (first, last - 1)}):
        ends[place] = next(islice(spans, place - done, None)).span()
        done = place + 1
    for first, last, order, edits in sorted(found):
        notice = matchers[order].notice
        out.append(
            {"label": notice.label, "words": notice.words, "edits": edits, "first_word": first,
             "start": ends[first][0], "end": ends[last - 1][1]}
        )
    return len(words), out


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, the license notices in ``text``.

    Each notice has its label, its own words, the number of wrong characters,
    the number of its first word in the text (from 0), and its start and end
    in code points (end exclusive). Notices go by place, then in the order of
    ``notices``. Whole texts are searched; null and empty ones have no words.
    Rows are handled one by one, so repeated rows and keys stay. Columns of
    ``docs`` named n_words or notices are replaced.
    """
    docs = with_python(docs).drop("n_words", "notices")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "notices": F.lit(None).cast(FOUND)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [Matcher(notice) for notice in notices]
        integers = [(name, pa.int32()) for name in ("edits", "first_word", "start", "end")]
        kind = pa.list_(pa.struct([("label", pa.string()), ("words", pa.string()), *integers]))
        for batch in text_slices(batches):
            rows = [scan(text or "", matchers) for text in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            added = [pa.array([n for n, _ in rows], pa.int64()), pa.array([found for _, found in rows], kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "n_words", "notices"])

    return docs.mapInArrow(run, schema)
