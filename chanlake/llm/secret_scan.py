"""Find secrets through a trigram inverted index.

Each rule's pattern implies a Boolean query over trigrams. A task indexes its
texts a slice at a time: postings list the texts that hold each trigram which
some rule asks for. Intersecting and uniting postings leaves the candidates,
and the pattern itself decides on those. Rules that imply no trigram scan
every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.common import text_bytes, text_slices, with_python
from chanlake.llm.trigram_query import ANY, trigram_query, trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the part in ``group`` must be."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    flags: int = re.ASCII


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
        re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # Runs shorter than 16 never count, so the pattern passes over them.
    Rule("hex", r"[0-9a-f]{16,}", 16),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


class TrigramIndex:
    """Postings of the wanted trigrams over a slice of texts."""

    def __init__(self, wanted: Sequence[str]):
        codes = [t.encode() for t in wanted]
        if any(len(c) != 3 for c in codes):
            raise ValueError("rules may ask for ASCII trigrams only")
        self.wanted = list(wanted)
        self.number = np.full(1 << 24, -1, np.int16)
        self.number[[c[0] << 16 | c[1] << 8 | c[2] for c in codes]] = np.arange(len(codes))

    def postings(self, column: pa.Array) -> dict[str, np.ndarray]:
        """The rows, ascending, that hold each wanted trigram, in either case."""
        data, starts = text_bytes(column)
        if len(data) < 3:
            return {t: np.zeros(0, np.int64) for t in self.wanted}
        folded = data.astype(np.int32)
        folded[(data >= 65) & (data <= 90)] += 32
        number = self.number[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]]
        at = np.flatnonzero(number >= 0)
        row = np.searchsorted(starts, at, "right") - 1
        whole = at + 3 <= starts[row + 1]
        pairs = np.unique(number[at[whole]].astype(np.int64) << 40 | row[whole])
        terms = np.arange(len(self.wanted) + 1) << 40
        cuts = np.searchsorted(pairs, terms)
        return {t: pairs[cuts[i] : cuts[i + 1]] & ((1 << 40) - 1) for i, t in enumerate(self.wanted)}


def candidates(query: tuple | str, postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """The rows that satisfy a query."""
    if query == ANY:
        return np.arange(rows)
    if isinstance(query, str):
        return postings[query]
    found = [candidates(part, postings, rows) for part in query[1:]]
    out = found[0]
    for other in found[1:]:
        out = np.intersect1d(out, other, True) if query[0] == "and" else np.union1d(out, other)
    return out


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (code points, end exclusive).

    Matches of one rule never overlap; a match whose group is too short is
    dropped. Spans go by start, then by the order of ``rules``. Each whole
    ``text`` is scanned; null or empty texts have no spans. A column of
    ``docs`` named spans is replaced.
    """
    kept = [c for c in docs.columns if c != "spans"]
    schema = docs.select(kept).schema.simpleString()[7:-1]
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
    wanted = sorted(set().union(*map(trigrams, queries)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(wanted)
        compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
        for batch in text_slices(batches):
            column = batch.column(batch.schema.get_field_index("text"))
            postings = index.postings(column)
            texts = column.to_pylist()
            spans: list[list[tuple]] = [[] for _ in texts]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, compiled)):
                for row in candidates(query, postings, len(texts)).tolist():
                    for m in pattern.finditer(texts[row] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans[row].append((m.start(), order, m.end()))
            found = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(row)] for row in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "spans"])

    out = with_python(docs).select(kept)
    return out.mapInArrow(run, _schema_with(out, "spans", SPANS))


def _schema_with(df: DataFrame, name: str, kind: str):
    """The schema of ``df`` with one more column."""
    return df.withColumn(name, F.lit(None).cast(kind)).schema


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``.

    Overlapping spans are replaced together, under the kind of the first.
    Texts without secrets, null ones included, stay as they are.
    """
    found = find_secrets(docs.withColumnRenamed("spans", "_own_spans") if "spans" in docs.columns else docs, rules)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, span):
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], gap, mark).alias("out")
        )

    tail = lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, tail)).otherwise(F.col("text"))
    out = found.withColumn("text", clean).drop("spans")
    return (out.withColumnRenamed("_own_spans", "spans") if "spans" in docs.columns else out).select(docs.columns)
