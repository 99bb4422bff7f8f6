"""SentencePiece encoding and decoding with a table of distinct marked words.

The library writes a space as the marker U+2581. In the models this module
accepts no piece crosses from another character to a marker, so each marked
word is segmented alone: a task segments every distinct marked word once and
joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from chanlake.llm.common import text_slices, with_python

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
TABLE_ROWS = 200_000  # marked words a task remembers before it starts a new table


def load_model(file_name: str):
    """Load a model that was shipped with the job, and check that it can be used word by word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(file_name))
    if any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.get_piece_size())):
        raise ValueError("pieces of this model cross word markers")
    if model.encode(" a  b ") != model.encode(f"{MARKER}a{MARKER}{MARKER}b{MARKER}"):
        raise ValueError("this model changes white space")
    return model


class MarkedWords:
    """Ids of the distinct marked words seen by a task."""

    def __init__(self, model):
        self.model = model
        self.single = [model.piece_to_id(MARKER)]
        self.table: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """The ids the library gives the whole text."""
        if not text:
            return []
        words = MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))
        table = self.table
        new = set(words).difference(table)
        if new:
            if len(table) > TABLE_ROWS:
                table.clear()
                new = set(words)
            new = list(new)
            # The library puts a marker before each text it is given.
            table.update(zip(new, self.model.encode([w[1:] for w in new], num_threads=1)))
            if MARKER in table:
                table[MARKER] = self.single
        return list(chain.from_iterable(map(table.__getitem__, words)))


def id_lists(column: pa.Array) -> Iterator[list[int]]:
    """The lists of a column of ids, through one array, which is far faster than value by value (null: empty)."""
    values = np.asarray(column.flatten())
    ends = np.cumsum(np.asarray(pc.fill_null(column.value_lengths(), 0)))
    return (part.tolist() for part in np.split(values, ends[:-1]))


def _ship_model(df: DataFrame, model_file: str) -> str:
    with_python(df).sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def _encoded(batches: Iterator[pa.RecordBatch], model: Callable) -> Iterator[pa.RecordBatch]:
    words = None
    for batch in text_slices(batches):
        words = words or MarkedWords(model())
        ids = [words.encode(text or "") for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            texts = [model().decode(ids) if ids else "" for ids in id_lists(part.column(1))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole ``text`` (null: none).

    Ids equal the library's own, without begin or end ids. One row per input
    row, in any order; other columns are ignored.
    """
    name = _ship_model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(batches, cache(lambda: load_model(name)))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with ``text``, what the library decodes from the ids."""
    name = _ship_model(tokens, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(batches, cache(lambda: load_model(name)))

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """What ``decode`` returns for the ids that ``encode`` gives ``docs``.

    Both run in one Python process per task. Apart, they take two, which stay
    in an executor's memory for later jobs.
    """
    name = _ship_model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cache(lambda: load_model(name))
        return _decoded(_encoded(batches, model), model)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, text string")
