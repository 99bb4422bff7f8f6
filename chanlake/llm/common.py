"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import ship_package, work_dir

SLICE_BYTES = 2_000_000  # text handled at once by array code inside a task
BATCH_ROWS = 1000

# A word is a run of bytes other than the space and the controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The stored copy survives lost executors and is computed once, however
    many later steps read it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_python(df: DataFrame) -> DataFrame:
    """Make this package importable inside the tasks of ``df``'s session."""
    ship_package(df.sparkSession)
    return df


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile pass at most BATCH_ROWS rows to Python at once.

    Spark's default of 10,000 rows takes tens of megabytes for long values,
    in the executor and in each of its Python processes.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def unit_hash(*parts: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Array lambdas that mention a column inline its expression and would
    compute it again for each element; binding it as a lambda's argument
    keeps one computation.
    """
    return F.transform(F.array(value), body)[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    empty = b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else ""
    column = pc.fill_null(column, empty).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one row."""
    at = None
    for batch in batches:
        at = batch.schema.get_field_index(column) if at is None else at
        starts = text_bytes(batch.column(at))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(starts, starts[begin] + size, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
