"""Prepare a text corpus: filter, deduplicate, redact, mix and tokenize documents.

``run`` applies the stages to the table ``documents``. Each stage reads what
the one before it kept. A stage takes and returns the columns of documents;
the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import jaccard, mixing, quality, secret_scan, sentence_pieces
from chanlake.llm.common import stored
from chanlake.llm.queries import PIECE_MODEL
from chanlake.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected doc_ids; rows with a null doc_id stay."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that read unlike trusted text; those that cannot be judged stay."""
    return _without(docs, quality.classify(docs, read_table(spark, root, "labels")).where("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Documents without words are no copies and stay, as do rows that repeat a
    kept doc_id.
    """
    return _without(docs, jaccard.near_copies(docs).where("component_id <> doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in texts by their kind, and count characters anew."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    Rows that repeat a doc_id get the same number of copies.
    """
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_mixed")
    met = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mixed"]))
    repeated = met.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*[docs[c] for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of each row; null texts have no ids and decode to nothing."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    tokens = sentence_pieces.encode_and_decode(docs, model_file)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("text").alias("decoded"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_copy),
    ("secret scan", redact_secrets),
    ("source mix", mix),
    ("sentence pieces", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, storing what each returns."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
