"""Jobs over stored tables: each applies one corpus operator to a whole table.

A job takes a session and the folder of the tables. It returns one row per
record, with digests in place of long results such as texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import (
    jaccard,
    license_scan,
    mixing,
    quality,
    repeats,
    secret_scan,
    sentence_pieces,
    sharding,
    vectors,
    warc,
)
from chanlake.llm.common import stored
from chanlake.session import work_dir
from chanlake.sources.tables import read_table

SHARDS = 8
ARCHIVE_DATE = "2024-01-01T00:00:00Z"  # pages carry no fetch time
PIECE_MODEL = "piece_bpe_32k.model"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with target weights per source takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: how many of each kind, and where."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.RULES
    ]
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, sha256(listed).alias("base_sha256"), listed.alias("spans"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS, order=["size", "text_crc32"])
    grown = sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of each document and what they decode to, as digests.

    The model is ``model_file``, or the 32k piece model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    tokens = sentence_pieces.encode_and_decode(read_table(spark, root, "documents"), model_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(ids).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of each vector among those with its label."""
    return vectors.near_duplicates(read_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's record.

    Length and digest are those of the payload that the archives give back; a
    revisit has those of the response it refers to.
    """
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path, date=ARCHIVE_DATE)
    read = warc.read_archives(spark, path)
    bad = F.raise_error(F.concat("record_id", F.lit(": "), "error")).cast("long")
    size = F.when(F.col("error").isNotNull(), bad).otherwise(F.octet_length("payload").cast("long"))
    records = stored(read.select("record_id", "type", "refers_to", "digest", size.alias("bytes")), "archived")
    answers = records.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("bytes").alias("there"), F.col("digest").alias("known")
    )
    page = lambda record: F.split(record, ":")[2].cast("long")
    return records.join(answers, "refers_to", "left").select(
        page(F.col("record_id")).alias("page_id"),
        F.coalesce("bytes", "there").alias("payload_bytes"),
        F.coalesce("known", "digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"),
    )


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and component of near copies of each document."""
    return jaccard.near_copies(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that passages repeated elsewhere cover, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    lengths = F.transform("removed", lambda s: s["last"] - s["first"])
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is kept."""
    return quality.classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices per document: labels, places, and how well the closest one fits.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count short
    notices without an error; ``labels`` and ``score`` cover all that was found.
    """
    found = license_scan.find_notices(read_table(spark, root, "documents").select("doc_id", "text"))
    short = [notice.words for notice in license_scan.SHORT_NOTICES]
    base = F.filter("notices", lambda n: n["words"].isin(short) & (n["edits"] == 0))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    fit = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["words"]))
    places = F.transform(base, lambda n: n["first_word"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(fit), F.lit(0.0)).alias("score"),
    )
