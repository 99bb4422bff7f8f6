"""Web archives: write pages as WARC records, and put them together again.

A response larger than a segment continues in further records. The reader
groups those by the record they continue, orders them by segment number,
checks the total length and removes the chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanlake.llm.common import text_slices, with_python

SEGMENT_BYTES = 16_384
CHUNK_CHARS = 4_096
RECORDS_PER_FILE = 2_000
END = "\r\n\r\n"  # after each record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the form that archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: str) -> str:
    """A text in chunked transfer framing."""
    parts = [payload[i : i + CHUNK_CHARS] for i in range(0, len(payload), CHUNK_CHARS)]
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Remove chunked transfer framing; a broken frame raises ValueError."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if size == 0:
            return b"".join(out)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[at : at + size])
        at += size + 2


def _segments(block: str) -> list[str]:
    """Cut a block into pieces of at most SEGMENT_BYTES, between characters."""
    data, out, at = block.encode(), [], 0
    while at < len(data):
        end = min(at + SEGMENT_BYTES, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        out.append(data[at:end].decode())
        at = end
    return out


def _record(block: str, **fields: str | int | None) -> str:
    head = [f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(head)}Content-Length: {len(block.encode())}\r\n\r\n{block}"


def page_records(record_id: str, url: str | None, html: str, refers_to: str | None, date: str) -> list[str]:
    """The records of one page: a revisit, or a response with its continuations."""
    common = {"WARC_Date": date, "WARC_Target_URI": url and "".join(url.splitlines())}
    digest = f"sha1:{payload_digest(html.encode())}"
    http = {"WARC_Payload_Digest": digest, "Content_Type": "application/http; msgtype=response"}
    if refers_to:
        link = {"WARC_Refers_To": refers_to, "WARC_Profile": PROFILE}
        return [_record(HTTP_HEAD, WARC_Type="revisit", WARC_Record_ID=record_id, **common, **http, **link)]
    first, *more = _segments(HTTP_HEAD + chunked(html))
    number = 1 if more else None
    out = [_record(first, WARC_Type="response", WARC_Record_ID=record_id, **common, **http, WARC_Segment_Number=number)]
    total = len(first.encode()) + sum(len(m.encode()) for m in more)
    for i, block in enumerate(more, 2):
        own = f"{record_id[:-1]}:{i}>"
        last = total if i == len(more) + 1 else None
        out.append(
            _record(
                block,
                WARC_Type="continuation",
                WARC_Record_ID=own,
                **common,
                WARC_Segment_Origin_ID=record_id,
                WARC_Segment_Number=i,
                WARC_Segment_Total_Length=last,
            )
        )
    return out


def write_archives(pages: DataFrame, path: str, date: str, least_revisit: int = 0) -> None:
    """Write each row of ``pages`` (``page_id, url, html``) to gzipped archives in ``path``.

    Of the pages with equal payloads of at least ``least_revisit`` bytes, the
    one with the largest page_id is a response and the others revisit it.
    Payloads are the html in UTF-8, empty for null. A null url is left out.
    Repeated rows get a record each. Rows with a null page_id are responses.
    Record ids read ``<urn:page:ID:COPY:PAYLOAD HASH>``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("hash"))
    keys = rows.where(F.octet_length("html") >= least_revisit).select("page_id", "hash")
    groups = keys.groupBy("hash").agg(F.max("page_id").alias("kept"), F.count("*").alias("pages")).where("pages > 1")
    links = keys.distinct().join(groups, "hash").select("page_id", "hash", "kept")
    copy = F.row_number().over(Window.partitionBy("page_id", "hash").orderBy("url"))
    rows = rows.join(links, ["page_id", "hash"], "left").withColumn("copy", copy)

    def record_id(page, number):
        return F.format_string("<urn:page:%s:%s:%s>", page.cast("string"), number, F.substring("hash", 1, 16))

    revisit = (F.col("kept") != F.col("page_id")) | (F.col("kept").isNotNull() & (F.col("copy") > 1))
    rows = rows.select(
        record_id(F.col("page_id"), F.col("copy")).alias("id"),
        "url",
        "html",
        F.when(revisit, record_id(F.col("kept"), F.lit(1))).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            records = [r for row in zip(*(c.to_pylist() for c in batch.columns)) for r in page_records(*row, date)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    out = with_python(rows).mapInArrow(run, "value string")
    # Each line is a record, and the line separator is the blank lines that end it.
    out.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]
        at += len(END)


RECORD = (
    "record_id string, type string, url string, refers_to string, digest string, "
    "part struct<number:int,total:long,block:binary>"
)
PAGE = "record_id string, type string, url string, refers_to string, digest string, payload binary, error string"


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``; continuations carry the id of the record they continue."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(gzip.decompress(content.as_py())):
                    part = {
                        "number": int(fields.get("warc-segment-number", 1)),
                        "total": int(fields.get("warc-segment-total-length", 0))
                        or (0 if "warc-segment-number" in fields else len(block)),
                        "block": block,
                    }
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    named = (fields.get(f"warc-{n}") for n in ("type", "target-uri", "refers-to", "payload-digest"))
                    rows.append((origin, *named, part))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["record_id", "type", "url", "refers_to", "digest", "part"]
    part = pa.struct([("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    kinds = [*[pa.string()] * 5, part]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return with_python(files).select("content").mapInArrow(run, RECORD)


def reassemble(parts: list[dict]) -> tuple[bytes | None, str | None]:
    """The payload of a response from its segments, or what is wrong with them."""
    parts = sorted(parts, key=lambda p: p["number"])
    block = b"".join(p["block"] for p in parts)
    if [p["number"] for p in parts] != list(range(1, len(parts) + 1)):
        return None, "segments are missing or repeated"
    if parts[-1]["total"] != len(block):
        return None, "the total length differs"
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body, None
    try:
        return unchunked(body), None
    except ValueError:
        return None, "the transfer framing is broken"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives of ``path``, with its payload.

    Only responses that continue in other records are shuffled. A response
    whose segments do not fit together has a null payload and says why in
    ``error``. Revisits have no payload of their own; ``refers_to`` names the
    record that has it, and ``digest`` is the payload's.
    """
    records = _read_files(spark, path)
    whole = (F.col("type") != "continuation") & (F.col("part.total") > 0)
    about = ["type", "url", "refers_to", "digest"]
    single = records.where(whole).withColumn("parts", F.array("part")).drop("part")
    first = [F.max(F.when(F.col("type") != "continuation", F.col(c))).alias(c) for c in about]
    joined = records.where(~whole).groupBy("record_id").agg(*first, F.collect_list("part").alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                kinds = part.column(1).to_pylist()
                found = [
                    (None, None) if kind == "revisit" else reassemble(parts)
                    for kind, parts in zip(kinds, part.column(5).to_pylist())
                ]
                payloads, errors = zip(*found)
                digests = [
                    (own or "").removeprefix("sha1:") if payload is None else payload_digest(payload)
                    for own, payload in zip(part.column(4).to_pylist(), payloads)
                ]
                columns = [pa.array(digests, pa.string()), pa.array(payloads, pa.binary()), pa.array(errors, pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], *columns], names)

    names = ["record_id", "type", "url", "refers_to", "digest", "payload", "error"]
    return single.unionByName(joined).select("record_id", *about, "parts").mapInArrow(run, PAGE)
