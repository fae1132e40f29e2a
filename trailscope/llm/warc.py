"""Web archives (WARC 1.1): write pages, read archives back, and reassemble segmented records.

A page becomes a ``response`` record whose block is an HTTP message in chunked
transfer framing, or a ``revisit`` record if an earlier page has the same
payload.  A long block is cut into segments: the first stays in the response
record, the others become ``continuation`` records.  Reading groups these by the
identifier of their origin, orders them by segment number, checks the total
length and takes the chunked framing off.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.session import run_dir

#: Payloads shorter than this are always stored.
REVISIT_BYTES = 100
#: Longest block of one record.
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
#: Records in one archive file; an archive is read in one piece.
RECORDS = 4000
BATCH_BYTES = 1 << 22

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = ("record_id string, record_type string, origin_id string, segment long, total_length long, page_id long, "
          "refers_to long, payload_bytes long, payload_digest string, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in the chunked transfer framing of HTTP/1.1."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part)
             for part in (payload[i:i + size] for i in range(0, len(payload), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; an error if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[line + 2:at])
        at += 2


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP message."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(block: bytes, **fields: object) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(row_id: int, page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page.  The page's number, and the length of its payload, are extension fields."""
    record_id = f"<urn:page:{page_id}:{row_id}>"
    about = {"WARC_Target_URI": quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~"),
             "WARC_Date": "1970-01-01T00:00:00Z", "Page_ID": page_id}
    known = {"WARC_Payload_Digest": f"sha256:{digest}", "Payload_Length": len(payload)}
    if refers_to is not None:
        yield _record(HTTP_HEAD, WARC_Type="revisit", WARC_Record_ID=record_id, Refers_To_Page_ID=refers_to,
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **about, **known)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(block, WARC_Type="response", WARC_Record_ID=record_id, **about, **known)
        return
    cuts = range(0, len(block), segment_bytes)
    for number, at in enumerate(cuts, 1):
        first, last = number == 1, number == len(cuts)
        yield _record(block[at:at + segment_bytes], WARC_Type="response" if first else "continuation",
                      WARC_Record_ID=record_id if first else f"<urn:page:{page_id}:{row_id}:{number}>",
                      WARC_Segment_Number=number, WARC_Segment_Origin_ID=None if first else record_id,
                      WARC_Segment_Total_Length=len(block) if last else None, **about, **(known if first else {}))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write each row of ``pages`` into gzipped archives under the folder ``path``, which must not exist.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  The
    payload is the html in UTF-8, a null one is empty.  Of pages with equal
    payloads of at least REVISIT_BYTES bytes, that with the smallest page_id is
    a response and the others revisit it; rows that repeat this page_id are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html")).withColumn("digest", F.sha2("html", 256))
    # Only payloads that occur again, so that this side of the join stays small.
    first = (pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first"))
    rows = pages.join(first, "digest", "left").select(
        F.monotonically_increasing_id().alias("row_id"), "page_id", "url", F.col("html").cast("binary").alias("html"), "digest",
        F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                for record in page_records(*row, segment_bytes):
                    out.append(record)
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                        out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    # A text file of these "lines" is an archive: each record ends with two line breaks.
    (rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of an archive, gzipped as a whole, by record or not at all."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data))) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in the folder ``path``, with the columns of RECORD."""
    number = lambda fields, name: int(fields[name]) if name in fields else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                            for name, kind in (column.split() for column in RECORD.split(", "))])
        for batch in batches:
            for data in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_archive(data.as_py()):
                    record_id = fields["warc-record-id"]
                    rows.append((record_id, fields["warc-type"], fields.get("warc-segment-origin-id", record_id),
                                 number(fields, "warc-segment-number"), number(fields, "warc-segment-total-length"),
                                 number(fields, "page-id"), number(fields, "refers-to-page-id"), number(fields, "payload-length"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, block))
                    size += len(block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: the segments of a record joined in order, all others as they are.

    A record fails the job if a segment is missing or the lengths don't add up to
    the stated total.  Only segments are shuffled.
    """
    columns = [c for c in records.columns if c not in ("block", "segment", "total_length", "origin_id")]
    whole = records.where("segment is null").select(*columns, "block")
    parts = records.where("segment is not null").groupBy("origin_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total_length"),
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns))
    joined = parts.withColumn("block", F.aggregate("parts", F.lit(b""), lambda block, part: F.concat(block, part["block"])))
    sound = (F.octet_length("block") == F.col("total_length")) & (F.element_at("parts.segment", -1) == F.size("parts"))
    checked = joined.withColumn("block", F.when(F.coalesce(sound, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("incomplete segments of "), "origin_id")).cast("binary")))
    return whole.union(checked.select(*columns, "block"))


def read_payloads(records: DataFrame) -> DataFrame:
    """Decode whole records: ``page_id``, ``record_type``, ``refers_to``, ``payload``, ``payload_bytes``, ``payload_digest``.

    Length and digest are those of the decoded payload.  A revisit has no payload
    of its own (null) and gives the length and digest of the one it refers to.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            payload = [payload_of(block) if kind == "response" else None
                       for kind, block in zip(columns["record_type"], columns["block"])]
            size = [known if p is None else len(p) for p, known in zip(payload, columns["payload_bytes"])]
            digest = [known if p is None else hashlib.sha256(p).hexdigest()
                      for p, known in zip(payload, columns["payload_digest"])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("record_type"), batch.column("refers_to"), pa.array(payload, pa.binary()),
                 pa.array(size, pa.int64()), pa.array(digest, pa.string())],
                ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    return records.mapInArrow(run, "page_id long, record_type string, refers_to long, payload binary, "
                                   "payload_bytes long, payload_digest string")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive pages in the shared folder and report each page as read back from the archives."""
    path = run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_payloads(reassemble(read_records(pages.sparkSession, path))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
