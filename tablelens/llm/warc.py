"""WARC archives: a writer that stores equal payloads once, and a sequential reader.

An archive is a run of gzip members, one for each record. Spark's own text
writer stores them, so archives land on any file system Spark knows: each
member is one row, and the row separator is itself an empty gzip member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import cut_lineage, ship_package

EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
READ_BYTES = 1 << 16
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, intact boolean")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the customary form of WARC digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, date: str,
                 refers_to: str | None = None) -> bytes:
    """One gzip member holding a response record, or a revisit of ``refers_to`` without payload."""
    block = _HTTP if refers_to else _HTTP + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id),
              ("WARC-Date", date), ("WARC-Target-URI", uri),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("WARC-Block-Digest", f"sha1:{digest(block)}"),
              ("X-Payload-Length", str(len(payload)))]
    if refers_to:
        fields += [("WARC-Refers-To", refers_to), (
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _members(archive: bytes) -> Iterator[bytearray]:
    """Decompress an archive member by member, a little input at a time."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflater, data = zlib.decompressobj(wbits=31), bytearray()
        while not inflater.eof:
            part = view[at: at + READ_BYTES]
            if not part:
                raise ValueError("archive ends inside a gzip member")
            data += inflater.decompress(part)
            at += len(part) - len(inflater.unused_data)
        yield data


def read_records(archive: bytes) -> Iterator[dict]:
    """Read an archive's records in order, framed by their content length.

    ``intact`` tells whether the block, and a response's payload, match their
    digests. Raises ValueError if a record is cut short or isn't WARC.
    """
    for data in _members(archive):
        at = 0
        while at < len(data):
            end = data.find(b"\r\n\r\n", at)
            if end < 0 or not data.startswith(b"WARC/", at):
                raise ValueError("not a WARC record")
            lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
            head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            size = int(head["content-length"])
            block = bytes(data[end + 4: end + 4 + size])
            if len(block) < size:
                raise ValueError("record is shorter than its content length")
            at = end + 4 + size + 4
            kind = head.get("warc-type")
            payload = None
            if kind == "response":
                payload = block.partition(b"\r\n\r\n")[2]
            said = {k: head.get(f"warc-{k}-digest", "").rpartition(":")[2] for k in ("block", "payload")}
            yield {
                "record_id": head.get("warc-record-id"), "record_type": kind,
                "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
                "payload_digest": said["payload"] or None,
                "payload_bytes": len(payload) if payload is not None
                else int(head["x-payload-length"]) if "x-payload-length" in head else None,
                "payload": payload,
                "intact": said["block"] in ("", digest(block)) and (
                    payload is None or said["payload"] in ("", digest(payload)))}


def _compress(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = batch.slice(at, 200).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(
                [record_bytes(r["record_id"], r["uri"] or "", r["payload"] or b"", date, r["refers_to"])
                 for r in rows], pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", *, min_revisit_bytes: int = 0,
                   records_per_archive: int = 2000) -> None:
    """Write one WARC record per row into gzip archives below ``path``.

    Of rows with equal payloads, the one with the largest id becomes a
    response and the others revisits that refer to it; payloads under
    ``min_revisit_bytes`` are always responses. A record's id is
    ``<urn:record:ID>``.

    * A null payload counts as empty, a null url as an empty one.
    * Rows that repeat an id and payload get equal records. A null id is smaller than any other.
    * An empty table writes no record.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("uri"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    # A second read of the table is cheaper than moving payloads twice.
    # The ids are saved, so that the join can split a payload that very many rows share.
    first = cut_lineage(rows.groupBy("same").agg(F.max("id").alias("first")))
    urn = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    again = ~F.col("id").eqNullSafe(F.col("first")) & (F.octet_length("payload") >= min_revisit_bytes)
    records = rows.join(first, "same").select(
        urn(F.col("id")).alias("record_id"), "uri",
        "payload", F.when(again, urn(F.col("first"))).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (records.mapInArrow(lambda b: _compress(b, date), "member binary")
     .select(F.col("member").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER)
     .option("maxRecordsPerFile", records_per_archive).text(path))


def _parse(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for archive in batch.column(0):
            for record in read_records(archive.as_buffer()):
                rows.append(record)
                size += len(record["payload"] or b"")
                if size > 1 << 24 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the gzip WARC archives below ``path``.

    Archives are read in parallel, each from start to end. Columns:
    ``record_id, record_type, target_uri, refers_to, payload_digest,
    payload_bytes, payload`` (null for revisits) and ``intact``.
    """
    ship_package(spark)
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in RECORD_SCHEMA.split(", "))])
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(lambda b: _parse(b, schema), RECORD_SCHEMA))
