"""Web archives (WARC 1.1): one gzip member per record, repeated pages as revisit records.

Archives are written and read by Spark's own file sources, so they can lie in any store that Spark
reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import slices, utf8

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16
_ROW = 4 << 20  # compressed bytes that are written as one row


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record: a response with its payload, or a revisit that names the record that has it."""
    http = _HTTP % len(payload)
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)),
        ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
        ("WARC-Profile", refers_to and _REVISIT),
        ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: for a payload of at least ``min_bytes`` that several rows have, the largest
    of their ids, null in that row itself and in all other rows. Null ids are never referred to."""
    digest = F.when(F.octet_length(payload_col) >= min_bytes, F.sha1(F.col(payload_col).cast("binary")))
    named = pages.withColumn("_digest", digest)
    held = named.where("_digest is not null").groupBy("_digest").agg(F.max(id_col).alias("_holder"), F.count(F.lit(1)).alias("_rows"))
    joined = named.join(held.where("_rows > 1").drop("_rows"), "_digest", "left")
    own = F.col("_holder").eqNullSafe(F.col(id_col))
    return joined.withColumn("refers_to", F.when(~own, F.col("_holder"))).drop("_digest", "_holder")


def write_archives(records: DataFrame, path: str, date: str, archive_bytes: int = 64 << 20) -> None:
    """Write rows of ``record_id``, ``uri``, ``payload`` (text) and ``refers_to`` (a record id, or null
    for a response) as archives in the new folder ``path``.

    A null payload is empty. ``date`` is the capture time in ISO 8601. One archive is read as a
    whole later, so it is closed once it has ``archive_bytes``; only a record that is larger by
    itself makes a larger archive.
    """

    def members(batches):
        # Rows of a few MiB each, so that a number of rows limits an archive's bytes. A large record
        # has rows of its own.
        out, held = [], 0
        for batch in batches:
            for part in slices(batch, "payload"):
                rows = zip(*(part.column(n).to_pylist() for n in ("record_id", "uri", "refers_to")), utf8(part, "payload"))
                for record_id, uri, refers_to, payload in rows:
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(build_record(record_id, uri, date, payload, refers_to)) + packer.flush()
                    if out and held + len(member) > _ROW:
                        yield row(out)
                        out, held = [], 0
                    out.append(member)
                    held += len(member)
        if out:
            yield row(out)

    def row(out):
        # The writer ends each row with a zero byte. A member of under 16 MiB has one as its last
        # byte; after a larger one it is padding, which gzip readers skip.
        return pa.RecordBatch.from_arrays([pa.array([b"".join(out).removesuffix(b"\0")], pa.binary())], ["members"])

    rows = records.select("record_id", "uri", "refers_to", "payload").mapInArrow(members, "members binary")
    written = rows.select(F.col("members").cast("string")).write.option("lineSep", "\0")
    written.option("maxRecordsPerFile", max(1, archive_bytes // _ROW)).text(path)


def read_members(data: bytes | pa.Buffer) -> Iterator[bytes]:
    """Decompress an archive's gzip members one after the other, a chunk at a time."""
    view, at = memoryview(data).cast("B"), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        unpacker, out = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = view[at : at + _CHUNK]
            if not chunk:
                raise ValueError("the archive ends within a record")
            out.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        yield b"".join(out)


def parse_record(record: bytes) -> dict:
    """Split a record by its stated length and check its digests."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    size = int(fields["content-length"])
    block, end = rest[:size], rest[size:]
    if not version.startswith("WARC/") or not gap or len(block) != size or end != b"\r\n\r\n":
        raise ValueError("a record's length is not the stated one")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    if fields.get("warc-block-digest", _digest(block)) != _digest(block) or not revisit and fields["warc-payload-digest"] != _digest(payload):
        raise ValueError(f"a digest of record {fields['warc-record-id']} doesn't match")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if revisit else payload,
        "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
        "payload_digest": base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex(),
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    ``payload`` is null for a revisit; ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are always
    those of the full payload. A cut off record, a wrong length or a wrong digest is an error.
    """
    schema = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(x.split()[1], pa.string())) for n, x in zip(names, schema.split(", "))])

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for member in read_members(content.as_buffer()):
                    rows.append(parse_record(member))
                    held += len(member)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)
