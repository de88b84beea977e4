"""WARC archives of web pages: one gzip member per record, written by Spark and read back in sequence.

Archives go through Spark's text writer, so they can lie in any store that Spark writes to, and lost
tasks are repeated without traces. That writer ends each value with a separator. A gzip member
ends with the high byte of its record's length, which is zero below 16 MiB: the zero byte is left to
the writer as its separator. After a longer record the separator is zero padding, which readers of
gzip files skip.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Repeats of shorter payloads are stored again in full.
LEAST_REVISIT_BYTES = 1000
#: Records of one archive file at most.
FILE_RECORDS = 2000
_READ_BYTES = 1 << 16


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The record id of a page; ``page_of`` turns it back."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if page_id is None else page_id % (1 << 64))}>"


def page_of(record: str | None) -> int | None:
    number = uuid.UUID(record.strip("<>")).int if record else 1 << 64
    return None if number >> 64 else number - (number >> 63 << 64)


def record_member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: the HTTP response, or only its head if it revisits page ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    fields["WARC-Payload-Digest"] = _digest(payload)
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(refers_to)
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Writes a record for each row of ``pages`` (``page_id, url, html``) to new archive files in ``path``.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads with at least
    ``LEAST_REVISIT_BYTES``, the one with the largest page_id is stored as a response (so are rows that repeat
    this id) and the others revisit it. Payloads whose pages all lack an id are stored in full.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    stored_in = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(F.coalesce("page_id", F.col("response") - 1) < F.col("response"), F.col("response"))
    records = rows.join(stored_in, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [record_member(*(x.as_py() for x in row), stamp) for row in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array([m.removesuffix(b"\0") for m in found], pa.binary())], ["member"])

    written = records.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
    written.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "none").text(path)


class _Members(io.RawIOBase):
    """The decompressed content of the gzip members of a file, one after another."""

    def __init__(self, source: BinaryIO):
        self.source, self.rest, self.member = source, b"", None

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while True:
            if self.member is None or self.member.eof:
                self.rest = (self.member.unused_data if self.member else self.rest).lstrip(b"\0")
                self.member = None
            data = self.rest or self.source.read(_READ_BYTES)
            if not data:
                if self.member:
                    raise EOFError("the archive ends within a gzip member")
                return 0
            if self.member is None:
                self.rest = data.lstrip(b"\0")
                if not self.rest:
                    continue
                self.member, data = zlib.decompressobj(31), self.rest
            out = self.member.decompress(data, len(into))
            self.rest = self.member.unconsumed_tail
            if out:
                into[: len(out)] = out
                return len(out)


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, in file order.

    Blocks are framed by their Content-Length. A wrong digest or a record that is cut off is an error.
    """
    stream = io.BufferedReader(_Members(source), _READ_BYTES)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        if fields.get("warc-block-digest", digest := _digest(block)) != digest:
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with its digests verified.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` (SHA-1 in hex) and
    ``payload``, which is null for a revisit; size and digest are those of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in read_records(io.BytesIO(content.as_buffer())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    whole = fields["warc-type"] != "revisit"
                    if whole and _digest(payload) != fields["warc-payload-digest"]:
                        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                    size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                    sha1 = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((
                        page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                        page_of(fields.get("warc-refers-to")), size, sha1, payload if whole else None))
                    held += len(payload)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
