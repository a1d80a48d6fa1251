"""Zstandard web archives: written from pages, read back record by record.

An archive is one file of zstandard frames.  A skippable frame at its start
holds the dictionary that all records were compressed with; each record is a
frame of its own, so a reader can start at any of them.  A record is a WARC/1.1
header, an HTTP header and the payload.  A payload that was stored before is
not stored again: its record is a ``revisit`` that names the first one.

Archives are written by Spark's text writer: every line is one frame, and the
separator between lines is an empty skippable frame, which readers pass over.
Any storage that Spark can write to will do, and a task that fails leaves
nothing behind.

A null payload is empty.  The page with the smallest id keeps the payload; a
null id is larger than any other.  Repeated rows of that page keep it too.  An
empty table makes archives without records.  Pages with other columns are
accepted; only ``page_id``, ``url`` and ``html`` are archived.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from .tables import read, staged

#: Magic number of the skippable frame that holds a dictionary, and of a frame.
DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
#: An empty skippable frame; plain ASCII, so it can separate lines.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
#: Bytes of payload that a dictionary is trained on, and its size.
TRAIN_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url or '')}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """Frames of one archive: the dictionary, then one frame per record.

    The dictionary is trained on the first records; when they are too few or
    too uniform for that, the archive does without and starts with a record.
    """
    first, held = [], 0
    for r in records:
        first.append(r)
        held += len(r)
        if held >= TRAIN_BYTES:
            break
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:128 << 10] for r in first]) if len(first) >= 8 else None
    except zstandard.ZstdError:
        pass
    if dictionary:
        data = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True, write_content_size=True)
    for r in first:
        yield packer.compress(r)
    for r in records:
        yield packer.compress(r)


def records(archive: bytes) -> Iterator[dict]:
    """Decode an archive frame by frame and check every record.

    Raises ``ValueError`` for a damaged frame, a missing header or a length that
    does not agree with the record.
    """
    at, view, dictionary = 0, memoryview(archive), None
    unpacker = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"cut-off frame at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if at + 8 + size > len(view):
                raise ValueError(f"cut-off frame at byte {at}")
            if magic == DICTIONARY_MAGIC and at == 0:
                data = bytes(view[8:8 + size])
                if data[:4] == struct.pack("<I", FRAME_MAGIC):  # a dictionary may itself be compressed
                    data = zstandard.ZstdDecompressor().decompress(data)
                dictionary = zstandard.ZstdCompressionDict(data)
                unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ValueError(f"no frame at byte {at}")
        frame = unpacker.decompressobj()
        out, start = [], at
        while not frame.eof:
            if at >= len(view):
                raise ValueError(f"cut-off frame at byte {start}")
            chunk = view[at:at + (64 << 10)]
            try:
                out.append(frame.decompress(chunk))
            except zstandard.ZstdError as e:
                raise ValueError(f"damaged frame at byte {start}: {e}") from e
            at += len(chunk)
        at -= len(frame.unused_data)
        yield parsed(b"".join(out))


def parsed(raw: bytes) -> dict:
    """Split and check one record."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or not lines[0].startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    missing = {"warc-type", "warc-record-id", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {sorted(missing)}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("Content-Length does not match the record")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        if size and int(size[1]) != len(payload):
            raise ValueError("HTTP length does not match the payload")
        if digest and digest != payload_digest(payload):
            raise ValueError("payload does not match its digest")
    number = lambda name: int(m[1]) if (m := re.search(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload": payload if fields["warc-type"] == "response" else None,
            "payload_bytes": int(size[1]) if size else len(payload), "payload_digest": digest or payload_digest(payload),
            "refers_to": number("warc-refers-to")}


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Archive ``pages`` as files under ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with
    the smallest id holds the payload, the others refer to it.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("digest", F.sha1("payload"))
    first = staged(page.where(F.length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 AND holder IS NOT NULL").select("digest", "holder"), "first-payloads")
    # Only repeated payloads are in ``first``; a hot one is split by adaptive execution.
    page = page.join(first, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN NOT page_id <=> holder THEN holder END"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(r["page_id"], r["url"], r["payload"], payload_digest(r["payload"]), r["refers_to"])
                for b in batches for part in range(0, b.num_rows, 64) for r in b.slice(part, 64).to_pylist())
        for frame in frames(rows):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    packed = page.select("page_id", "url", "payload", "refers_to").mapInArrow(archive, "frame binary")
    packed.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, payloads of revisits null."""
    schema = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to long")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for content in batch.column("content"):
                held = []
                for r in records(content.as_py()):
                    held.append(r)
                    if len(held) == 256:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held = []
                yield pa.RecordBatch.from_pylist(held, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of ``folder`` and describe the records read back."""
    path = job_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
