"""WARC archives as seekable Zstandard bundles.

An archive is a row of independent Zstandard frames of about a megabyte, each
with whole records, then two skippable frames: an index from record id to
frame and offset in the frame, and the seek table of the Zstandard seekable
format. One record can be read by decompressing one frame, and any Zstandard
tool unpacks the whole file.

Spark writes the files, so they can go to any store it knows: the pieces are
rows of its text sink, whose line separator is set to an empty skippable frame.
The last of these follows the seek table, which so ends eight bytes before the
end of the file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import read_table
from tidewater.session import run_path

FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 64 << 20
# Numbers of the Zstandard and seekable formats.
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
BETWEEN = struct.pack("<II", SKIPPABLE, 0)
RECORD_ID = "urn:page:{}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that refers to another record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = RECORD_ID.format("" if page_id is None else page_id)
    target = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or name)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
            ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{RECORD_ID.format(refers_to)}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def bundle(records: Iterator[tuple[str, bytes]], frame_bytes: int = FRAME_BYTES) -> Iterator[bytes]:
    """The pieces of an archive of (name, record) in order. ``BETWEEN`` belongs after each."""
    packer, index, table, frame, size = zstandard.ZstdCompressor(level=3), [], [], [], 0

    def close() -> bytes:
        data = packer.compress(b"".join(frame))
        table.append(struct.pack("<II", len(data) + len(BETWEEN), size))
        return data

    for name, record in records:
        index.append((name, len(table), size, len(record)))
        frame.append(record)
        size += len(record)
        if size >= frame_bytes:
            yield close()
            frame, size = [], 0
    if frame:
        yield close()
    names = zstandard.ZstdCompressor().compress(json.dumps(index).encode())
    yield struct.pack("<II", SKIPPABLE + 1, len(names) + 8) + names + struct.pack("<Q", len(names))
    body = b"".join(table) + struct.pack("<IBI", len(table), 0, SEEKABLE)
    yield struct.pack("<II", SEEK_TABLE, len(body)) + body


class Archive:
    """Random access to the records of one archive."""

    def __init__(self, data: bytes):
        self.data = data
        end = len(data) - len(BETWEEN)
        frames, _, magic = struct.unpack("<IBI", data[end - 9:end])
        if magic != SEEKABLE:
            raise ValueError("not a seekable archive")
        start = end - 9 - 8 * frames
        sizes = [struct.unpack_from("<II", data, start + 8 * i)[0] for i in range(frames)]
        self.starts = [0, *accumulate(sizes)]
        names_end = start - 8 - len(BETWEEN) - 8
        (names,) = struct.unpack("<Q", data[names_end:names_end + 8])
        self.index = json.loads(zstandard.ZstdDecompressor().decompress(data[names_end - names:names_end]))
        self._frame: tuple[int, bytes] = (-1, b"")

    def read(self, frame: int, offset: int, size: int) -> bytes:
        if self._frame[0] != frame:
            data = self.data[self.starts[frame]:self.starts[frame + 1]]
            self._frame = (frame, zstandard.ZstdDecompressor().decompressobj().decompress(data))
        return self._frame[1][offset:offset + size]

    def find(self, name: str) -> bytes | None:
        return next((self.read(*where) for key, *where in self.index if key == name), None)

    def __iter__(self) -> Iterator[bytes]:
        return (self.read(*where) for _, *where in self.index)


def parse_record(record: bytes) -> dict:
    """The fields of a record; a payload that is there must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(number) if (number := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
    digest, kind = fields["WARC-Payload-Digest"].partition(":")[2], fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": kind, "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, path: str, min_payload: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes one record for each row of ``pages`` (``page_id``, ``url``,
    ``html``) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one
    with the smallest id is kept whole and the others refer to it. A missing
    html is an empty payload. Pages without an id are kept whole; rows that
    repeat an id are written each. Other columns are not stored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    # At least as many as a join makes, so that it takes over this partitioning.
    n_archives = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     -(-(pages.agg(F.sum(size)).first()[0] or 0) // ARCHIVE_BYTES))
    digests = pages.where((size >= min_payload) & F.col("page_id").isNotNull()).select("page_id", digest.alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only ids and digests meet here; one digest may have most of the pages.
    revisits = (digests.join(shared.drop("n"), "digest").where("page_id <> refers_to")
                .select("page_id", "refers_to").distinct())
    records = pages.repartition(n_archives, "page_id").join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encoded():
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                    page = page_id.as_py()
                    yield RECORD_ID.format("" if page is None else page), warc_record(
                        page, url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
        for piece in bundle(encoded()):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.binary())], ["piece"])

    (records.mapInArrow(pieces, "piece binary").select(F.col("piece").cast("string"))
     .write.option("lineSep", BETWEEN.decode()).text(path))


RECORD = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
          "refers_to bigint, payload binary")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder; without ``payloads`` these are
    checked against their digests but not returned."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        schema, rows, size = pa.schema(list(zip(names, types))), [], 0
        for batch in batches:
            for content in batch.column(0):
                for record in Archive(content.as_py()):
                    row = parse_record(record)
                    row["payload"] = row["payload"] if payloads else None
                    rows.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size > FRAME_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select("content").mapInArrow(records, RECORD)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and returns what reading the archives gives."""
    path = run_path(spark, "page-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
