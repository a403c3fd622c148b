"""Web pages in WARC archives made of independent Zstandard frames.

An archive is a row of frames of about one megabyte, each holding whole
records, and a seek table in a final frame that other decoders skip. An index
maps every record to its archive, frame and place in the frame, so one record
costs one small range read. Pages whose payload was stored before become
revisit records without a payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.session import run_folder

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
#: Shorter payloads are always stored: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
LEVEL = 3

#: The seekable format: a skippable frame whose last nine bytes are frame count, flags and magic number.
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER, ENTRY = "<IBI", "<II"

INDEX = "record_id string, archive string, frame int, frame_start long, frame_bytes long, start long, length long"


def record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC 1.1 response record, or a revisit record where ``refers_to`` names another."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = [f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head]).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Headers, payload length as served, and stored payload of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        head = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        stop = start + int(head["Content-Length"])
        body = data.index(b"\r\n\r\n", start) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[start:body])[1])
        yield head, length, data[body:stop]
        at = stop + 4


class ArchiveWriter:
    """Writes records to one archive; every full frame is flushed, so memory stays at one frame."""

    def __init__(self, folder: str, frame_bytes: int = FRAME_BYTES):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.out = store.open_output_stream(f"{path}/{self.uri.rpartition('/')[2]}", compression=None)
        self.frame_bytes, self.frame, self.held, self.entries, self.written = frame_bytes, [], 0, [], 0

    def add(self, record_id: str, data: bytes) -> Iterator[tuple]:
        """Takes a record; yields index rows of the frame that it fills, if any."""
        self.frame.append((record_id, data))
        self.held += len(data)
        if self.held >= self.frame_bytes:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if not self.frame:
            return
        packed = zstandard.ZstdCompressor(level=LEVEL).compress(b"".join(d for _, d in self.frame))
        self.out.write(packed)
        at = 0
        for record_id, data in self.frame:
            yield record_id, self.uri, len(self.entries), self.written, len(packed), at, len(data)
            at += len(data)
        self.entries.append((len(packed), self.held))
        self.written += len(packed)
        self.frame, self.held = [], 0

    def close(self) -> Iterator[tuple]:
        yield from self.flush()
        table = b"".join(struct.pack(ENTRY, *e) for e in self.entries) + struct.pack(FOOTER, len(self.entries), 0, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def read_frames(uri: str) -> Iterator[bytes]:
    """The frames of an archive one by one, found through its seek table."""
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        size = file.size()
        tail, row = struct.calcsize(FOOTER), struct.calcsize(ENTRY)
        count, _, magic = struct.unpack(FOOTER, file.read_at(tail, size - tail))
        if magic != SEEK_MAGIC:
            raise ValueError(f"no seek table in {uri}")
        table = file.read_at(row * count, size - tail - row * count)
        at = 0
        for packed, plain in struct.iter_unpack(ENTRY, table):
            yield zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), max_output_size=plain)
            at += packed


def read_record(entry) -> tuple[dict[str, str], int, bytes]:
    """One record by its index row, with one range read."""
    store, path = pyarrow.fs.FileSystem.from_uri(entry["archive"])
    with store.open_input_file(path) as file:
        frame = zstandard.ZstdDecompressor().decompressobj().decompress(
            file.read_at(entry["frame_bytes"], entry["frame_start"]))
    return next(parse_records(frame[entry["start"]:entry["start"] + entry["length"]]))


def record_name(page_id: int | None) -> str:
    return f"urn:x-page:{'' if page_id is None else page_id}"


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives ``pages`` (page_id, url, html) under ``folder``; returns the index.

    Of equal payloads of at least 100 bytes the one with the smallest page_id
    is stored and the others refer to it. Null html is an empty payload, a
    null url an empty address. A page without an id is a revisit where a page
    with one has the payload, and stored otherwise. Repeated rows of the
    stored page are stored again. The index is a written table: archives of
    failed attempts are not in it.
    """
    ship_by_value()
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "warc")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    stored = (rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and stored_id is not null").drop("n"))
    target = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id")).alias("refers_to")
    linked = rows.join(stored, "digest", "left").select("page_id", "url", "html", "digest", target)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in INDEX.split(", ")]

        def index(entries: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c) for c in zip(*entries)]
            columns[2] = columns[2].cast(pa.int32())
            return pa.RecordBatch.from_arrays(columns, names=names)

        writer = None
        for batch in batches:
            entries = []
            for page_id, url, text, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or ArchiveWriter(f"{folder}/archives")
                name = record_name(page_id)
                entries += writer.add(name, record(name, url, text.encode("utf-8", "replace"), digest,
                                                   None if refers_to is None else record_name(refers_to), date))
                if writer.written >= ARCHIVE_BYTES:
                    entries += writer.close()
                    writer = None
            if entries:
                yield index(entries)
        if writer:
            entries = list(writer.close())
            if entries:
                yield index(entries)

    linked.mapInArrow(archive, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives in an index, with the digest of its stored payload checked.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to
    and url. A payload that does not match its digest raises an error.
    """
    ship_by_value()

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                for frame in read_frames(uri):
                    rows = []
                    for head, length, payload in parse_records(frame):
                        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        kind = head["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {head['WARC-Record-ID']} in {uri}")
                        rows.append((page(head["WARC-Record-ID"]), length, digest, kind,
                                     page(head.get("WARC-Refers-To")), head["WARC-Target-URI"]))
                    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])

    # A stated number of partitions: names are tiny, and Spark would merge them into one task.
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    archives = index.select("archive").distinct().repartition(n, "archive")
    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                     "refers_to long, url string")
