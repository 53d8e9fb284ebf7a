"""WARC archives in seekable Zstandard bundles.

Records are compressed in groups, each an independent frame. A bundle ends with a seek table in
a skippable frame, so any Zstandard tool still reads the whole file, while a reader that knows a
record's frame and its offset there decompresses only that frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import bound_text_batches, materialize
from orderflow.operators.joins import broadcast_if_small
from orderflow.sources import fs

# Numbers of the public seekable format: a skippable frame, and the mark that ends its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACE = ["file", "frame", "offset", "length"]
PLACE_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
RECORD = {"record_type": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(),
          "payload_digest": pa.string(), "payload": pa.binary()}


def open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system behind a Hadoop-style address, usable in any task, and the path in it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return arrow_fs.FileSystem.from_uri(uri)


class BundleWriter:
    """Writes records to one file and says where each went."""

    def __init__(self, uri: str, frame_bytes: int) -> None:
        store, path = open_store(uri)
        self.out, self.frame_bytes = store.open_output_stream(path, compression=None), frame_bytes
        self.sizes: list[tuple[int, int]] = []
        self.open, self.written = bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.open and len(self.open) + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.sizes), len(self.open)
        self.open += record
        return place

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(self.open)
        self.out.write(frame)
        self.sizes.append((len(frame), len(self.open)))
        self.written += len(frame)
        self.open = bytearray()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, uri: str) -> None:
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        end = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        self.starts = [0]
        for size, _ in struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count)):
            self.starts.append(self.starts[-1] + size)
        self.at, self.data = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self.at:
            raw = self.file.read_at(self.starts[frame + 1] - self.starts[frame], self.starts[frame])
            self.at, self.data = frame, zstandard.ZstdDecompressor().decompress(raw)
        return self.data[offset:offset + length]


def _lines(*fields: tuple[str, object]) -> str:
    return "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)


def record_uri(record_id) -> str:
    """A record's name: the row's id, or a random one if it has none."""
    return f"urn:record:{record_id}" if record_id is not None else f"urn:uuid:{uuid.uuid4()}"


def format_record(record_id, url: str | None, payload: bytes, date: str, refers_to=None) -> bytes:
    """A response record with an HTTP block or, if it refers to another one, a revisit record
    that repeats only the HTTP head."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload)))
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n".encode() + (payload if refers_to is None else b"")
    target = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    warc = "WARC/1.1\r\n" + _lines(
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_uri(record_id)}>"),
        ("WARC-Date", date), ("WARC-Target-URI", target or None), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", None if refers_to is None else PROFILE),
        ("WARC-Refers-To", None if refers_to is None else f"<{record_uri(refers_to)}>"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)))
    return warc.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """What a record says about its payload; a response's digest is checked."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    refers_to = warc.get("WARC-Refers-To")
    return {"record_type": warc["WARC-Type"], "refers_to": refers_to and refers_to.strip("<>").rpartition(":")[2],
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
            "payload": None if revisit else payload}


def find_revisits(pages: DataFrame, record_id: str, payload: str, min_bytes: int) -> DataFrame:
    """(id, digest, refers_to) of records whose payload that with the largest id holds, too."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    keys = materialize(pages.select(F.col(record_id).alias("id"), F.sha1(body).alias("digest"), F.length(body).alias("size"))
                       .where(F.col("size") >= min_bytes).drop("size"), "payload-digests")
    first = keys.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return keys.join(first, "digest").where("refers_to is not null and not id <=> refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write a record per row to bundles in ``folder``; returns where each is.

    Of equal payloads of at least ``min_revisit_bytes``, that with the largest id is stored and
    the others refer to it; repeated rows of that id are all stored. A null payload is empty; a
    row without an id gets a random record name and can't be referred to. Bundles are named at
    random: what a lost task left behind is in no index, and its repetition never meets it.
    """
    fs.mkdirs(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = materialize(find_revisits(pages, record_id, payload, min_revisit_bytes), "revisits")
    rows = pages.select(F.col(record_id).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body"))
    known = broadcast_if_small(revisits.withColumnRenamed("id", "r_id"))
    same = F.col("id").eqNullSafe(F.col("r_id")) & (F.sha1("body") == F.col("digest"))
    rows = rows.join(known, same, "left").select("id", "url", "refers_to", "body")
    id_type = pages.schema[record_id].dataType.simpleString()

    def write(batches):
        name, bundle = "", None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if bundle is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(name, frame_bytes)
                record = format_record(row["id"], row["url"], row["body"], date, row["refers_to"])
                places.append((name, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle = bundle.close()
            columns = [pa.array([p[k] for p in places], t) for k, t in enumerate(PLACE_TYPES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *PLACE])
        if bundle is not None:
            bundle.close()

    bound_text_batches(pages.sparkSession)
    index = rows.mapInArrow(write, f"id {id_type}, file string, frame int, offset long, length long")
    return materialize(index.withColumnRenamed("id", record_id), "record-index")


def read_records(index: DataFrame, record_id: str = "page_id", with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists: each bundle is read by one task, frame by frame."""
    def read(batches):
        name, bundle = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, bundle = row["file"], BundleReader(row["file"])
                record = parse_record(bundle.read(row["frame"], row["offset"], row["length"]))
                out.append(record if with_payload else record | {"payload": None})
            columns = [pa.array([r[k] for r in out], t) for k, t in RECORD.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *RECORD])

    bound_text_batches(index.sparkSession)
    rows = index.repartition("file").sortWithinPartitions("file", "frame", "offset").select(F.col(record_id).alias("id"), *PLACE)
    id_type = index.schema[record_id].dataType.simpleString()
    found = rows.mapInArrow(read, f"id {id_type}, record_type string, refers_to string, payload_bytes long, "
                                  "payload_digest string, payload binary")
    return found.withColumn("refers_to", F.col("refers_to").cast(id_type)).withColumnRenamed("id", record_id)
