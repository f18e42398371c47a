"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is one file.  Records are gathered into frames of about a MiB, each
compressed apart; a table of the frames' sizes ends the file, in the skippable form that
Zstandard tools know, so any frame can be read alone and the whole file still
decompresses to plain WARC.  An index table maps each page to its bundle, its frame and
its place in that frame.

Of pages with equal contents of ``REVISIT_BYTES`` or more, the one with the largest
``page_id`` is stored as a response; the others become revisit records that name it and hold
no contents.  Only ids, digests and the ids of revisits are shuffled for that.

A task writes its bundle under a name of its own, and the index lists it only once
the task has committed, so bundles of lost or repeated tasks are never read.

A null html is an empty page; a null url leaves out the target.  Pages that share an id share
a record identifier; if theirs is the largest of equal contents, each is a response.  A page
without an id is always a response.  A record lies in one frame, however long it is.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import read, written
from snaplake.session import new_workspace

#: Equal pages from this size on are stored once.
REVISIT_BYTES = 1000
#: Records are gathered until a frame holds so many bytes.
FRAME_BYTES = 1 << 20
#: A bundle ends after so many compressed bytes.
BUNDLE_BYTES = 256 << 20

# Marks of the Zstandard seekable format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAME = "urn:page:"
INDEX = "page_id long, bundle string, frame int, start long, size long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: the response, or a revisit of the page ``refers_to``."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # Control characters and spaces would break the header apart.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f-\xa0  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_NAME}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, value in (line.split(": ", 1) for line in lines if line)}


def _page(name: str) -> int | None:
    number = name.strip("<>").removeprefix(_NAME)
    return int(number) if number else None


def parse(frame: bytes, start: int = 0) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """``(fields, length of the contents, contents)`` of the records in a frame from ``start`` on.

    The contents of a revisit are empty; their length is that of the page it stands for."""
    while start < len(frame):
        body = frame.index(b"\r\n\r\n", start) + 4
        fields = _fields(frame[start:body - 4])
        end = body + int(fields["content-length"])
        payload = frame.index(b"\r\n\r\n", body) + 4
        yield fields, int(_fields(frame[body:payload - 4])["content-length"]), frame[payload:end]
        start = end + 4


class BundleWriter:
    """Writes one bundle; ``add`` tells the frame of a record and its place there."""

    def __init__(self, files: fs.FileSystem, path: str, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes = frame_bytes
        self.path, self.out = path, files.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor()
        self.open_frame, self.length, self.frames, self.written = [], 0, [], 0

    def add(self, data: bytes) -> tuple[int, int]:
        if self.length >= self.frame_bytes:
            self._end_frame()
        place = len(self.frames), self.length
        self.open_frame.append(data)
        self.length += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.open_frame))
        self.out.write(packed)
        self.frames.append((len(packed), self.length))
        self.written += len(packed)
        self.open_frame, self.length = [], 0

    def close(self) -> None:
        if self.length:
            self._end_frame()
        sizes = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(sizes) + _FOOTER.size) + sizes
                       + _FOOTER.pack(len(self.frames), 0, _SEEKABLE))
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle, found through the table at its end."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.source = files.open_input_file(path)
        size = self.source.size()
        count, _, mark = _FOOTER.unpack(self.source.read_at(_FOOTER.size, size - _FOOTER.size))
        if mark != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.source.read_at(8 * count, size - _FOOTER.size - 8 * count)
        self.frames, at = [], 0
        for packed, length in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, length))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, length = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, at), max_output_size=length)


def _with_sources(pages: DataFrame) -> DataFrame:
    """Pages as bytes, with their digest and the page that they repeat, if any."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    slim = pages.where((F.length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    last = (slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
            .where("least < refers_to").drop("least"))
    revisits = slim.join(last, "digest").where("page_id < refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archive(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES,
                  bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to bundles in ``folder``; returns their index.

    ``folder`` is a path or URI that the driver and all executors share.  A frame ends once it holds
    ``frame_bytes``, a bundle after ``bundle_bytes`` compressed."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        bundle, rows = None, []

        def index() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                ["page_id", "bundle", "frame", "start", "size"])

        for batch in batches:
            for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                page_id, url, html, digest, refers_to = (value.as_py() for value in page)
                bundle = bundle or BundleWriter(files, f"{root}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                data = record(page_id, url, html, digest, refers_to, date)
                rows.append((page_id, bundle.path.rsplit("/", 1)[1], *bundle.add(data), len(data)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            if rows:
                yield index()
                rows = []
        if bundle:
            bundle.close()

    return written(_with_sources(pages).mapInArrow(run, INDEX), "archive-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``index`` lists.

    ``payload_bytes`` and ``payload_digest`` are those of the whole page, also for a revisit, whose
    ``html`` is null.  A response whose contents do not have the digest it names fails the job."""
    frames = index.select("bundle", "frame").distinct()
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name, reader = None, None
        for batch in batches:
            for bundle, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    name, reader = bundle, BundleReader(files, f"{root}/{bundle}")
                rows = []
                for fields, length, payload in parse(reader.frame(frame)):
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['warc-record-id']} in {bundle} is damaged")
                    source = fields.get("warc-refers-to")
                    rows.append((_page(fields["warc-record-id"]), fields.get("warc-target-uri"), length, digest, kind,
                                 source and _page(source), payload.decode() if kind == "response" else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return frames.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, html string")


def read_page(index: DataFrame, folder: str, page_id: int) -> str | None:
    """The html of one page, through the index; a revisit leads to the page it stands for."""
    found = index.where(F.col("page_id") == page_id).first()
    if found is None:
        raise KeyError(page_id)
    files, root = fs.FileSystem.from_uri(folder)
    frame = BundleReader(files, f"{root}/{found['bundle']}").frame(found["frame"])
    fields, _, payload = next(parse(frame, found["start"]))
    source = fields.get("warc-refers-to")
    return read_page(index, folder, _page(source)) if source else payload.decode()


def archived_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page of ``base_dir``, and list the records as read back from the bundles."""
    folder = folder or new_workspace(spark, "archive")
    index = write_archive(read(spark, base_dir, "pages"), folder)
    return read_archive(index, folder).drop("url", "html")
