"""WARC archives in seekable Zstandard bundles.

A bundle is one file. Records are grouped into frames that decompress on their
own. After them come two skippable frames, which plain Zstandard readers pass over:
an index from record ids to frame and offset, and the seek table with the
size of each frame. Files are written and read through Spark, so that they can
live in any store that Spark reaches. Its text writer ends every row with a line feed;
a skippable frame of one byte takes that in.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.llm.common import checkpointed, join_frequent
from coursepulse.session import table_path

FRAME_BYTES = 1 << 20
#: Records in a bundle before compression, but for a last one that is longer; readers hold one bundle at a time.
BUNDLE_BYTES = 1 << 28
#: Payloads from this size on are stored once.
LEAST_SHARED = 1000

# magic numbers of skippable frames and of the seek table's end
_LINE_END = struct.pack("<II", 0x184D2A50, 1)
_INDEX, _SEEK, _SEEK_END = 0x184D2A51, 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One WARC record: a response, or a revisit of the record `refers_to` without the payload."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{name}")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def bundle(records: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The rows of one bundle from records and their ids; the file has a line feed after each row."""
    sizes, index, held, at = [], [], [], 0

    def frame() -> bytes:
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(held)) + _LINE_END
        sizes.append((len(data) + 1, at))
        return data

    for name, data in records:
        if at and at + len(data) > FRAME_BYTES:
            yield frame()
            held, at = [], 0
        index.append((-1 if name is None else name, len(sizes), at, len(data)))
        held.append(data)
        at += len(data)
    if held:
        yield frame()
    if index:
        entries = np.array(index, "<i8").tobytes()
        table = np.array(sizes, "<u4").tobytes() + struct.pack("<IBI", len(sizes), 0, _SEEK_END)
        yield (struct.pack("<II", _INDEX, len(entries)) + entries
               + struct.pack("<II", _SEEK, len(table)) + table + _LINE_END)


class BundleReader:
    """Random access to the records of a bundle's bytes."""

    def __init__(self, content: bytes):
        end = len(content) - len(_LINE_END) - 1
        frames, _, magic = struct.unpack_from("<IBI", content, end - 9)
        if magic != _SEEK_END:
            raise ValueError("not a bundle: it has no seek table")
        table = end - 9 - 8 * frames
        self.content = content
        self.sizes = np.frombuffer(content, "<u4", 2 * frames, table).reshape(-1, 2).astype("int64")
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]
        first = int(self.sizes[:, 0].sum())
        #: page id (-1: none), frame, offset in the frame and length of each record
        self.index = np.frombuffer(content, "<i8", (table - 8 - first - 8) // 8, first + 8).reshape(-1, 4)

    def records(self, ids: set[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
        """Id and bytes of the records with the given ids, or of all; only their frames are decompressed."""
        held, data = -1, b""
        for name, frame, at, length in self.index.tolist():
            if ids is None or name in ids:
                if frame != held:
                    start, (size, whole) = self.starts[frame], self.sizes[frame]
                    held, data = frame, zstandard.ZstdDecompressor().decompress(self.content[start:start + size], int(whole))
                yield (None if name == -1 else name), data[at:at + length]


def parsed(data: bytes) -> dict:
    """Fields of a record; the size and digest of a revisit are those of the payload it stands for."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": (base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit
                           else hashlib.sha1(payload).hexdigest()),
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
    }


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per row of `pages` into bundles in the new folder `path`.

    Of equal payloads of at least LEAST_SHARED bytes, the one with the largest id
    is stored; the others are revisits of it. A null html is an empty payload, a null
    url is replaced by the record's id, and rows without an id are stored whole. Rows
    that repeat the largest id are stored whole each. Other columns are ignored. Every
    task writes as many bundles as its records need; no rows give no bundles.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    # null below the size from which payloads are shared
    rows = rows.withColumn("digest", F.when(F.length("payload") >= LEAST_SHARED, F.sha2("payload", 256)))
    shared = checkpointed(rows.filter("digest is not null").groupBy("digest")
                          .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[tuple[int | None, bytes]]:
            for pdf in batches:
                for name, url, payload, to in pdf.itertuples(index=False):
                    name, to = (None if x is None else int(x) for x in (name, to))
                    yield name, record(name, url, bytes(payload), date, None if name is None or name == to else to)

        stream, number = records(), 0

        def next_bundle(entry: tuple[int | None, bytes]) -> Iterator[tuple[int | None, bytes]]:
            size = 0
            while entry:
                yield entry
                size += len(entry[1])
                entry = next(stream, None) if size < BUNDLE_BYTES else None

        while first := next(stream, None):
            for at, data in enumerate(bundle(next_bundle(first))):
                yield pd.DataFrame({"bundle": [number], "at": [at], "value": [data]})
            number += 1

    (join_frequent(rows, shared, ["digest"], "n", "page_id")
     # ids as text, as pandas would make floats of columns with nulls
     .select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
     .mapInPandas(build, "bundle long, at long, value binary").sortWithinPartitions("bundle", "at")
     .select("bundle", F.col("value").cast("string"))
     .write.partitionBy("bundle").option("compression", "none").option("lineSep", "\n").text(path))


def read_archives(spark: SparkSession, path: str, ids: Iterable[int] | None = None, payloads: bool = True) -> DataFrame:
    """The records in the bundles of `path`, all or those with the given ids.

    Columns: page_id, record_type, url, payload_bytes, payload_digest (SHA-1, hex),
    refers_to, and payload unless it isn't wanted; it is null for revisits.
    """
    wanted = None if ids is None else set(ids)
    columns = ["page_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", *["payload"] * payloads]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                held = []
                for name, data in BundleReader(bytes(content)).records(wanted):
                    held.append({"page_id": name, **parsed(data)})
                    if len(held) == 1000:
                        yield _typed(held, columns)
                        held = []
                if held:
                    yield _typed(held, columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(read, "page_id long, record_type string, url string, payload_bytes long, "
                                   "payload_digest string, refers_to long" + ", payload binary" * payloads)


def _typed(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def new_archive_path(spark: SparkSession) -> str:
    """A folder that does not exist yet, under the shared work folder."""
    return table_path(spark, "corpus", f"archive-{uuid.uuid4().hex}")
