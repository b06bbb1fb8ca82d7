"""Web pages in WARC archives: compressed records, references instead of repeated payloads, and splittable reading.

Every record is a gzip member of its own, so a reader can start at any record.
A task that reads part of a file only sees bytes that look like the beginning
of a member, and such bytes also occur inside payloads. Each task therefore
emits, for every place where a record can be read, where the chain of its
successors leaves the task's part of the file. Only the chain from the file's
first byte is real; pointer jumping finds where it enters each part, in
logarithmically many steps, and the parts are read from there.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.llm.storage import new_folder, saved, spread

MEMBER = b"\x1f\x8b\x08"
#: Bytes of a file that one task searches for records.
SPLIT = 16 << 20
_CHUNK = 1 << 20
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """One compressed record; without a payload it refers to the page that has the same one."""
    fields = [
        ("WARC-Type", "revisit" if payload is None else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Payload-Length", str(size)),
        ("Content-Type", "text/html"),
        ("Content-Length", str(len(payload or b""))),
    ]
    if payload is None:
        fields.insert(2, ("WARC-Refers-To", f"<urn:page:{refers_to}>"))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + (payload or b"") + b"\r\n\r\n") + packer.flush()


def _read_member(source: pa.NativeFile, start: int) -> tuple[int, bytes] | None:
    """(offset after the member, its content), or None if no whole WARC record begins at `start`."""
    source.seek(start)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        data = source.read(1 << 16 if not parts else _CHUNK)
        if not data:
            return None
        start += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/1."[: len(parts[0])]):
            return None
    content = b"".join(parts)
    return (start - len(unpacker.unused_data), content) if content.startswith(b"WARC/1.") else None


def _parse(content: bytes) -> tuple[int | None, str, str, int | None, str, int]:
    """The record's fields; a payload's length and digest are taken from its bytes."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page, refers = (fields.get(k, "")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])]
        digest, size = payload_digest(payload), len(payload)
    return int(page) if page else None, fields["WARC-Target-URI"], fields["WARC-Type"], int(refers) if refers else None, digest, size


def write_warc(pages: DataFrame, folder: str, least_revisit: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one record per page into `folder`; (path, size) of each file.

    Of pages with equal payloads of at least `least_revisit` bytes, that with the
    largest id is a response and the others are revisits that refer to it;
    smaller payloads are always responses. A null page has an empty payload.
    Rows with a null id refer to others but nothing refers to them, unless all
    copies lack an id: then each is a response. Repeated rows of the id that is
    the response are responses too. An empty table gives no files.

    A repeated task writes a file of another name; only counted attempts are listed.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
    )
    payload = F.encode("html", "UTF-8")
    copies = (
        rows.select("id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
        .where(F.col("size") >= least_revisit)
        .groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n"))
        .where("n > 1 and response is not null").select("digest", "response")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, size, path = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for page_id, url, html, response in zip(*(batch.column(c) for c in ("id", "url", "html", "response")), strict=True):
                if sink is None:
                    system, local = fs.FileSystem.from_uri(folder)
                    system.create_dir(local, recursive=True)
                    sink = system.open_output_stream(f"{local}/{os.path.basename(path)}", compression=None)
                content, page_id, response = html.as_py().encode(), page_id.as_py(), response.as_py()
                revisit = response is not None and response != page_id
                data = record_bytes(
                    page_id, url.as_py(), payload_digest(content), len(content), None if revisit else content, response
                )
                sink.write(data)
                size += len(data)
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    joined = rows.withColumn("digest", F.sha1(payload)).join(copies, "digest", "left").select("id", "url", "html", "response")
    return saved(joined.mapInArrow(write, "path string, size long"))


def _candidates(files: DataFrame) -> DataFrame:
    """(path, start, next): every place in the files where a record can be read, with where its chain leaves the task's part.

    Successors in the same part are followed at once; a chain that breaks off there has no row.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, low in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "low")), strict=True):
                system, local = fs.FileSystem.from_uri(path)
                after: dict[int, int] = {}
                with system.open_input_file(local) as source:
                    for at in range(low, low + SPLIT, _CHUNK):
                        source.seek(at)
                        data = source.read(_CHUNK + len(MEMBER) - 1)
                        found = data.find(MEMBER)
                        while found >= 0:
                            if record := _read_member(source, at + found):
                                after[at + found] = record[0]
                            found = data.find(MEMBER, found + 1)
                for start in sorted(after, reverse=True):
                    if after[start] < low + SPLIT and after[start] != size:
                        after[start] = after.get(after[start], -1)
                places = [(s, n) for s, n in after.items() if n >= 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(places), pa.string()), *(pa.array([p[k] for p in places], pa.int64()) for k in (0, 1))],
                    ["path", "start", "next"],
                )

    splits = files.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(SPLIT)))).select("path", "size", "low")
    return spread(splits, "path", "low").mapInArrow(search, "path string, start long, next long")


def chained(records: DataFrame) -> DataFrame:
    """The rows of (path, start, next, ...) that can be reached from the start of their file.

    The reached records double in number of steps each round: every round adds
    the targets of the reached records' pointers, then lets each pointer skip as
    far again. Files whose chain ends early lose only what lies behind the gap.
    """
    places = records.select("path", "start")
    jumps = records.select("path", "start", F.col("next").alias("target"))
    reached = saved(places.where("start = 0"))
    count = reached.count()
    while True:
        ahead = reached.join(jumps, ["path", "start"]).select("path", F.col("target").alias("start"))
        reached = saved(reached.union(ahead.join(places, ["path", "start"], "left_semi")).distinct())
        before, count = count, reached.count()
        if count == before:
            return records.join(reached, ["path", "start"], "left_semi")
        onward = jumps.select("path", F.col("start").alias("target"), F.col("target").alias("further"))
        jumps = saved(jumps.join(onward, ["path", "target"]).select("path", "start", F.col("further").alias("target")))


def read_warc(files: DataFrame) -> DataFrame:
    """The records of the files (path, size), each read once, whatever bytes their payloads hold."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, local = fs.FileSystem.from_uri(path)
                end, rows = (start // SPLIT + 1) * SPLIT, []
                with system.open_input_file(local) as source:
                    while start < end and (record := _read_member(source, start)):
                        start = record[0]
                        rows.append(_parse(record[1]))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in _RECORD.split(", ")]
    return spread(chained(saved(_candidates(files))).select("path", "start"), "path", "start").mapInArrow(read, _RECORD)


def archive_pages(pages: DataFrame, **options: str | int) -> DataFrame:
    """Write pages into new archives in the shared folder and read every record back."""
    return read_warc(write_warc(pages, new_folder(pages.sparkSession, "warc"), **options))
