"""Token ids of documents in compact binary files with random access.

A file holds the ids of consecutive documents in blocks of BLOCK ids, each in
patched frame-of-reference form: the block's minimum is subtracted, the
differences are packed at a bit width that fits a percentile of them, and the
ids that need more bits keep their upper part in a list of exceptions.

Layout, little-endian throughout:

    magic "TOKPFOR1"
    blocks: minimum u32, number of ids u16, bit width u8, unused u8, exceptions u16, unused u16,
            packed lower bits, exception positions u16 each, exception upper bits u32 each
    footer: start of each block u64, id of each document i64 (the lowest value: null), ids of each document i64
    number of blocks u64, of documents u64, of ids u64, magic
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.llm.storage import new_folder, saved, spread
from storelift.llm.token_ids import token_ids
from storelift.llm.words import text_slices

MAGIC = b"TOKPFOR1"
BLOCK = 4096
#: Shares of a block's ids that the packed width may be made to fit; the one that gives the smallest block wins.
PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.98, 1.0)
_HEAD = struct.Struct("<IHBxHxx")
_TAIL = struct.Struct("<QQQ8s")
_NULL_ID = -(1 << 63)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most BLOCK unsigned 32-bit ids."""
    lowest = int(ids.min())
    rest = ids - np.uint32(lowest)
    ordered = np.sort(rest)
    widths = {int(ordered[max(0, int(np.ceil(share * len(rest))) - 1)]).bit_length() for share in PERCENTILES}
    over = {w: len(rest) - int(np.searchsorted(ordered, 1 << w, "left")) for w in widths}
    width = min(widths, key=lambda w: (len(rest) * w + 48 * over[w], w))
    far = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    size = 16 if width <= 16 else 32
    bits = np.unpackbits(rest.astype(f"<u{size // 8}").view(np.uint8), bitorder="little").reshape(-1, size)[:, :width]
    return b"".join(
        [
            _HEAD.pack(lowest, len(ids), width, len(far)),
            np.packbits(bits, bitorder="little").tobytes(),
            far.astype("<u2").tobytes(),
            (rest[far] >> np.uint32(width)).astype("<u4").tobytes() if len(far) else b"",
        ]
    )


def unpack_block(data: bytes | memoryview) -> np.ndarray:
    """The ids of one block."""
    lowest, count, width, exceptions = _HEAD.unpack_from(data)
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, _HEAD.size)
    bits = np.zeros((count, 16 if width <= 16 else 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    rest = np.packbits(bits, bitorder="little").view(f"<u{bits.shape[1] // 8}").astype(np.uint32)
    if exceptions:
        where = np.frombuffer(data, "<u2", exceptions, _HEAD.size + size)
        rest[where] |= np.frombuffer(data, "<u4", exceptions, _HEAD.size + size + 2 * exceptions) << np.uint32(width)
    return rest + np.uint32(lowest)


class TokenFileWriter:
    """Appends documents to one file; holds less than a block of ids."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self._sink, self._at, self._held = sink, len(MAGIC), np.zeros(0, np.uint32)
        self._starts: list[int] = []
        self._ids: list[int] = []
        self._lengths: list[int] = []
        sink.write(MAGIC)

    def append(self, doc_ids: list[int | None], tokens: list[np.ndarray]) -> None:
        self._ids += [_NULL_ID if i is None else i for i in doc_ids]
        self._lengths += map(len, tokens)
        self._held = np.concatenate([self._held, *tokens])
        whole = len(self._held) // BLOCK * BLOCK
        for k in range(0, whole, BLOCK):
            self._write(self._held[k : k + BLOCK])
        self._held = self._held[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        data = pack_block(ids)
        self._starts.append(self._at)
        self._at += len(data)
        self._sink.write(data)

    def close(self) -> int:
        """Finish the file; the number of its ids."""
        if len(self._held):
            self._write(self._held)
        total = sum(self._lengths)
        for values, kind in ((self._starts, "<u8"), (self._ids, "<i8"), (self._lengths, "<i8")):
            self._sink.write(np.array(values, kind).tobytes())
        self._sink.write(_TAIL.pack(len(self._starts), len(self._ids), total, MAGIC))
        self._sink.close()
        return total


class TokenFile:
    """Random access to the ids in a file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, size = source, source.size()
        source.seek(size - _TAIL.size)
        blocks, docs, self.n_ids, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token file, or cut short")
        self._end = size - _TAIL.size - 8 * (blocks + 2 * docs)
        source.seek(self._end)
        footer = source.read(8 * (blocks + 2 * docs))
        self._starts = np.append(np.frombuffer(footer, "<u8", blocks), np.uint64(self._end)).astype(np.int64)
        self.doc_ids = [None if i == _NULL_ID else i for i in np.frombuffer(footer, "<i8", docs, 8 * blocks).tolist()]
        self.lengths = np.frombuffer(footer, "<i8", docs, 8 * (blocks + docs))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from `start` up to `end`, counted from the file's first; reads only their blocks."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        self._source.seek(int(self._starts[first]))
        data = self._source.read(int(self._starts[last] - self._starts[first]))
        at = self._starts[first:last] - self._starts[first]
        blocks = [unpack_block(memoryview(data)[k:]) for k in at.tolist()]
        return np.concatenate(blocks)[start - first * BLOCK : end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, about 64 blocks in memory at a time."""
        at, low, high, held = 0, 0, 0, np.zeros(0, np.uint32)
        for doc_id, length in zip(self.doc_ids, self.lengths.tolist(), strict=True):
            if at + length > high:
                low, high = at, min(self.n_ids, max(at + length, at + 64 * BLOCK))
                held = self.ids(low, high)
            yield doc_id, held[at - low : at - low + length]
            at += length


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode whole texts into token files in `folder`, in ascending order of the id; one row for each file.

    Returns part (order of the files), path, n_docs and n_ids. `end_id` follows
    every document. A null text is an empty one; null ids come first; rows that
    repeat an id stay, in the order of their texts. Other columns are ignored.
    An empty table gives no files.

    A task that is repeated writes a file of another name, and only the file of
    the attempt that counted is listed, so a lost executor leaves no wrong rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = token_ids(tokenizer), None
        part, count, path = TaskContext.get().partitionId(), 0, f"{folder}/{uuid.uuid4().hex}.tokens"
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids = batch.column("id")
            for row, stop, *_ in text_slices(batch.column("text")):
                if writer is None:
                    system, local = fs.FileSystem.from_uri(folder)
                    system.create_dir(local, recursive=True)
                    writer = TokenFileWriter(system.open_output_stream(f"{local}/{os.path.basename(path)}", compression=None))
                tokens = encoder.encode(batch.column("text").slice(row, stop - row).to_pylist())
                writer.append(ids.slice(row, stop - row).to_pylist(), [np.append(t, end) for t in tokens])
                count += stop - row
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [count], "n_ids": [writer.close()]})

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    return saved(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, tokens) from the files that `write_token_files` lists.

    `start` counts the ids of all documents before; `tokens` are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, local = fs.FileSystem.from_uri(path)
                with system.open_input_file(local) as source:
                    held: list[tuple[int | None, int, bytes]] = []
                    size = 0
                    for doc_id, ids in TokenFile(source).documents():
                        held.append((doc_id, start, ids.astype("<u4").tobytes()))
                        start += len(ids)
                        size += len(ids)
                        if size > 1 << 20:
                            yield _documents(held)
                            held, size = [], 0
                    yield _documents(held)

    # One row for each file, so a single ordered window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    return spread(placed, "path").mapInArrow(read, "doc_id long, start long, tokens binary")


def _documents(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"]
    )


def encode_documents(docs: DataFrame, tokenizer: str, **columns: str) -> DataFrame:
    """Write token files into a new shared folder and read every document back."""
    return read_token_files(write_token_files(docs, new_folder(docs.sparkSession, "tokens"), tokenizer, **columns))
