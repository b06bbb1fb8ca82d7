"""Exact top-k inner products with a bit-sliced index.

Vectors are quantised to integers. For each block of vectors the index holds
one row per component: bitmaps of the component's first, second, third bit and
so on, over all vectors of the block. A query's inner products with the whole
block are then a weighted sum of bitmaps, added with bitwise operations for
many queries at once. Its best rows are selected from the most significant
slice of the sums downward; where more rows tie than are wanted, the smallest
ids are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelift.llm.groups import whole_groups
from storelift.llm.storage import saved

#: Vectors in a block of the index, and queries that meet a block together.
BLOCK = 4096
QUERIES = 512
_IDS = -1


def _bitmap(flags: np.ndarray) -> np.ndarray:
    """Flags (..., n) as 64-bit words, the first in the lowest bit."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(np.uint64)


def _flags(bitmap: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(bitmap).view(np.uint8), axis=-1, count=n, bitorder="little").astype(bool)


def slice_sums(slices: np.ndarray, queries: np.ndarray, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Slices of every query's inner products with a block, and what to add to each query's sums.

    `slices` is (components, bits, words) of values moved up by 2**(bits - 1),
    so that they are not negative. For a negative factor the complement of the
    value is added instead, which differs by a constant.
    """
    shift, top = 1 << (bits - 1), (1 << bits) - 1
    size, ones = np.abs(queries), np.uint64(0xFFFFFFFFFFFFFFFF)
    base = -(size * np.where(queries < 0, top - shift, shift)).sum(axis=1)
    # Bitmaps of one weight wait in pairs and are added three at a time, which keeps carries short.
    waiting: list[list[np.ndarray]] = [[] for _ in range(bits + int(size.max(initial=0)).bit_length() + len(slices).bit_length() + 2)]

    def put(place: int, bitmap: np.ndarray) -> None:
        held = waiting[place]
        held.append(bitmap)
        if len(held) == 3:
            a, b, c = held
            either = a ^ b
            waiting[place] = [either ^ c]
            put(place + 1, (a & b) | (either & c))

    for component, own in enumerate(slices):
        flip = np.where(queries[:, component] < 0, ones, np.uint64(0))[:, None]
        values = [own[k][None, :] ^ flip for k in range(bits)]
        for place in range(int(size[:, component].max(initial=0)).bit_length()):
            factor = np.where(size[:, component] >> place & 1, ones, np.uint64(0))[:, None]
            for k in range(bits):
                put(place + k, values[k] & factor)
    zero = np.zeros((len(queries), slices.shape[2]), np.uint64)
    sums, carry = [], zero
    for held in waiting:
        a, b = [*held, zero, zero][:2]
        either = a ^ b
        sums.append(either ^ carry)
        carry = (a & b) | (either & carry)
    return sums, base


def select_top(sums: list[np.ndarray], rows: np.ndarray, n: int, k: int) -> np.ndarray:
    """Flags (queries, n) of each query's `k` largest sums among `rows`; of equal ones the first count."""
    sure, open_ = np.zeros_like(rows), rows.copy()
    for bitmap in reversed(sums):
        ahead = open_ & bitmap
        count = np.bitwise_count(sure | ahead).sum(axis=1, dtype=np.int64)[:, None]
        sure = np.where(count <= k, sure | ahead, sure)
        open_ = np.where(count <= k, open_ & ~bitmap, ahead)
    chosen, ties = _flags(sure, n), _flags(open_, n)
    missing = k - chosen.sum(axis=1, keepdims=True)
    return chosen | (ties & (np.cumsum(ties, axis=1) <= missing))


def _index(values: DataFrame, bits: int) -> DataFrame:
    """(block, component, data): the slices of each component, and the block's ids as component -1."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            block, ids = table.column("block").to_numpy(), table.column("id").to_numpy()
            numbers = table.column("numbers").combine_chunks()
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                matrix = numbers.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1) + (1 << (bits - 1))
                data = [ids[start:end].astype("<i8").tobytes()]
                data += [_bitmap((column >> np.arange(bits)[:, None] & 1).astype(bool)).tobytes() for column in matrix.T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[start]] * len(data)), pa.array(range(_IDS, len(data) - 1), pa.int64()), pa.array(data, pa.binary())],
                    ["block", "component", "data"],
                )

    ordered = values.repartition("block").sortWithinPartitions("block", "id")
    return ordered.select("block", "id", "numbers").mapInArrow(pack, "block long, component long, data binary")


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the `k` largest integer inner products of each query with all other vectors.

    Components count as floor(scale * x). `is_query` is a condition on the input
    that chooses the queries. Equal scores rank by the smaller id; a query with
    fewer than `k` other vectors gets them all.

    Vectors that are null, empty, or hold null or non-finite components, and
    rows with a null id, take no part. Vectors meet only others of their length.
    Rows that repeat an id are one vector's rows and never meet each other. An
    empty table gives an empty result.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = saved(
        vectors.where(F.col(id_column).isNotNull() & finite & (F.size(vector_column) > 0)).select(
            F.col(id_column).cast("long").alias("id"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("numbers"),
        )
    )
    largest = F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers")))
    found = values.agg(largest.alias("largest"), F.count("*").alias("n"), F.count_if("is_query").alias("queries")).first()
    bits = int(found["largest"] or 0).bit_length() + 1
    blocks, groups = -(-found["n"] // BLOCK) or 1, -(-found["queries"] // QUERIES) or 1

    def place(part: Column) -> Column:
        return F.xxhash64(F.size("numbers"), part)

    index = saved(_index(values.withColumn("block", place(F.pmod(F.xxhash64("id"), F.lit(blocks)))), bits))
    nothing = F.lit(None)
    asked = (
        values.where("is_query")
        .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .select(F.xxhash64(place(F.col("part")), "group").alias("meeting"), nothing.cast("long").alias("component"), nothing.cast("binary").alias("data"), "id", "numbers")
    )
    offered = index.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).select(
        F.xxhash64("block", "group").alias("meeting"), "component", "data", nothing.cast("long").alias("id"), nothing.cast("array<long>").alias("numbers")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "meeting"):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rows = table.slice(start, end - start)
                queries = rows.column("component").null_count
                data = rows.column("data").combine_chunks()
                if not queries or queries == len(rows):
                    continue
                query_ids = rows.column("id").slice(0, queries).to_numpy()
                factors = np.array(rows.column("numbers").slice(0, queries).to_pylist(), np.int64)
                ids = np.frombuffer(data[queries].as_py(), "<i8")
                slices = np.stack([np.frombuffer(x.as_buffer(), np.uint64).reshape(bits, -1) for x in data[queries + 1 :]])
                sums, base = slice_sums(slices, factors, bits)
                chosen = select_top(sums, _bitmap(ids[None, :] != query_ids[:, None]), len(ids), k)
                query, row = np.nonzero(chosen)
                score = base[query]
                for power, bitmap in enumerate(sums):
                    score += (bitmap[query, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << power
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[row]), pa.array(score)], ["query_id", "id", "score"]
                )

    meetings = asked.union(offered).repartition("meeting").sortWithinPartitions("meeting", F.col("component").asc_nulls_first(), "id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        meetings.mapInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
