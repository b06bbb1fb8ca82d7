"""Near-duplicate documents: MinHash with tensored banding, confirmed on whole shingle sets.

Locality-sensitive hashing needs many tables, and normally a fresh group of
MinHash values for each. Here two small collections of half keys are computed
instead, and every pair of a left and a right half is the key of one table:
16 + 16 halves give 256 tables for the price of 32. Two documents share a table
exactly if they agree on some left half and on some right half, so documents
whose halves are unique on either side drop out before any pair is formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.llm.components import connected_components
from storelift.llm.groups import whole_groups
from storelift.llm.storage import saved
from storelift.llm.words import mix, shingle_sets, text_slices, word_hashes, word_spans

#: MinHash values in a half key, and half keys in each of the two collections.
#: At a similarity of exactly 0.75 a pair shares a table with probability 0.9997.
HALF_WIDTH = 3
HALVES = 16
#: MinHash values that decide which pairs of a group are worth an exact comparison.
FINE_VALUES = 512
#: Rows of a group that one comparison step holds.
BLOCK = 1024

_SKETCH = "id long, n_shingles long, set_hash binary, halves array<long>"


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for row, _, raw, offsets in text_slices(texts):
        starts, ends, rows = word_spans(raw, offsets)
        yield row, shingle_sets(word_hashes(raw, starts, ends), rows, width)


def _lowest(sets: list[np.ndarray], factors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """MinHash values of non-empty sets, one row for each hash function."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.empty((len(factors), len(sets)), np.uint64)
    hashed = np.empty_like(values)
    for k, (factor, flip) in enumerate(zip(factors, flips, strict=True)):
        np.bitwise_xor(values, flip, out=hashed)
        hashed *= factor
        lowest[k] = np.minimum.reduceat(hashed, firsts)
    return lowest


def _half_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For non-empty sets, their 2 * HALVES half keys."""
    draw = np.random.Generator(np.random.PCG64(7))
    factors = draw.integers(1, 1 << 31, 2 * HALVES * HALF_WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    lowest = _lowest(sets, factors, draw.integers(1, 1 << 32, len(factors), dtype=np.uint32))
    keys = np.zeros((2 * HALVES, len(sets)), np.uint64)
    for k in range(HALF_WIDTH):
        keys = mix(keys + lowest[k::HALF_WIDTH] + np.uint64(k + 1))
    return mix(keys + np.arange(2 * HALVES, dtype=np.uint64)[:, None]).T


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a hash of the whole set and the half keys of each (id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch.column("text"), width):
                full = [k for k, s in enumerate(sets) if len(s)]
                digests: list[bytes | None] = [None] * len(sets)
                halves: list[np.ndarray | None] = [None] * len(sets)
                if full:
                    for k, keys in zip(full, _half_keys([sets[k] for k in full]), strict=True):
                        own = sets[k]
                        sums = np.array([mix(own).sum(), mix(own + np.uint64(1)).sum(), len(own)], np.uint64)
                        digests[k], halves[k] = sums.tobytes(), keys.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(halves, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_hash", "halves"],
                )

    return docs.mapInArrow(sketch, _SKETCH)


def _table_rows(sketch: DataFrame) -> DataFrame:
    """(key, id) for every table in which a document may meet another one."""
    halves = sketch.select("id", F.posexplode("halves").alias("slot", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    sides = (
        halves.join(shared, "half")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(F.col("slot") < HALVES, F.col("half"))).alias("left_halves"),
            F.collect_set(F.when(F.col("slot") >= HALVES, F.col("half"))).alias("right_halves"),
        )
    )
    return sides.select("id", "right_halves", F.explode("left_halves").alias("left_half")).select(
        "id", "left_half", F.explode(F.transform("right_halves", lambda right: F.xxhash64("left_half", right))).alias("key")
    )


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """Each document's sorted shingle hashes, and one byte of each of FINE_VALUES MinHash values."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.Generator(np.random.PCG64(11))
        factors = draw.integers(1, 1 << 31, FINE_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in batches:
            for row, sets in _sets(batch.column("text"), width):
                fine = np.zeros((len(sets), FINE_VALUES), np.uint8)
                full = [k for k, s in enumerate(sets) if len(s)]
                if full:
                    lowest = _lowest([sets[k] for k in full], factors, factors >> np.uint32(1))
                    fine[full] = (mix(lowest.T) & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(sets)),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.array([f.tobytes() for f in fine], pa.binary()),
                    ],
                    ["id", "shingles", "fine"],
                )

    return docs.mapInArrow(build, "id long, shingles binary, fine binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for k, (a, b) in enumerate(zip(batch.column("a_set"), batch.column("b_set"), strict=True)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                if 100 * min(len(one), len(other)) >= percent * max(len(one), len(other)):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    keep[k] = 100 * both >= percent * (len(one) + len(other) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
        .select("a", "b", "a_set", "b_set")
        .mapInArrow(compare, "a long, b long")
    )


def _unlinked_candidates(members: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """Pairs of similar sketches that share a left half but no component yet.

    Halves whose documents already form one component have nothing left to
    find. Other groups are compared in blocks of about BLOCK rows inside the
    tasks, and only pairs whose FINE_VALUES sketch comes within four standard
    deviations of the wanted similarity leave them, each from one group only.
    `members` has (id, left_half, component), `details` (id, fine, left_halves).
    """
    least = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / FINE_VALUES) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "meeting"):
            ids, component, side = (table.column(c).to_numpy() for c in ("id", "component", "side"))
            half, i, j = (table.column(c).to_numpy() for c in ("left_half", "i", "j"))
            fine = np.frombuffer(b"".join(table.column("fine").to_pylist()), np.uint8).reshape(-1, FINE_VALUES)
            left = np.array(table.column("left_halves").to_pylist(), np.int64).reshape(len(ids), -1)
            found: list[tuple[int, int]] = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if (component[start:end] == component[start]).all():
                    continue
                for row in range(start, end - 1):
                    apart = component[row + 1 : end] != component[row]
                    if i[row] != j[row]:
                        apart &= side[row + 1 : end] != side[row]
                    others = np.flatnonzero(apart) + row + 1
                    if len(others):
                        others = others[(fine[others] == fine[row]).mean(axis=1) >= least]
                        same = left[others] == left[row]
                        first = left[row][same.argmax(axis=1)] if len(others) else others
                        found += [(ids[row], ids[other]) for other in others[first == half[row]]]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    groups = (
        members.groupBy("left_half")
        .agg(F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("*").alias("n"))
        .where("lowest < highest")
        .select("left_half", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = members.join(groups, "left_half").withColumn("side", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meetings = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "component", "left_half", "side",
        F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
    )
    return (
        meetings.join(details, "id")
        .withColumn("meeting", F.xxhash64("left_half", "i", "j"))
        .repartition("meeting")
        .sortWithinPartitions("meeting", "id")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each document.

    Two documents are linked if their sets of `width`-word shingles have a
    Jaccard similarity of at least `percent` / 100; `component_id` is the
    smallest id reachable over links and `kept` marks that document.

    Equal sets are one node. In each table every document is first compared
    with the table's smallest id, which joins large groups of copies with few
    comparisons; documents that share a half but still lie in different
    components are then compared with one another.

    A text without words (or a null one) is linked with nothing. A null id has
    a null component and is kept. Rows that repeat an id are one document, linked
    by any of its texts. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketch = saved(sketches(docs, width))
    known = sketch.where("id is not null and n_shingles > 0")
    nodes = known.groupBy("set_hash").agg(F.min("id").alias("node"))
    copies = known.join(nodes, "set_hash").select(F.col("id").alias("a"), F.col("node").alias("b"))
    distinct = known.join(nodes, "set_hash").where("id = node").dropDuplicates(["set_hash"]).select("id", "halves")

    rows = _table_rows(distinct)
    rows = saved(rows)
    leaders = rows.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    stars = saved(rows.join(leaders, "key").where("id != a").select("a", F.col("id").alias("b")).distinct())
    candidates = rows.join(leaders, "key", "left_semi").select("id").distinct()
    sets = saved(_whole_sets(docs.join(candidates, "id", "left_semi"), width))
    links = saved(_confirmed(stars, sets, percent))

    joined = connected_components(links)
    members = (
        rows.select("id", "left_half").distinct()
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    details = sets.select("id", "fine").join(distinct.select("id", F.slice("halves", 1, HALVES).alias("left_halves")), "id")
    more = _confirmed(_unlinked_candidates(saved(members), details, percent).distinct(), sets, percent)
    components = connected_components(copies.union(joined).union(more))
    return (
        sketch.select("id", "n_shingles")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The rows of `docs`, all columns unchanged, with one document of each group of near duplicates.

    The one with the smallest id stays; of rows that repeat an id, one stays. Rows with a null id all stay.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    kept = found.where(F.col("kept") & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id")).distinct()
    repeat = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    # As one value, the columns cannot clash with those added here.
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    first = rows.join(kept, "id", "left_semi").withColumn("repeat", repeat).where("repeat = 1")
    return first.select("row.*").union(docs.where(F.col(id_column).isNull()))
