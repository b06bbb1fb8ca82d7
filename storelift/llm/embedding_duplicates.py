"""Near-duplicate embeddings: random-hyperplane tables, exact cosines, connected components.

The signs of a vector's products with random hyperplanes form one key per
table, and similar vectors agree on a key far more often than others. The number
of hyperplanes follows the number of vectors, so that a key is shared by some
hundred of them, and the number of tables follows from the share of links that
may be missed. Each pair is counted in the first table where it meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.llm.components import connected_components
from storelift.llm.groups import whole_groups
from storelift.llm.storage import saved

#: Vectors that share a key, on average.
SHARED = 256
#: Vectors on either side of one comparison; larger groups are compared block by block.
BLOCK = 1024
#: Share of the pairs at exactly the wanted cosine that may go unseen.
MISSED = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def tables_for(vectors: int, cosine: float) -> tuple[int, int]:
    """(hyperplanes in a key, tables)."""
    planes = max(1, round(math.log2(max(vectors, 2) / SHARED)))
    agree = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(MISSED) / math.log(1 - agree)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of `n` rows is connected to by the pairs (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(meetings: DataFrame, cosine: float) -> DataFrame:
    """(node, n_links, root) for each vector of a group that is linked to another one there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "meeting"):
            node, size, slot, side, i, j = (table.column(c).to_numpy() for c in ("node", "size", "slot", "side", "i", "j"))
            vectors, keys = _matrix(table.column("vector")), _matrix(table.column("keys"))
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            out = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rows = np.arange(start, end)
                one, other = rows[side[rows] == i[start]], rows[side[rows] == j[start]]
                a, b = np.nonzero(vectors[one] @ vectors[other].T >= cosine)
                a, b = one[a], other[b]
                if i[start] == j[start]:
                    a, b = a[a < b], b[a < b]
                if len(a):
                    first = (keys[a] == keys[b]).argmax(axis=1) == slot[start]
                    counts = np.bincount(a[first] - start, size[b[first]], end - start)
                    counts += np.bincount(b[first] - start, size[a[first]], end - start)
                    root = _components(end - start, a - start, b - start)
                    linked = np.unique(np.concatenate([a, b])) - start
                    out.append((node[start + linked], counts[linked].astype(np.int64), node[start + root[linked]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["node", "n_links", "root"])

    return meetings.mapInArrow(compare, "node long, n_links long, root long")


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, seed: int = 0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id, kept) for each vector.

    Vectors are linked if their cosine is at least `cosine`; `n_links` counts
    the others linked directly, `component_id` is the smallest id reachable and
    `kept` marks that vector. Equal vectors are one node with a size. Only links
    confirmed in double precision count.

    Vectors that are null, zero, or hold null or non-finite components have no
    links. Vectors of different lengths are never linked. A null id takes part
    but names no component unless all of it lack one; then its rows are kept.
    Repeated ids are vectors of their own. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    nodes = rows.where(usable(F.col("vector"))).groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("size"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()))
    planes, tables = tables_for(nodes.count(), cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                hyperplanes = np.random.default_rng([seed, int(length)]).standard_normal((int(length), tables * planes))
                above = (_matrix(part.column("vector")) @ hyperplanes > 0).reshape(-1, tables, planes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(list((above @ powers).astype(np.int64)), pa.list_(pa.int64()))], ["node", "keys"]
                )

    keys = saved(nodes.select("node", "vector").mapInArrow(sign, "node long, keys array<long>"))
    signed = nodes.join(keys, "node").withColumn("length", F.size("vector"))
    places = signed.select("node", "length", F.posexplode("keys").alias("slot", "key"))
    groups = (
        places.groupBy("length", "slot", "key").agg(F.count("*").alias("n")).where("n > 1")
        .select("length", "slot", "key", F.ceil(F.col("n") / BLOCK).cast("long").alias("blocks"))
    )
    meetings = (
        places.join(groups, ["length", "slot", "key"])
        .withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("side", "other"))
        .withColumn("j", F.greatest("side", "other"))
        .select("node", F.col("slot").cast("long").alias("slot"), "side", "i", "j", F.xxhash64("length", "slot", "key", "i", "j").alias("meeting"))
        .join(signed.select("node", "size", "vector", "keys"), "node")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )
    links = saved(_links(meetings, cosine))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        nodes.select("node", "vector", "size", "least").join(counts, "node", "left").join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    known = named.join(names, "component").select(
        "vector", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("size") - 1).alias("n_links")
    )
    result = rows.where(usable(F.col("vector"))).join(known, "vector").select("id", "n_links", "component_id")
    rest = rows.where(~usable(F.col("vector"))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return result.union(rest).select(
        F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")
    )
