"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then each node's smaller neighbours do.
    Both keep the components and shorten every path; the number of edges never
    grows, and rounds follow the logarithm of the longest path. An edge with a
    null end or from a node to itself joins nothing.
    """
    links = saved(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and a != b")
        .distinct()
    )
    mark = _mark(links)
    while mark[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        root = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (
            both.where("other > node")
            .join(root, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = saved(small.union(smallest.select("high", F.col("root").alias("low"))).distinct())
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _mark(links: DataFrame) -> tuple[int, int]:
    """Changes whenever the set of links does."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
    return row[0], row[1]
