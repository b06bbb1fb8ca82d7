"""A Merkle manifest of a dataset: one digest stands for all rows, and short proofs show that a row belongs.

Each row is a leaf. The leaves of a group (such as a source) form a tree in the
order of their ids: every 16 neighbours are hashed together, level by level. The
groups' roots form one more tree in the same way. The manifest is a folder of
records that lead from a digest to its children's digests.

Proofs are found from the root down. The digits of a leaf's place, in base 16,
choose the child at every level, and the children that are not chosen join the
path. Leaves below the same node share the path down to it, so it is looked up
once for all of them. Reversed, a path leads from the leaf back to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.llm.storage import new_folder, saved

_BITS = 4
_RECORD = "tree string, place long, digest string, children array<string>"
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a row's values, each as its length in bytes, a colon and the value, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joint_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with `place`, their position from 0 within `tree` in the given order.

    The rows are sorted across all partitions, so a tree of any size is numbered
    in parallel: each partition only has to know how many rows of a tree lie before it.
    """
    placed = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")
    )
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    shifts = parts.select("tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(shifts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def _records(spark: SparkSession, folder: str, height: int) -> DataFrame:
    return spark.read.schema(_RECORD).parquet(f"{folder}/{height}")


#: A run with one member and no neighbours: the member was the root already.
_FINISHED = "place = 0 AND size(children) = 1"


def _grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write the records of all trees; each tree's root and height, and the greatest height."""
    spark, level, roots, height = leaves.sparkSession, leaves, [], 0
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = level.groupBy("tree", F.shiftright("place", _BITS).alias("place")).agg(members["digest"].alias("children"))
        runs.select("tree", "place", _joint_digest(F.col("children")).alias("digest"), "children").write.parquet(f"{folder}/{height + 1}")
        written = _records(spark, folder, height + 1)
        roots.append(written.where(_FINISHED).select("tree", F.lit(height).alias("height"), F.col("children")[0].alias("digest")))
        level = written.where(f"NOT ({_FINISHED})")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, roots), height
        height += 1


def _with_children(nodes: DataFrame, folder: str, height: int) -> DataFrame:
    """Nodes with the children of those that have the given height; equal digests have one record."""
    records = _records(nodes.sparkSession, folder, height).where(f"NOT ({_FINISHED})").select(F.col("digest").alias("_found"), "children")
    found = (F.col("digest") == F.col("_found")) & (F.col("height") == height)
    return nodes.join(records.dropDuplicates(["_found"]), found, "left").drop("_found")


def _others(children: Column, chosen: Column) -> Column:
    """The children to the left and to the right of the chosen one."""
    left, right = F.slice(children, F.lit(1), chosen), F.slice(children, chosen + 2, F.lit(1 << _BITS))
    return F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))


def _descend(nodes: DataFrame, folder: str, top: int, bottom: int) -> DataFrame:
    """From nodes with a `path` from the root to all nodes below them at height `bottom`, or lower where a tree is."""
    for height in range(top, bottom, -1):
        below = _with_children(nodes, folder, height)
        kept = [c for c in nodes.columns if c not in ("place", "height", "digest", "path")]
        below = below.select(
            *kept, "place", "height", "path", "children", F.posexplode(F.coalesce("children", F.array("digest"))).alias("_digit", "digest")
        )
        opened = F.col("children").isNotNull()
        nodes = below.select(
            *kept,
            F.when(opened, F.shiftleft("place", _BITS) + F.col("_digit")).otherwise(F.col("place")).alias("place"),
            F.when(opened, F.lit(height - 1)).otherwise(F.col("height")).alias("height"),
            "digest",
            F.when(opened, F.concat("path", _others(F.col("children"), F.col("_digit")))).otherwise(F.col("path")).alias("path"),
        )
    return nodes


@dataclass(frozen=True)
class Manifest:
    """Where the records lie, and what is needed to find a leaf among them.

    `root` is None for an empty dataset. `groups` has a row for each group: tree,
    subroot, height, and its path from the root. `leaves` has a row for each leaf:
    tree, place, and `row` with the columns given.
    """

    folder: str
    root: str | None
    height: int
    groups: DataFrame
    leaves: DataFrame

    def proofs(self, requests: DataFrame | None = None) -> DataFrame:
        """(row, subroot, path) for some of `leaves`, each at most once; for all of them by default.

        `path` has a step for each level from the leaf to the root: the joined
        digests to the left and to the right of the node that leads to the leaf.
        """
        starts = self.groups.select("tree", F.lit(0).cast("long").alias("place"), "height", F.col("subroot").alias("digest"), "subroot", "path")
        runs = _with_children(_descend(starts, f"{self.folder}/groups", self.height, 1), f"{self.folder}/groups", 1)
        # At most 16 leaves to a run.
        asked = (self.leaves if requests is None else requests).groupBy("tree", F.shiftright("place", _BITS).alias("place"))
        asked = asked.agg(F.collect_list(F.struct("place", "row")).alias("asked"))
        found = runs.select("tree", "place", "subroot", "path", "children").join(asked, ["tree", "place"])
        found = found.select("subroot", "path", "children", F.explode("asked").alias("leaf"))
        digit = F.col("leaf.place").bitwiseAND(F.lit((1 << _BITS) - 1)).cast("int")
        down = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", _others(F.col("children"), digit)))
        return found.select("leaf.row", "subroot", F.reverse(down).alias("path"))


def siblings_digest(path: Column) -> Column:
    """One digest for all digests in a path."""
    return _joint_digest(F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path; the dataset holds the leaf if it is the manifest's."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def write_manifest(rows: DataFrame, group: str, key: str, digest: str, folder: str | None = None) -> Manifest:
    """Write the manifest of rows that have a digest each, by default into a new shared folder.

    Groups are ordered by their UTF-8 bytes, a null group first. Leaves are
    ordered by `key`, null keys first, and equal keys by digest; repeated rows are
    leaves of their own. An empty table has no root and no proofs.
    """
    folder = folder or new_folder(rows.sparkSession, "manifest")
    # A null group sorts before all others, also before the empty text.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")), "key", "digest")
    roots, height = _grow(leaves.select("tree", "place", "digest"), f"{folder}/groups")

    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("height").alias("group_height"), "digest")
    groups = saved(_numbered(groups, "group"))
    tops, top_height = _grow(groups.select("tree", "place", "digest"), f"{folder}/root")
    start = tops.select(F.lit(0).cast("long").alias("place"), "height", "digest", F.array().cast(_PATH).alias("path"))
    paths = _descend(start, f"{folder}/root", top_height, 0).select("place", "path")
    found = groups.join(paths, "place").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("group_height").alias("height"), "path"
    )
    root = tops.first()
    return Manifest(folder, root and root.digest, height, saved(found), leaves.select("tree", "place", "row"))
