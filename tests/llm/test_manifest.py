"""Merkle manifests against trees that plain Python builds. All texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from storelift.llm.manifest import folded_root, row_digest, siblings_digest, write_manifest

DOCS = "doc_id long, source string, text string, place int, tree string, digest long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(digests):
    """The root, and for each leaf its runs of siblings from the leaf up: (left, right)."""
    paths, level, place = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for leaf, k in enumerate(place):
            run = level[k - k % 16 : k - k % 16 + 16]
            paths[leaf].append((run[: k % 16], run[k % 16 + 1 :]))
        level, place = [sha(*level[k : k + 16]) for k in range(0, len(level), 16)], [k // 16 for k in place]
    return level[0], paths


def brute_force(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(value, row[:3]))))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[s])]) for s in ordered]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for source, (subroot, paths), top in zip(ordered, trees, tops, strict=True):
        for (known, doc_id, leaf), path in zip(sorted(groups[source]), paths, strict=True):
            others = [d for left, right in path + top for d in left + right]
            out.append((doc_id if known else None, leaf, subroot, root, sha(*others)))
    return sorted(out, key=str)


def many(n, source, start=0):
    return [(start + k, source, f"Text {k} é", 1, "x", 2) for k in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        many(1, "a"),
        many(17, None),
        many(600, "a") + many(16, "B", 1000) + many(1, "", 2000) + many(5, None, 3000) + many(257, "é", 4000),
        [r for k in range(40) for r in many(1 + k % 3, f"s{k}", 10 * k)],
        many(40, "a") + many(3, "a") * 20 + [(None, "a", None, None, None, None)] * 3 + [(7, "a", "other", 1, "y", 1)],
    ],
    ids=["one", "null group", "sizes", "many groups", "repeated"],
)
def test_proofs_match_a_plain_tree(spark, rows):
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).repartition(7).withColumn("leaf", row_digest("doc_id", "source", "text"))
    manifest = write_manifest(docs, "source", "doc_id", "leaf")
    proofs = manifest.proofs().select(
        "row.doc_id", "row.leaf", "subroot", F.lit(manifest.root), siblings_digest(F.col("path")),
        folded_root(F.col("row.leaf"), F.col("path")).alias("folded"), folded_root(F.sha2(F.lit("x"), 256), F.col("path")).alias("wrong"),
    ).collect()
    assert sorted([tuple(p)[:5] for p in proofs], key=str) == brute_force(rows)
    assert all(p.folded == manifest.root != p.wrong for p in proofs)


def test_some_leaves_can_be_asked_for(spark):
    docs = spark.createDataFrame(many(300, "a") + many(20, "b", 500), DOCS).withColumn("leaf", row_digest("doc_id"))
    manifest = write_manifest(docs, "source", "doc_id", "leaf")
    some = manifest.proofs(manifest.leaves.where(F.col("row.doc_id").isin(0, 299, 510))).select("row.doc_id", folded_root(F.col("row.leaf"), F.col("path")))
    assert sorted(map(tuple, some.collect())) == [(k, manifest.root) for k in (0, 299, 510)]


def test_empty_dataset(spark):
    docs = spark.createDataFrame([], DOCS).withColumn("leaf", row_digest("doc_id"))
    manifest = write_manifest(docs, "source", "doc_id", "leaf")
    assert manifest.root is None and manifest.proofs().collect() == []
