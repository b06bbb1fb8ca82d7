"""Exact top-k ranking of documents for many queries, with an upper bound for each document.

A term's impact in a document grows with its count and shrinks with the
document's length. Every document folds the impacts of all its terms into a
short sketch: each term is hashed to a coordinate, which keeps the largest
impact there. A query looks up the coordinates of its terms, so the weighted sum
is at least the document's score. Documents are then scored exactly in descending
order of that bound, until no bound reaches the k-th best score found.

Two passes read the texts: one counts, one ranks. Neither moves a text between
machines, and each task returns at most k rows for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from storelift.llm.words import range_hashes, text_slices, word_spans

#: Coordinates of a document's sketch.
WIDTH = 1024
#: Queries that are answered in the same two passes over the documents.
TOGETHER = 2000
#: Documents whose sketches are in memory at once.
_ROWS = 2048
#: Bits of a term's hash that tell terms apart in a sketch; two that agree only raise the bound.
_SKETCH_BITS = 40
_NULL_ID = np.iinfo(np.int64).max

_byte = np.arange(256)
#: Bytes of terms stay: ASCII letters and digits and whatever is not ASCII. All others separate them.
_TERM_BYTES = np.where(
    (_byte >= 0x80) | ((_byte >= 48) & (_byte < 58)) | ((_byte >= 65) & (_byte < 91)) | ((_byte >= 97) & (_byte < 123)), _byte, 0x20
).astype(np.uint8)


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, a hash for each term, index of each row's first term) for runs of rows."""
    for row, end, raw, offsets in text_slices(texts):
        starts, ends, rows = word_spans(_TERM_BYTES[raw], offsets)
        yield row, end, range_hashes(raw)(starts, ends), rows


@dataclass(frozen=True)
class Queries:
    """The distinct terms of some queries, and for each query the places of its own among them."""

    terms: np.ndarray
    own: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        sets = []
        for _, _, hashes, rows in text_terms(pa.array(texts, pa.string())):
            sets += [np.unique(hashes[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
        terms = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        return cls(terms, [np.searchsorted(terms, own) for own in sets])

    def counts(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each row holds a query term: sorted keys `row * len(terms) + term`, and the counts."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        likely = np.zeros(1 << 16, bool)
        likely[self.terms & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
        term = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        same = self.terms[term] == hashes[at]
        row = np.searchsorted(rows, at[same], "right") - 1
        return np.unique(row * len(self.terms) + term[same], return_counts=True)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, their terms with repeats, and a weight for each query term."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def length_norm(self, terms: np.ndarray) -> np.ndarray:
        """Part of the impact's denominator that grows with a document's number of terms."""
        return 8 * (10 + (90 * terms * self.n_docs) // self.n_terms)


def _impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * count) // (1000 * count + norm)


def term_statistics(docs: DataFrame, text_column: str, queries: Queries) -> Statistics:
    """Counts over all documents. One number for each query term reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs, n_terms = np.zeros(len(queries.terms), np.int64), 0, 0
        for batch in batches:
            for _, _, hashes, rows in text_terms(batch.column(0)):
                keys, _ = queries.counts(hashes, rows)
                if len(keys):
                    found += np.bincount(keys % len(found), minlength=len(found))
                n_docs += int(np.count_nonzero(np.diff(rows)))
                n_terms += len(hashes)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": [-1, -2, *some.tolist()], "n": [n_docs, n_terms, *found[some].tolist()]})

    partial = docs.select(F.col(text_column).cast("string")).mapInArrow(count, "term long, n long")
    totals = {r.term: r.n for r in partial.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs = totals.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(queries.terms))]
    return Statistics(n_docs, totals.get(-2, 0), np.array(weights, np.int64))


def sketches(hashes: np.ndarray, rows: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """For each row, the largest impact of a term at every coordinate."""
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    keys = np.sort((row << np.uint64(_SKETCH_BITS)) | (hashes & np.uint64((1 << _SKETCH_BITS) - 1)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    row = (keys[first] >> np.uint64(_SKETCH_BITS)).astype(np.int64)
    out = np.zeros((len(rows) - 1) * WIDTH, np.float32)
    np.maximum.at(out, row * WIDTH + _coordinate(keys[first]), _impact(count, norm[row]).astype(np.float32))
    return out.reshape(-1, WIDTH)


def _coordinate(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WIDTH)).astype(np.int64)


class _Ranking:
    """The best documents of one task for every query, kept exact as more documents arrive."""

    def __init__(self, queries: Queries, statistics: Statistics, k: int) -> None:
        self.queries, self.statistics, self.k = queries, statistics, k
        self.lookup = np.zeros((WIDTH, len(queries.own)), np.float32)
        for q, own in enumerate(queries.own):
            np.add.at(self.lookup[:, q], _coordinate(queries.terms[own]), statistics.weights[own].astype(np.float32))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.own]
        #: A document needs this score to enter; only scores above 0 count.
        self.needed = np.ones(len(queries.own))

    def add(self, ids: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> None:
        norm = self.statistics.length_norm(np.diff(rows))
        keys, counts = self.queries.counts(hashes, rows)
        # Sums of 32-bit floats may end a little low; a bound must not.
        bounds = (sketches(hashes, rows, norm) @ self.lookup).astype(np.float64) * (1 + 1e-4) + 1
        for q in np.flatnonzero((bounds >= self.needed).any(axis=0)).tolist():
            able = np.flatnonzero(bounds[:, q] >= self.needed[q])
            able = able[np.argsort(-bounds[able, q], kind="stable")]
            size = 2 * self.k
            while len(able) and bounds[able[0], q] >= self.needed[q]:
                self._score(q, able[:size], ids, norm, keys, counts)
                able, size = able[size:], 2 * size

    def _score(self, q: int, able: np.ndarray, ids: np.ndarray, norm: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> None:
        """Score some documents exactly and keep the best."""
        own = self.queries.own[q]
        wanted = able[:, None] * len(self.queries.terms) + own
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        count = np.where(keys[at] == wanted, counts[at], 0) if len(keys) else np.zeros(wanted.shape, np.int64)
        scores = (self.statistics.weights[own] * _impact(count, norm[able][:, None])).sum(axis=1)
        some = scores > 0
        scores = np.append(self.best[q][0], scores[some])
        ids = np.append(self.best[q][1], ids[able[some]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[q] = scores[order], ids[order]
        if len(order) == self.k:
            self.needed[q] = max(1, scores[order[-1]])

    def result(self) -> pa.RecordBatch:
        number = np.repeat(np.arange(len(self.best)), [len(ids) for _, ids in self.best])
        scores = np.concatenate([s for s, _ in self.best])
        ids = np.concatenate([i for _, i in self.best])
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == _NULL_ID), pa.array(scores)], ["number", "doc_id", "score"])


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The k best documents for each query: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and non-ASCII signs, with A-Z folded. A
    query term counts once, by its rarity and its impact. Equal scores go to the
    smaller id, null ids last. Only documents with a score above 0 are returned,
    so a null or empty text, an empty table or a query without terms gives no
    row. Repeated documents are ranked one by one, repeated queries are answered
    one by one. Other columns are ignored.

    Queries are answered `TOGETHER` at a time; only those are in memory at once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    wanted = queries.select(F.col(query_id_column).alias("item_id"), F.col(query_text_column).cast("string").alias("text"))
    parts = [_search(texts, list(rows), wanted.schema["item_id"], k) for rows in batched(wanted.toLocalIterator(), TOGETHER)]
    empty = spark.createDataFrame([], "rank int, doc_id long, score long").select(
        F.lit(None).cast(wanted.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score"
    )
    return reduce(DataFrame.unionByName, [part for part in parts if part is not None] or [empty])


def _search(docs: DataFrame, rows: list[Row], item_field, k: int) -> DataFrame | None:
    queries = Queries.of([r.text for r in rows])
    statistics = term_statistics(docs, "text", queries)
    if not statistics.n_terms:
        return None

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(queries, statistics, k)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NULL_ID).to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), _ROWS):
                for row, end, hashes, places in text_terms(batch.column("text").slice(at, _ROWS)):
                    ranking.add(ids[at + row : at + end], hashes, places)
        yield ranking.result()

    found = docs.mapInArrow(rank, "number long, doc_id long, score long")
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame(
        [(n, r.item_id) for n, r in enumerate(rows)], f"number long, item_id {item_field.dataType.simpleString()}"
    )
    # At most TOGETHER rows.
    return ranked.join(F.broadcast(items), "number").select("item_id", "rank", "doc_id", "score")
