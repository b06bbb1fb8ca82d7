"""Language-model scores of whole texts: word counts of the corpus over a subword lattice.

The lattice of a word has an arc for each piece of an existing vocabulary, and
one for the whole word if it was seen in training. The word's probability is the
sum over all paths. Whole words share their discounted relative frequency; the
rest of the probability goes to paths through pieces, whose weights are learned
by expectation maximisation.

Words travel as 64-bit hashes. A chunk of documents sends each distinct word
once, cut into hash ranges that are summed over all chunks, and gets the
corpus-wide counts back; no task holds the vocabulary of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.llm.groups import whole_groups
from storelift.llm.lattice import PieceVocabulary, expected_pieces, log_probabilities, word_parts
from storelift.llm.storage import saved
from storelift.llm.words import text_slices, word_hashes, word_spans

#: Bytes of text whose distinct words are sent together, and of text per hash range.
CHUNK = 16 << 20
RANGE = 256 << 20
_SEGMENTED_TOGETHER = 1 << 19
#: Words from which piece weights are learned in one step, and steps that each task takes on its first ones beforehand.
_LEARNED_TOGETHER, _FIRST_ROUNDS = 10_000, 3
#: What each piece's count begins with, so that none is impossible.
_SMOOTHING = 0.1


@dataclass
class _Chunk:
    """The words of some rows: distinct hashes in order, each token's place among them, and the bytes of each word."""

    first: int
    rows: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each distinct word occurs in the chosen rows."""
        inside = np.repeat(chosen, np.diff(self.rows))
        return np.bincount(self.places[inside], minlength=len(self.hashes))


def _chunks(texts: pa.Array) -> Iterator[_Chunk]:
    for first, end, raw, offsets in text_slices(texts, CHUNK):
        hashes, starts, ends, rows = [], [], [], [np.zeros(1, np.int64)]
        for _, _, part, own in text_slices(texts.slice(first, end - first)):
            base = offsets[sum(map(len, rows)) - 1]
            a, b, words = word_spans(part, own)
            hashes.append(word_hashes(part, a, b))
            starts.append(a + base)
            ends.append(b + base)
            rows.append(words[1:] + rows[-1][-1])
        distinct, one, places = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        a, b = np.concatenate(starts)[one], np.concatenate(ends)[one]
        stops = np.cumsum(b - a + 1)
        begins = stops - (b - a + 1)
        spelled = raw[np.arange(stops[-1] if len(stops) else 0) + np.repeat(a - 1 - begins, b - a + 1)]
        spelled = np.where((spelled >= 65) & (spelled <= 90), spelled + 32, spelled).astype(np.uint8)
        spelled[begins] = 32
        yield _Chunk(first, np.concatenate(rows), distinct, places, spelled, begins, stops)


def learn_pieces(training: DataFrame, vocabulary: str) -> np.ndarray:
    """Logarithm of the probability of each piece, from how often it is expected in all segmentations of the training words (text).

    A chunk's words count once each, whatever their frequency: the lattice has to
    foretell unseen words, and those are like rare words. Each task begins with even
    weights, settles them on its first words, and improves them as it goes on; the
    expected counts of all tasks add up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceVocabulary(vocabulary)
        total, scores = np.full(pieces.size, _SMOOTHING), None
        for batch in batches:
            for chunk in _chunks(batch.column("text")):
                starts, ends = word_parts(chunk.starts, chunk.ends)
                for k in range(0, len(starts), _LEARNED_TOGETHER):
                    a, b = starts[k : k + _LEARNED_TOGETHER], ends[k : k + _LEARNED_TOGETHER]
                    words = chunk.raw[a[0] : b[-1]], a - a[0], b - a[0]
                    if scores is None:
                        scores = np.full(pieces.size, -math.log(pieces.size))
                        for _ in range(_FIRST_ROUNDS):
                            scores = _log_shares(expected_pieces(pieces, scores, *words) + _SMOOTHING)
                    total += expected_pieces(pieces, scores, *words)
                    scores = _log_shares(total)
        used = np.flatnonzero(total > _SMOOTHING)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used] - _SMOOTHING)], ["piece", "n"])

    # One row per piece of the vocabulary at most.
    counted = training.select("text").mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    total = np.full(PieceVocabulary(vocabulary).size, _SMOOTHING)
    for row in counted:
        total[row["piece"]] += row["n"]
    return _log_shares(total)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum())


def _corpus_rows(docs: DataFrame, vocabulary: str, scores: np.ndarray, ranges: int) -> DataFrame:
    """Per document its tokens as places among its chunk's words; per chunk and hash range the words themselves."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chunk_id = PieceVocabulary(vocabulary), TaskContext.get().partitionId() << 32
        for batch in batches:
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for chunk in _chunks(batch.column("text")):
                n, chunk_id = len(chunk.rows) - 1, chunk_id + 1
                places = np.ascontiguousarray(chunk.places.astype("<u4")).view(np.uint8).reshape(-1, 4)[:, :3]
                for k in range(0, n, 1000):
                    end = min(n, k + 1000)
                    spans = zip(chunk.rows[k:end].tolist(), chunk.rows[k + 1 : end + 1].tolist(), strict=True)
                    yield _rows(
                        chunk_id, end - k,
                        id=batch.column("id").slice(chunk.first + k, end - k),
                        held_out=pa.array(held_out[chunk.first + k : chunk.first + end]),
                        words=pa.array([places[a:b].tobytes() for a, b in spans], pa.binary()),
                    )
                lattice, start = np.zeros(len(chunk.hashes), "<f4"), 0
                while start < len(lattice):
                    end = max(start + 1, int(np.searchsorted(chunk.ends, chunk.starts[start] + _SEGMENTED_TOGETHER)))
                    low, high = chunk.starts[start], chunk.ends[end - 1]
                    lattice[start:end] = log_probabilities(
                        pieces, shared.value, chunk.raw[low:high], chunk.starts[start:end] - low, chunk.ends[start:end] - low
                    )
                    start = end
                times = chunk.counts(~held_out[chunk.first : chunk.first + n]).astype("<u4")
                part = ((chunk.hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]) if len(part) else np.zeros(1, np.int64)
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
                yield _rows(
                    chunk_id, len(spans),
                    part=pa.array(part[cuts[:-1]]) if spans else pa.array([], pa.int64()),
                    words=pa.array([chunk.hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                    times=pa.array([times[a:b].tobytes() for a, b in spans], pa.binary()),
                    lattice=pa.array([lattice[a:b].tobytes() for a, b in spans], pa.binary()),
                )

    return docs.mapInArrow(encode, ", ".join(f"{name} {kind}" for name, (kind, _) in _COLUMNS.items()))


_COLUMNS = {
    "chunk": ("long", pa.int64()), "part": ("long", pa.int64()), "id": ("long", pa.int64()), "held_out": ("boolean", pa.bool_()),
    "words": ("binary", pa.binary()), "times": ("binary", pa.binary()), "lattice": ("binary", pa.binary()),
}


def _rows(chunk: int, n: int, **columns: pa.Array) -> pa.RecordBatch:
    columns["chunk"] = pa.array(np.full(n, chunk))
    return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, kind)) for c, (_, kind) in _COLUMNS.items()], list(_COLUMNS))


def _totals(words: DataFrame) -> DataFrame:
    """Corpus-wide training counts for every chunk's words, and on one row of each hash range its sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rows = table.slice(start, end - start)
                hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("words")]
                times = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in rows.column("times")])
                _, places = np.unique(np.concatenate(hashes), return_inverse=True)
                total = np.bincount(places, times).astype("<i8")
                own = np.split(total[places], np.cumsum([len(h) for h in hashes])[:-1])
                sums = [total.sum(), (total > 0).sum(), (total == 1).sum(), (total == 2).sum()]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("chunk").combine_chunks(), rows.column("part").combine_chunks(),
                        pa.array([x.tobytes() for x in own], pa.binary()), rows.column("lattice").combine_chunks(),
                        *(pa.array([int(s)] + [0] * (len(own) - 1), pa.int64()) for s in sums),
                    ],
                    ["chunk", "part", "times", "lattice", "tokens", "distinct", "once", "twice"],
                )

    ordered = words.select("chunk", "part", "words", "times", "lattice").repartition("part").sortWithinPartitions("part", "chunk")
    return ordered.mapInArrow(
        add, "chunk long, part long, times binary, lattice binary, tokens long, distinct long, once long, twice long"
    )


def language_scores(docs: DataFrame, held_out: Column, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each document.

    Tokens are the words of a text with A-Z lower-cased and one end. The model
    learns from documents where the condition `held_out` is not true.
    `base_score` is the logarithm (to base 10) of the text's probability by word
    counts with one added to each, `score` that by discounted counts and the
    subword lattice over the pieces of the file `vocabulary`.

    A null text is an empty one and has only its end. Null and repeated ids are
    scored row by row; other columns are ignored; an empty table gives an empty
    result. Without training documents, words have their lattice probability.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).cast("string").alias("text"),
    )
    found = rows.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if(~F.col("held_out")).alias("ends")).first()
    ends, ranges = found["ends"], max(200, (found["bytes"] or 0) // RANGE)
    corpus = saved(_corpus_rows(rows, vocabulary, learn_pieces(rows.where("not held_out"), vocabulary), ranges))
    totals = saved(_totals(corpus.where("part is not null")))
    sums = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "distinct", "once", "twice"))).first()
    tokens, distinct = sums["tokens"] + ends, sums["distinct"] + (ends > 0)
    discount = sums["once"] / (sums["once"] + 2 * sums["twice"]) if sums["once"] else 0.5
    unseen = discount * sums["distinct"]
    end_base = math.log10((ends + 1) / (tokens + distinct + 1))
    end_score = math.log10(ends / tokens) if sums["tokens"] else math.log10(0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "chunk"):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                group = table.slice(start, end - start)
                own = group.column("part").null_count
                parts = group.slice(own)
                times = np.frombuffer(b"".join(parts.column("times").to_pylist()), "<i8")
                lattice = np.frombuffer(b"".join(parts.column("lattice").to_pylist()), "<f4").astype(float)
                base = np.log10((times + 1) / (tokens + distinct + 1))
                if sums["tokens"]:
                    seen = np.log(np.maximum(times - discount, 1e-300))
                    model = (np.logaddexp(seen, math.log(unseen) + lattice) - math.log(tokens)) / math.log(10)
                else:
                    model = lattice / math.log(10) + math.log10(0.5)
                out = []
                for words in group.column("words").slice(0, own):
                    packed = np.frombuffer(words.as_buffer(), np.uint8).reshape(-1, 3)
                    place = packed[:, 0] + (packed[:, 1].astype(np.int64) << 8) + (packed[:, 2].astype(np.int64) << 16)
                    out.append((len(place) + 1, int((times[place] > 0).sum()) + (ends > 0), base[place].sum() + end_base, model[place].sum() + end_score))
                n, known, by_base, by_model = zip(*out, strict=True) if out else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        group.column("id").slice(0, own).combine_chunks(), group.column("held_out").slice(0, own).combine_chunks(),
                        pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array([tokens] * own, pa.int64()),
                        pa.array(by_base, pa.float64()), pa.array(by_model, pa.float64()),
                    ],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    texts = corpus.where("part is null").select("chunk", "part", "id", "held_out", "words", F.lit(None).cast("binary").alias("times"), F.lit(None).cast("binary").alias("lattice"))
    counts = totals.select("chunk", "part", F.lit(None).cast("long").alias("id"), F.lit(None).cast("boolean").alias("held_out"), F.lit(None).cast("binary").alias("words"), "times", "lattice")
    scored = texts.union(counts).repartition("chunk").sortWithinPartitions("chunk", F.col("part").asc_nulls_first()).mapInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column)
