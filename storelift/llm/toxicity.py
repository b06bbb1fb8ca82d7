"""Toxicity of whole texts from a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters that look like Latin ones and digits inside
words become the letters they stand for, so disguised spellings meet the same
entries. Entries are whole words and beginnings of words, which also catch
inflected forms; one Aho-Corasick automaton finds them all in a single pass.
Phrases that contain an entry but are mostly met in harmless documents are
exceptions, learned from the same labels; more can be listed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.llm.storage import saved

#: Cyrillic and Greek letters by the Latin letter they look like, after lower-casing.
LOOKALIKES = {
    "a": "аα", "b": "вβ", "c": "сϲ", "d": "ԁ", "e": "еε", "g": "ɡ", "h": "һн", "i": "іιı", "j": "ј", "k": "кκ",
    "m": "м", "n": "η", "o": "оοσ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
#: Digits and signs by the letter they replace inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

#: Lengths of the beginnings of words that may become entries.
BEGINNINGS = (4, 5, 6, 7, 8)
#: An entry occurs in so many toxic documents at least, an exception in so many harmless ones.
LEAST_DOCUMENTS = 4
#: Labelled documents to learn from, at most. This also bounds the lexicon.
MOST_LABELLED = 50_000
#: Natural logarithm of how many times more common an entry is in toxic documents, at least.
LEAST_WEIGHT = 3.0


def _folding() -> dict[int, str]:
    table = {ord(x): letter for letter, alike in LOOKALIKES.items() for x in alike}
    table |= {0xFF21 + k: chr(97 + k) for k in range(26)} | {0xFF41 + k: chr(97 + k) for k in range(26)}
    return table | {k: " " for k in range(128) if not chr(k).isalnum() and chr(k) != "@"}


_FOLDING = _folding()
_REPLACED = str.maketrans(SUBSTITUTES)
#: Words that hold a digit or sign which may stand for a letter.
_SIGNS = "".join(SUBSTITUTES)
_DISGUISED = re.compile(rf"(?<= )[^ {_SIGNS}]*[{_SIGNS}][^ ]*")


def fold(text: str | None) -> str:
    """Lower-case words with disguises undone, each with a space on both sides. A bare number stays one."""
    folded = f" {' '.join((text or '').lower().translate(_FOLDING).split())} "
    return _DISGUISED.sub(lambda word: word[0].translate(_REPLACED) if any(map(str.isalpha, word[0])) else word[0], folded)


@dataclass(frozen=True)
class ToxicityModel:
    """Entries with their weights, exception phrases, and the curve from weight per word to a score."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    intercept: float = 0.0


class Matcher:
    """Sums the weights of the entries found in a text."""

    def __init__(self, model: ToxicityModel) -> None:
        self._automaton = ahocorasick.Automaton()
        for entry, weight in model.entries.items():
            self._automaton.add_word(entry, (len(entry), weight))
        for phrase in model.exceptions:
            self._automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        if len(self._automaton):
            self._automaton.make_automaton()

    def _found(self, folded: str) -> dict[int, float]:
        """Where entries begin outside exception phrases; of those that begin at one word, the weight of the heaviest."""
        best: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        return {at: w for at, w in best.items() if not any(a <= at < b for a, b in harmless)}

    def weight(self, text: str | None) -> tuple[float, int]:
        """(weight of all matches outside exception phrases, number of words)."""
        folded = fold(text)
        words = folded.count(" ") - 1
        if not len(self._automaton) or words < 1:
            return 0.0, max(words, 0)
        return sum(self._found(folded).values()), words

    def phrases(self, text: str | None) -> set[str]:
        """Each word that matches, with the word before it and with the one after it."""
        folded, out = fold(text), set()
        for at in self._found(folded) if len(self._automaton) else ():
            end = folded.index(" ", at + 1)
            before, after = folded.rfind(" ", 0, at), folded.find(" ", end + 1)
            out |= {folded[before + 1 : end]} if before >= 0 else set()
            out |= {folded[at + 1 : after]} if after >= 0 else set()
        return out


def _strength(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Weight normalised by length: a few matches count fully in a short text and less in a very long one."""
    return weight / np.sqrt(np.maximum(words, 1) + 100)


def learn(labelled: DataFrame, exceptions: tuple[str, ...] = (), prior: float = 0.5) -> ToxicityModel:
    """A model from all rows of (text, toxic), toxic being 1 or 0.

    A candidate's weight is the log-odds of meeting it in a toxic rather than a
    harmless document; those that are more common in toxic ones than chance
    explains become entries. Only counts of candidates and of document strengths leave the
    tasks. Rows without a label are ignored; without toxic rows, as in an empty
    table, nothing matches.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                entries: list[str] = []
                toxic: list[int] = []
                for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                    words = set(fold(text).split())
                    own = {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n}
                    entries += own
                    toxic += [label] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(toxic, pa.int64())], ["entry", "toxic"])

    rows = saved(labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)"))
    totals = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = totals["toxic"] or 0, totals["n"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return ToxicityModel({}, exceptions, 0.0, math.log((toxic + prior) / (clean + prior)))
    counted = rows.mapInArrow(candidates, "entry string, toxic long").groupBy("entry").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    counted = saved(counted.where(F.col("bad") >= LEAST_DOCUMENTS))
    harmless, rate = F.col("n") - F.col("bad"), toxic / (toxic + clean)
    odds = F.log((F.col("bad") + prior) / (toxic + 2 * prior)) - F.log((harmless + prior) / (clean + 2 * prior))
    # How much less likely the counts are if the word has nothing to do with toxicity; chance reaches
    # the logarithm of the number of candidates about once.
    surprise = F.col("bad") * F.log(F.col("bad") / (F.col("n") * rate)) + F.when(
        harmless > 0, harmless * F.log(harmless / (F.col("n") * (1 - rate)))
    ).otherwise(0.0)
    kept = (
        counted.withColumn("weight", odds)
        .withColumn("surprise", surprise)
        .where((F.col("weight") > LEAST_WEIGHT) & (F.col("surprise") > math.log(counted.count() + 1)))
    )
    entries = {r["entry"]: r["weight"] for r in kept.select("entry", "weight").collect()}
    matcher_model = ToxicityModel(entries, exceptions)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(matcher_model)
        for batch in batches:
            found = [(p, t) for x, t in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True) for p in matcher.phrases(x.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.int64())], ["phrase", "toxic"])

    # Harmless phrases are relatively more common in harmless documents, although the entry is not.
    met = rows.mapInArrow(phrases, "phrase string, toxic long").groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    met = met.where((harmless >= LEAST_DOCUMENTS) & (F.col("bad") / toxic < harmless / clean))
    model = ToxicityModel(entries, (*exceptions, *sorted(r["phrase"] for r in met.select("phrase").collect())))

    # A logistic curve on one number needs only how many documents of each label have each rounded strength.
    strengths = weigh(rows, model, ("toxic",)).select("toxic", F.round("strength", 2).alias("strength"))
    points = strengths.groupBy("toxic", "strength").count().toPandas()
    slope, intercept = _logistic(points["strength"].to_numpy(), points["toxic"].to_numpy(), points["count"].to_numpy())
    return ToxicityModel(model.entries, model.exceptions, slope, intercept)


def learn_from_labels(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, exceptions: tuple[str, ...] = ()) -> ToxicityModel:
    """A model from documents (doc_id, text) and their labels (doc_id, toxic).

    At most about `most` labels are used, chosen by a hash of the id. This bound
    lets the labels travel to the documents, so that no text is shuffled. An id
    with several labels counts as toxic if one of them says so.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return learn(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), exceptions)


def _logistic(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method with a slight pull towards zero."""
    points, fit = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ fit, -30, 30)))
        slope = points.T @ (n * (label - p)) - 1e-2 * fit
        bend = (points * (n * p * (1 - p))[:, None]).T @ points + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
    return float(fit[0]), float(fit[1])


def weigh(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...], text_column: str = "text", into: str = "strength") -> DataFrame:
    """The columns `keep` of `docs`, and in the column `into` the strength of the matches in the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            found = np.array([matcher.weight(x.as_py()) for x in batch.column(text_column)], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(_strength(found[:, 0], found[:, 1]))], [*keep, into]
            )

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, text_column])).mapInArrow(match, f"{kinds}, `{into}` double")


def toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, predicted) for each document: the chance that it is toxic, and whether that is 0.5 or more.

    An empty or null text has the score of a text without matches. Null and
    repeated ids are scored row by row; other columns are ignored. An empty table
    gives no rows.
    """
    rows = weigh(docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")), model, ("id",))
    return rows.select(F.col("id").alias(id_column), _score(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _score(model: ToxicityModel, strength: str = "strength") -> Column:
    return 1 / (1 + F.exp(-(F.lit(model.slope) * F.col(strength) + F.lit(model.intercept))))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose score is under 0.5."""
    strength = "strength" + "_" * max(map(len, docs.columns))  # longer than any name in use
    return weigh(docs, model, tuple(docs.columns), text_column, strength).where(_score(model, strength) < 0.5).drop(strength)
