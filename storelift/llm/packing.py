"""Packs the pieces of tokenised documents into sequences of fixed length by cutting-stock column generation.

Only a histogram of piece lengths reaches the machine that plans: its size is
bounded by the number of length classes, however many documents there are. A
linear program picks how often to use each pattern (how many pieces of each
class share a sequence); a knapsack dynamic program prices new patterns until
none improves it. The rounded patterns are then dealt out to the pieces by
their rank within their class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.llm.storage import saved
from storelift.llm.token_ids import token_ids
from storelift.llm.words import text_slices

#: Length classes; a piece counts as the longest of its class when patterns are made.
CLASSES = 128
#: Pieces of one class that one task ranks.
RANKED_TOGETHER = 200_000
_PIECES = "doc_id long, start long, length long, doc_tokens long, tokens binary"


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Whole texts as token ids with `end_id` after each, cut into pieces of `length` and one shorter rest.

    `tokens` are little-endian unsigned 32-bit integers. A null text is an empty
    one, whose only piece is the end id. Null and repeated ids are kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer), np.array([end_id], np.uint32)
        for batch in batches:
            for row, stop, *_ in text_slices(batch.column("text")):
                rows = []
                ids = batch.column("id").slice(row, stop - row).to_pylist()
                for doc_id, coded in zip(ids, encoder.encode(batch.column("text").slice(row, stop - row).to_pylist()), strict=True):
                    tokens = np.append(coded, end).astype("<u4")
                    for start in range(0, len(tokens), length):
                        piece = tokens[start : start + length]
                        rows.append((doc_id, start, len(piece), len(tokens), piece.tobytes()))
                columns = zip(*rows, strict=True)
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "length", "doc_tokens", "tokens"]
                )

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(cut, _PIECES)


def _best_pattern(values: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..n whose sizes add up to at most n."""
    n = len(values)
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        gains = best[room - 1 :: -1][:room] + values[:room]
        k = int(gains.argmax())
        best[room], last[room] = (gains[k], k + 1) if gains[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(n), n
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return float(best[n]), pattern


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(pieces of each class, sequences that use them) so that every class 1..n has at least its demand of slots.

    Solves the linear program over patterns exactly, rounds it down, and fills
    what is left first-fit with the largest classes first.
    """
    demand = np.asarray(demand, float)
    n = len(demand)
    patterns = np.diag([float(n // size) for size in range(1, n + 1)])
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(100 * n):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices)
        if value <= 1 + 1e-9:
            break
        change = inverse @ pattern
        rates = np.where(change > 1e-12, used / np.where(change > 1e-12, change, 1), np.inf)
        out = int(rates.argmin())
        used = np.maximum(used - rates[out] * change, 0)
        used[out] = rates[out]
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
        patterns[:, out] = pattern
    plan = [(patterns[:, k].astype(int), int(used[k] + 1e-9)) for k in range(n) if used[k] >= 1 - 1e-9]
    left = np.maximum(demand - sum((p * times for p, times in plan), np.zeros(n)), 0).round().astype(int)
    while left.any():
        pattern, room = np.zeros(n, int), n
        for size in range(n, 0, -1):
            pattern[size - 1] = min(left[size - 1], room // size)
            room -= size * pattern[size - 1]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def pack(pieces: DataFrame, length: int = 1024, piece: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """`pieces` with sequence_id and offset: sequences of at most `length` tokens without gaps between pieces.

    Needs a column `length` from 1 to `length`; all others are kept, but for
    earlier columns sequence_id and offset, which are replaced. `piece`
    names the columns that tell pieces apart; rows alike in them and in length
    are interchangeable. An empty table stays empty.
    """
    step = -(-length // CLASSES)
    classes = length // step
    # As one value, the columns cannot clash with those added here.
    rows = pieces.select(F.struct("*").alias("row"), "length", F.xxhash64(*piece).alias("draw"))
    rows = saved(rows.withColumn("_class", F.least(F.ceil(F.col("length") / step), F.lit(classes)).cast("int")))
    counts = {r["_class"]: r["n"] for r in rows.groupBy("_class").agg(F.count("*").alias("n")).collect()}
    plan = cutting_patterns(np.array([counts.get(k, 0) for k in range(1, classes + 1)]))

    slots, first, taken = [], 0, dict.fromkeys(range(1, classes + 1), 0)
    for pattern, times in plan:
        for k in np.flatnonzero(pattern).tolist():
            each = int(pattern[k])
            slots.append((k + 1, taken[k + 1], taken[k + 1] + each * times, each, first))
            taken[k + 1] += each * times
        first += times
    spark = pieces.sparkSession
    dealt = spark.createDataFrame(slots, "_class int, low long, high long, each long, first long")

    # A class may hold most rows, so it is ranked in parts that follow one another.
    parts = spark.createDataFrame([(k, n // RANKED_TOGETHER + 1) for k, n in counts.items()], "_class int, parts int")
    rows = rows.join(F.broadcast(parts), "_class").withColumn("_part", F.pmod("draw", "parts").cast("int"))
    sizes = rows.groupBy("_class", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_class", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = rows.join(sizes, ["_class", "_part"]).withColumn(
        "_rank", F.col("before") + F.row_number().over(Window.partitionBy("_class", "_part").orderBy(*[F.col("row")[c] for c in piece], "length")) - 1
    )
    placed = ranked.join(F.broadcast(dealt), "_class").where("_rank >= low and _rank < high")
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor((F.col("_rank") - F.col("low")) / F.col("each")))
    inside = Window.partitionBy("sequence_id").orderBy("_class", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return placed.select(*[F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset")
