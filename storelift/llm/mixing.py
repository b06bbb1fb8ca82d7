"""Mixes text sources to target weights by capped water-filling.

Every source wants its weight's share of the mix, but may be repeated only so
often. Sources that reach their cap are held there, and what they leave over
goes to the others in proportion to their weights, until no source is above its
cap. Whole repetitions take every document; the fractional one takes documents
in a seeded random order until the target is met, the last of them in part.

Only DataFrame functions are used. The documents of a source are ordered in
parts whose sizes follow from its word count, so no source has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelift.llm.storage import saved

WORDS = r"[^\x20\x09-\x0D]+"
#: Words of a source that one task puts in order.
ORDERED_TOGETHER = 1_000_000


def source_targets(sources: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row for each source.

    Targets add up to `share` times all sizes and stay within `most` times each
    size. With sources in order of size per weight, those up to some point are
    full and the rest have one level of target per weight: the highest level that
    does not overfill the source it starts from.
    """
    if share > most:
        raise ValueError("the mix cannot be larger than every source at its cap")
    up_to = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("fill", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(up_to), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
    )
    return filled.select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).cast("double").alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, taken) for each document; sizes are counted in words.

    Sources in order of code points, a null source last, have `weights` by turns.
    `taken` counts the words that the mix takes of the document, repeats included:
    at most `most` times its size, and for each source its target in whole words.
    The same rows and seed give the same mix. Null texts have no words; null and
    repeated ids are documents of their own; an empty table gives an empty mix.
    """
    sized = saved(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        )
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("turn", F.row_number().over(by_name) - 1)
    turn = F.pmod(F.col("turn"), F.lit(len(weights))) + 1
    targets = saved(source_targets(sources, F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")), share, most))

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goal = F.round("target").cast("long")
    placed = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select("id", "size", "source_size", "target", sized["source"])
        .withColumn("whole", F.floor(ratio))
        .withColumn("extra", goal - F.col("whole") * F.col("source_size"))
        .withColumn("draw", F.xxhash64("id", "size", F.lit(seed)))
        .withColumn("part", F.pmod(F.xxhash64("draw"), F.floor(F.col("source_size") / ORDERED_TOGETHER) + 1))
    )
    before_part = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(before_part), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("source", "part").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.withColumn("earlier", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    ordered = ordered.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    room = F.col("extra") - F.col("before") - F.col("earlier")
    return ordered.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least("size", room))).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: object) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, all other columns unchanged.

    A document that the mix takes in part comes whole or not at all, whichever is
    nearer to the target. One without words comes as often as its source is
    repeated in full. Rows with a null id cannot be told apart, so each stays
    once; of rows that repeat an id, all are taken like the first.
    """
    taken = mix_sources(docs, id_column=id_column, text_column=text_column, **options)
    times = F.when(F.col("size") > 0, F.round(F.try_divide("taken", "size"))).otherwise(F.floor(F.try_divide("target", "source_size")))
    plan = taken.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.coalesce(times, F.lit(1))).cast("long").alias("times")
    )
    # As one value, the columns cannot clash with those added here.
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row")).join(plan, "id").where("times > 0")
    rows = rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
    return rows.select("row.*").union(docs.where(F.col(id_column).isNull()))
