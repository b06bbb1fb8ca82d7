"""Corpus jobs on whole tables, and stages on tables whose columns have the stages' own names. Made-up rows where no table is read."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelift.llm import queries
from storelift.llm.mixing import mixed_documents
from storelift.llm.near_duplicates import without_near_duplicates
from storelift.llm.packing import pack
from storelift.llm.toxicity import Matcher, ToxicityModel, fold, learn, without_toxic

CLASHING = ["id", "_id", "row", "repeat", "times", "strength", "size", "draw", "first", "low", "high", "each", "parts", "_class", "_part", "_rank", "n", "before"]


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_any_column_name_passes_through(spark):
    rows = [(k, f"some words {k} of a text", "s") for k in range(20)] + [(None, "no id", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", *[F.lit(name).alias(name) for name in CLASHING])
    for stage in (without_near_duplicates, mixed_documents, lambda d: without_toxic(d, ToxicityModel({" bad ": 9.0}, intercept=-1.0))):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {tuple(CLASHING)}
    pieces = docs.select("*", F.lit(0).alias("start"), F.lit(7).alias("length"), F.lit("old").alias("offset"))
    packed = pack(pieces, 10)
    assert packed.columns == [*pieces.columns[:-1], "sequence_id", "offset"]
    assert {(r.offset, r.low) for r in packed.collect()} == {(0, "low")} and packed.count() == 21


def test_bare_numbers_stay_numbers():
    assert fold("455 4 b455 A55@ 3x @") == " 455 4 bass assa ex @ "


def test_harmless_phrases_become_exceptions(spark):
    rnd = random.Random(1)
    plain = [" ".join(rnd.choices(["sun", "moon", "tree", "lake"], k=15)) for _ in range(2000)]
    rows = [(f"{t} you trash {t}", 1) if k % 10 == 0 else (f"{t} trash can {t}", 0) if k % 200 == 1 else (t, 0) for k, t in enumerate(plain)]
    matcher = Matcher(learn(spark.createDataFrame(rows, "text string, toxic int")))
    assert matcher.weight("you trash")[0] > 0 == matcher.weight("a trash can")[0]


def test_pipeline_keeps_documents_whole(spark, base):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{base}/labels.parquet").where("toxic = 1").collect()}
    pieces, sequences = {}, {}
    for p in corpus_pipeline.run(spark, base).collect():
        pieces.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert pieces.keys() and {i for i, _ in pieces} <= docs.keys()
    assert len(toxic & {i for i, _ in pieces}) < len(toxic) / 2
    for (_, total), parts in pieces.items():
        # A document may come several times, each time whole.
        copies = sum(n for _, n in parts) / total
        assert copies == int(copies) >= 1
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 1024


def test_url_rules_and_held_out_parts(spark, base):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    for row in queries.page_verdicts(spark, base).collect():
        host, path = "", ""
        if "://" in (pages[row.page_id] or ""):
            rest = pages[row.page_id].split("://", 1)[1].split("#")[0].split("?")[0]
            host, path = rest.split("/")[0].lower(), rest[len(rest.split("/")[0]) :]
        fitting = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.split('/')[0]}") and path.startswith(r[r.index("/") :])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == queries.URL_RULES[rule] if rule else row.verdict in ("allow", "block")
    for row in queries.toxic_documents(spark, base).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and row.predicted == (row.score >= 0.5)
