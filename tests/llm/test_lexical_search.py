"""Ranked search against a scoring of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from storelift.llm import lexical_search
from storelift.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank int, number string"


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 10 + (90 * c.total() * n_docs) // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in {*terms(text)} if c[t]
            )
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    rnd = random.Random(5)
    vocabulary = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([1, 5, 60, 400]))) for _ in range(400)]
    odd = [None, "", "...", "W1 w1, É é 日本", "w1\x7fw2`w3", "w2 " * 200_000, "w2"]
    return [*enumerate(texts), *enumerate(odd, 1000), (None, texts[0]), *[(2000 + k, texts[1]) for k in range(30)], (3, texts[3])]


def test_search_matches_scoring_every_document(spark, docs):
    queries = [(k, " ".join(docs[7 * k][1].split()[:30])) for k in range(20)]
    queries += [(50, None), (51, "?!"), (52, "unseen"), (53, "É 日本 W1"), (None, "w2"), (54, "w2 W2"), (54, "w2 W2")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(5)
    items = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, score int")
    for k in (1, 10):
        assert sorted(map(tuple, ranked_search(table, items, k).collect()), key=str) == brute_force(docs, queries, k)


def test_queries_are_answered_in_groups(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "TOGETHER", 3)
    queries = [(k, docs[k][1]) for k in range(7)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS)
    found = ranked_search(table, spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, queries, 3)


def test_nothing_to_search(spark):
    empty, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    silent = spark.createDataFrame([(1, None, 1, "x"), (2, "-", 1, "x")], DOCS)
    for docs, queries in ((empty, items), (silent, items), (empty, items.limit(0)), (silent, items.limit(0))):
        found = ranked_search(docs, queries)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
