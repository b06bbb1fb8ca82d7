"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import math
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelift.llm import token_ids
from storelift.llm.embedding_duplicates import near_duplicate_vectors
from storelift.llm.host_reputation import host_reputation, page_outcomes, url_verdicts
from storelift.llm.language_scores import language_scores
from storelift.llm.lattice import PieceVocabulary, log_probabilities
from storelift.llm.mixing import mix_sources, mixed_documents
from storelift.llm.near_duplicates import near_duplicates, without_near_duplicates
from storelift.llm.packing import cutting_patterns, pack, token_pieces
from storelift.llm.storage import new_folder
from storelift.llm.token_files import encode_documents, pack_block, unpack_block
from storelift.llm.token_ids import TokenIds
from storelift.llm.top_inner_products import top_inner_products
from storelift.llm.toxicity import ToxicityModel, Matcher, learn_from_labels, toxicity
from storelift.llm.warc import archive_pages, payload_digest, read_warc, record_bytes

DOCS = "doc_id long, text string, source string, id string, words long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Originals, near copies at several distances, exact copies, and odd texts."""
    rnd = random.Random(3)
    out = [None, "", " \n\t", "one", "One", "two words", "a" * 3000, "x  y \n z　\x1c\x85 w ", "Don't, (stop)... 12a é́ \U0001f600!"]
    for _ in range(25):
        words = [rnd.choice("abcdefghij") + str(rnd.randrange(900)) for _ in range(rnd.choice([4, 6, 40, 200]))]
        out.append(" ".join(words))
        for changes in (0, 1, 3, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = "new" + str(rnd.randrange(99))
            out.append("\n".join(copy).upper())
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "cab"[i % 3] if i % 7 else None, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "c", None, None), rows[-1]], DOCS).repartition(4)


def split_words(text):
    return [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = split_words(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} - {()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = components(sets, links)
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), label[row.doc_id], label[row.doc_id] == row.doc_id)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(label.values()))


def test_blocks_round_trip():
    rnd = np.random.default_rng(1)
    for ids in ([0], [7] * 50, [0, 2**32 - 1], rnd.integers(0, 50_000, 4096), [*rnd.integers(0, 300, 4000), 2**31, 49_999]):
        ids = np.array(ids, np.uint32)
        assert (unpack_block(pack_block(ids)) == ids).all()


def test_token_files_and_pieces_hold_every_id(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate([*texts])}
    rows = sorted(encode_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), TOKENIZER).collect())
    start = 0
    for row in rows:
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, ids[row.doc_id])
        start += len(ids[row.doc_id])
    assert len(rows) == len(texts)

    packed = pack(token_pieces(docs, TOKENIZER, 100), 100).collect()
    sequences = {}
    for p in packed:
        assert p.length == len(p.tokens) // 4
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id is not None:
            assert np.frombuffer(p.tokens, "<u4").tolist() == ids[p.doc_id][p.start : p.start + 100]
    for pieces in sequences.values():
        ends = [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces) + 1)]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) * 100 < 1.1 * sum(p.length for p in packed) + 100


def test_token_ids_match_the_library_whatever_the_white_space():
    rnd, tokenizer, encoder = random.Random(4), Tokenizer.from_file(TOKENIZER), TokenIds(TOKENIZER)
    letters = ["a", "Bc", "it's", "12", ".", ",", "é", "日", " ", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x0b", "\x1c", "\x85", "\u2028"]
    texts = ["Title\n\u00a0\u00a0First\n\u00a0\u00a0Second", None, *["".join(rnd.choices(letters, k=rnd.randrange(40))) for _ in range(5000)]]
    got = encoder.encode(texts)
    assert [ids.tolist() for ids in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_in_use_are_encoded_once_however_many_others_pass(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 20_000)
    tokenizer, encoder, seen = Tokenizer.from_file(TOKENIZER), TokenIds(TOKENIZER), []
    encode_pieces = encoder._encode_pieces
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces, before: seen.extend(pieces) or encode_pieces(pieces, before))
    for k in range(100):
        # Made-up words, new in each text but for one.
        text = " ".join(["so", "usual", *(f"rare{k}x{i}" for i in range(20))])
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert seen.count("usual") == 1 and len(encoder._known) < 200


def test_cutting_patterns_cover_demand_with_little_waste():
    # Pieces of up to half a sequence, which can fill sequences almost completely.
    demand = np.append(np.random.default_rng(2).integers(0, 500, 32), np.zeros(32, int))
    plan = cutting_patterns(demand)
    assert (sum(p * n for p, n in plan) >= demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * demand @ np.arange(1, 65) / 64 + 2
    assert cutting_patterns(np.zeros(8)) == []


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join(rnd.choice(["sun", "moon", "tree", "lake"]) for _ in range(20)) + (" you zorbling" if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    model = learn_from_labels(docs, docs.select("doc_id", F.col("bad").cast("int").alias("toxic")))
    tests = [(1, "the sun and a Z0rbl1ng!", 1), (2, "the sun and the moon", 0), (3, None, 0), (4, "", 0), (5, "ΖORBLING zоrbling", 1), (None, "tree", 0)]
    got = toxicity(spark.createDataFrame(tests, "doc_id long, text string, score int"), model).collect()
    assert [r.predicted for r in got] == [t[2] for t in tests] and all(0 <= r.score <= 1 for r in got)
    matcher = Matcher(ToxicityModel({" trash": 2.0}, ("trash can",)))
    assert (matcher.weight("Trash can")[0], matcher.weight("a trashy thing")[0]) == (0, 2.0)


def test_url_rules_and_reputation(spark):
    bad = [(f"http://spam.example.com/{i}", 1) for i in range(30)] + [(f"http://good.example.com/{i}", i % 10 == 0) for i in range(50)]
    outcomes = spark.createDataFrame([(u, int(b)) for u, b in bad], "url string, bad int")
    pages = [(1, "https://SPAM.Example.com/a?b", "spam.example.com", "/a", None, "block"), (2, "http://good.example.com", "good.example.com", "", None, "allow"),
             (3, "http://a.b.org/x/1#c", "a.b.org", "/x/1", "b.org/x/", "block"), (4, "http://xb.org/x/1", "xb.org", "/x/1", "org/", "allow"),
             (5, None, "", "", None, "allow"), (6, "no scheme", "", "", None, "allow"), (7, "http://org?/", "org", "", None, "allow")]
    got = url_verdicts(spark.createDataFrame([p[:2] for p in pages], "page_id long, url string"), outcomes, {"org/": "allow", "b.org/x/": "block"})
    assert [tuple(r)[:5] for r in got.orderBy("page_id").collect()] == [(p[0], *p[2:]) for p in pages]
    assert host_reputation(outcomes.select(F.lit(None).cast("string").alias("host"), "bad")).count() == 0


def test_hosts_without_judged_pages_take_the_reputation_above_them(spark):
    judged = [(f"http://h{i}.{domain}/{k}", bad) for domain, bad in (("spam.com", 1), ("good.com", 0), ("fine.org", 0)) for i in range(20) for k in range(3)]
    pages = {"http://new.spam.com/": "block", "http://spam.com/": "block", "http://new.good.com/": "allow", "http://other.com/": "allow", "http://other.net/": "allow"}
    urls = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    got = url_verdicts(urls, spark.createDataFrame(judged, "url string, bad int"), {}).orderBy("page_id").collect()
    assert [r.verdict for r in got] == list(pages.values()) and got[0].bad_share > 0.9 and got[2].bad_share < 0.1
    assert 0.1 < got[4].bad_share < 0.5
    unknown = url_verdicts(urls, spark.createDataFrame([], "url string, bad int"), {}).collect()
    assert [(r.verdict, r.bad_share) for r in unknown] == [("allow", 0.5)] * len(pages)


def test_page_outcomes_compare_whole_texts(spark):
    opening = "The same opening of more than forty characters, & then "
    texts = {1: (opening + "good\nwords", 1), 2: (opening + "bad words", 0), 3: (opening + "bad  words", 0), 4: ("Other <b> text", 0)}
    documents = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in texts.items()], "doc_id long, quality int")
    head, start = "<html><head><title>The same opening of more than forty characters</title></head><body><nav>x</nav>", opening.replace("&", "&amp;")
    pages = [("good", f"{head}<article><h1>The same opening</h1><p>{start}</p><p>good <b>words</p></article>y</body>"),
             ("bad", f"{head}<article><h1>{start[:51]}</h1><p>{start}bad words</article></body>"),
             ("unjudged", f"{head}<article><h1>The same opening</h1><p>{start}</p></article></body>"),
             ("heading", "<article><h1>Other</h1> &lt;b&gt; text</article>"), ("no article", "<head><title>x</title></head><body><p>Other &lt;b&gt;<p>text</body></html>"),
             ("empty", "<article></article>"), ("null", None)]
    got = page_outcomes(spark.createDataFrame(pages, "url string, html string"), documents, labels)
    assert {r.url: r.bad for r in got.collect()} == {"good": 0, "bad": 1, "heading": 1, "no article": 1}


def test_archives_refer_to_copies_and_ignore_records_in_payloads(spark):
    pages = [(1, "u", "same"), (2, "u\r\nv", "same"), (3, None, None), (4, "w", ""), (5, "x", "é" * 5000)]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert all(got[i].payload_digest == payload_digest((h or "").encode()) and got[i].payload_bytes == len((h or "").encode()) for i, _, h in pages)

    inner = record_bytes(9, "inner", "x", 3, b"abc", None)
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: u\r\nWARC-Payload-Digest: sha1:x\r\nX-Payload-Length: 1\r\n"
    outer = stored.compress(head + b"Content-Length: %d\r\n\r\n" % len(inner) + inner + b"\r\n\r\n") + stored.flush()
    folder = new_folder(spark, "archive").removeprefix("file://")
    os.makedirs(folder)
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(outer + record_bytes(2, "v", "x", 3, b"abc", None))
    files = spark.createDataFrame([(f"file://{folder}/a.warc.gz", os.path.getsize(f"{folder}/a.warc.gz"))], "path string, size long")
    assert sorted(r.page_id for r in read_warc(files).collect()) == [1, 2]


@pytest.fixture(scope="module")
def vectors():
    rnd = np.random.default_rng(4)
    base = rnd.standard_normal((60, 16))
    near = [b + rnd.standard_normal(16) * s for b in base[:20] for s in (0, 0.1, 0.25, 0.35)]
    rows = [v.astype(np.float32).tolist() for v in [*base, *near, base[0] * 2]]
    return [*rows, None, [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, 2.0], []]


def test_vector_links_and_top_products_match_brute_force(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if v and None not in v and all(map(math.isfinite, v))}
    full = {i: v for i, v in usable.items() if v.any()}
    links = [(a, b) for a, b in combinations(full, 2) if len(full[a]) == len(full[b]) and full[a] @ full[b] >= 0.95 * np.sqrt((full[a] @ full[a]) * (full[b] @ full[b]))]
    label = components(range(len(vectors)), links)
    for r in near_duplicate_vectors(table).collect():
        assert (r.n_links, r.component_id, r.kept) == (sum(r.vec_id in x for x in links), label[r.vec_id], label[r.vec_id] == r.vec_id)

    got = {}
    for r in top_inner_products(table, F.col("vec_id") % 5 == 0, 3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = {i: np.floor(v * 256).astype(int) for i, v in usable.items()}
    for q in [i for i in whole if i % 5 == 0]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:3]
        assert got.get(q, []) == [(-s, i) for s, i in scores]


def test_language_scores_match_counts(docs, texts):
    held_out = F.col("doc_id") % 5 == 0
    training = [split_words(t) for i, t in enumerate(texts) if i % 5] + [["no", "id"]] + ([split_words(texts[-1])] if (len(texts) - 1) % 5 else [])
    counts = {}
    for word in (w for t in training for w in [*t, None]):
        counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for r in language_scores(docs, held_out, PIECES).collect():
        words = [*split_words("no id" if r.doc_id is None else texts[r.doc_id]), None]
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score <= 0


def test_lattice_sums_over_all_segmentations_of_long_words():
    vocabulary = PieceVocabulary(PIECES)
    pieces = {bytes([b]) for b in range(256)}
    for k in range(vocabulary.processor.get_piece_size()):
        if not (vocabulary.processor.is_byte(k) or vocabulary.processor.is_control(k) or vocabulary.processor.is_unknown(k)):
            pieces.add(vocabulary.processor.id_to_piece(k).replace("▁", " ").encode().lower())
    pieces = {p for p in pieces if b" " not in p[1:]}
    words = [w.encode() for w in (" international", " a", " " + "国际日本語の文章" * 40, " " + "includegraphics" * 30, " ")]
    ends = np.cumsum([len(w) for w in words])
    got = log_probabilities(vocabulary, np.full(vocabulary.size, -3.0), np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends)
    for word, score in zip(words, got, strict=True):
        ways = [0.0]
        for end in range(1, len(word) + 1):
            ways.append(np.logaddexp.reduce([ways[start] - 3 for start in range(max(0, end - 40), end) if word[start:end] in pieces]))
        assert score == pytest.approx(ways[-1])


def test_mix_reaches_capped_targets(docs, texts):
    got = mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    groups = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        groups.setdefault((r.source_size, r.target), []).append(r.taken)
    sizes = [s for s, _ in groups]
    assert sum(t for _, t in groups) == pytest.approx(1.5 * sum(sizes)) and all(t <= 2 * s + 1e-6 for s, t in groups)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in groups.items())
    mixed = mixed_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= set(texts)


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert near_duplicates(empty).count() == encode_documents(empty, TOKENIZER).count() == mix_sources(empty).count() == 0
    assert pack(token_pieces(empty, TOKENIZER)).count() == language_scores(empty, F.lit(False), PIECES).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(vectors).count() == top_inner_products(vectors, F.lit(True)).count() == 0
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
