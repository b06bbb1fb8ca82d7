"""Word-end BPE against the tokenizers library. All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storelift.llm import word_bpe
from storelift.llm.word_bpe import WordBpe, decode_words, encode_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \n\t", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "ΣΑΣ Σ İstanbul ǅ é ́x á̧",
    "x  y z\x1c\x85w​　", "你好世界" * 300, "a" * 2000, "Don't I'LL we'Ve 12345 ½²", "\U0001f600👍🏽 각",
    "naïve" * 200, "ab" * 129 + "c", "\x00 �", "ﬁ Ａ Å Å", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(1)
    letters = "ab'sStTlLdD 1²\n\t ́éÉΣß你.!-_<|>"
    return ODD + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(300))) for _ in range(300)]


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(PATH)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(i, tokenizer.decode(i, skip_special_tokens=False)) for i in ids]


@pytest.mark.parametrize("together", [40, 4 << 20])
def test_ids_match_the_library(texts, expected, monkeypatch, together):
    monkeypatch.setattr(word_bpe, "TOGETHER", together)
    bpe = WordBpe(PATH)
    got = list(bpe.encode(pa.array(texts, pa.string())))
    assert [(ids.tolist(), bpe.decode(ids)) for ids in got] == expected


def test_words_of_any_length_merge_alike(monkeypatch):
    rnd, bpe = random.Random(2), WordBpe(PATH)
    words = ["".join(rnd.choice("aehinorst") for _ in range(rnd.randrange(1, 60))) for _ in range(500)]
    ids, sizes = bpe.words(words)
    monkeypatch.setattr(word_bpe, "SHORT_WORD", 5)
    other, other_sizes = bpe.words(words)
    assert (ids == other).all() and (sizes == other_sizes).all()


def test_rows_keep_their_ids_and_decode_back(spark, texts, expected):
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", None, None)], "doc_id long, text string, tokens string, decoded int")
    encoded = encode_words(docs.repartition(3), PATH)
    got = encoded.collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row.doc_id is not None:
            assert (np.frombuffer(row.tokens, "<u4").tolist(), row.decoded) == expected[row.doc_id]
    decoded = decode_words(encoded.select("doc_id", "tokens"), PATH)
    assert decoded.columns == ["doc_id", "decoded"]
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted([(r.doc_id, r.decoded) for r in got], key=str)
    assert encode_words(docs.limit(0), PATH).collect() == []
