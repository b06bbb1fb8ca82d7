"""Expected piece counts against all segmentations written out."""

import os

import numpy as np

from storelift.llm.lattice import PieceVocabulary, expected_pieces, log_probabilities, word_parts
from storelift.llm.words import word_hashes


def _segmentations(word):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        for rest in _segmentations(word[size:]):
            yield [word[:size], *rest]


def _number(vocabulary, piece):
    return int(vocabulary.find(word_hashes(np.frombuffer(piece, np.uint8), np.array([0]), np.array([len(piece)])))[0])


def test_expected_pieces_weigh_every_segmentation():
    vocabulary = PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = np.log(np.random.default_rng(1).dirichlet(np.ones(vocabulary.size)))
    words = [b" the", b" a", b" another", " größe".encode(), b" x\x01,", b" the"]
    expected, totals = np.zeros(vocabulary.size), []
    for word in words:
        ways = [[_number(vocabulary, piece) for piece in way] for way in _segmentations(word)]
        ways = [way for way in ways if min(way) >= 0]
        chances = np.exp([scores[way].sum() for way in ways])
        totals.append(np.log(chances.sum()))
        for way, chance in zip(ways, chances / chances.sum(), strict=True):
            np.add.at(expected, way, chance)
    raw, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    starts = np.append(0, ends[:-1])
    np.testing.assert_allclose(expected_pieces(vocabulary, scores, raw, starts, ends), expected, atol=1e-12)
    np.testing.assert_allclose(log_probabilities(vocabulary, scores, raw, starts, ends), totals)


def test_long_words_are_cut_without_gaps():
    starts, ends = word_parts(np.array([0, 5, 605]), np.array([5, 605, 861]))
    assert starts.tolist() == [0, 5, 261, 517, 605]
    assert ends.tolist() == [5, 261, 517, 605, 861]
