"""Probabilities of words over all their segmentations into subword pieces."""

from __future__ import annotations

import numpy as np
import sentencepiece

from storelift.llm.words import range_hashes, word_hashes

#: Least and most bytes of each word whose pieces are looked up together.
_STRETCH = 16, 256
_SLOTS = 1 << 18


class PieceVocabulary:
    """The pieces of an existing vocabulary file, A-Z folded, and a hash table to find them in bytes.

    A space begins a word and occurs nowhere else in a piece. All single bytes
    are pieces, so every word has a segmentation.
    """

    def __init__(self, path: str) -> None:
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_file=path)
        number: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        for k in range(processor.get_piece_size()):
            if not (processor.is_byte(k) or processor.is_control(k) or processor.is_unknown(k)):
                piece = processor.id_to_piece(k).replace("▁", " ").encode().lower()
                if b" " not in piece[1:]:
                    number.setdefault(piece, len(number))
        self.size = len(number)
        self.longest = max(map(len, number))
        raw = np.frombuffer(b"".join(number), np.uint8)
        ends = np.cumsum([len(p) for p in number])
        self._place(word_hashes(raw, np.append(0, ends[:-1]), ends))

    def _place(self, hashes: np.ndarray) -> None:
        """Give each piece one of two slots, moving earlier pieces to their other slot where needed."""
        self._keys, self._pieces = np.zeros((2, _SLOTS), np.uint64), np.zeros((2, _SLOTS), np.int32)
        for number, key in enumerate(hashes.tolist()):
            side = 0
            while key:
                slot = key >> 46 if side == 0 else key >> 20 & _SLOTS - 1
                held, held_number = int(self._keys[side, slot]), int(self._pieces[side, slot])
                self._keys[side, slot], self._pieces[side, slot] = key, number
                key, number, side = held, held_number, 1 - side

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of the piece with each hash, or -1."""
        first = (hashes >> np.uint64(46)).astype(np.int64)
        found = np.where(self._keys[0][first] == hashes, self._pieces[0][first], -1)
        second = (hashes >> np.uint64(20)).astype(np.int64) & (_SLOTS - 1)
        return np.where(self._keys[1][second] == hashes, self._pieces[1][second], found)


def log_probabilities(vocabulary: PieceVocabulary, scores: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability, summed over its segmentations.

    `raw[start:end]` is a word with the space before it, `scores` the logarithm
    of each piece's probability. The forward recursion runs over all words of a
    call together, one byte position after another. Pieces are looked up for one
    stretch of the words at a time and may reach back into earlier ones, so a
    word of any length is segmented as a whole.
    """
    order = np.argsort(starts - ends, kind="stable")
    begin, length = starts[order], (ends - starts)[order]
    scores, hashes = np.append(scores, -np.inf), range_hashes(raw)
    at = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    forward = np.full(int((length + 1).sum()), -np.inf)
    forward[at] = 0.0
    first = 0
    while n := int(np.searchsorted(-length, -first, "left")):
        stretch = min(max(first, _STRETCH[0]), _STRETCH[1])
        widths = np.minimum(length[:n] - first, stretch)
        column = np.cumsum(widths) - widths
        position = first + 1 + np.arange(int(widths.sum())) - np.repeat(column, widths)
        stops = np.repeat(begin[:n], widths) + position
        # The score of the piece of each size that ends at each byte; minus infinity where there is none.
        arcs = np.full((min(first + stretch, vocabulary.longest), len(stops)), -np.inf)
        for size in range(1, len(arcs) + 1):
            inside = slice(None) if size <= first + 1 else np.flatnonzero(position >= size)
            arcs[size - 1, inside] = scores[vocabulary.find(hashes(stops[inside] - size, stops[inside]))]
        for k in range(int(widths[0])):
            n, end = int(np.searchsorted(-length, -(first + k + 1), "right")), first + k + 1
            back = np.arange(min(end, len(arcs)))[:, None]
            ways = forward[at[:n] + first + k - back] + arcs[back, column[:n] + k]
            most = ways.max(axis=0)
            forward[at[:n] + end] = most + np.log(np.exp(ways - most).sum(axis=0))
        first += stretch
    result = np.empty(len(starts))
    result[order] = forward[at + length]
    return result


def word_parts(starts: np.ndarray, ends: np.ndarray, longest: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Words cut into parts of at most `longest` bytes."""
    parts = -(-(ends - starts) // longest)
    place = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + longest * place
    return first, np.minimum(np.repeat(ends, parts), first + longest)


def expected_pieces(vocabulary: PieceVocabulary, scores: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, over all their segmentations weighted by probability.

    Words are given as for `log_probabilities`.
    """
    length = ends - starts
    at = np.cumsum(length + 1) - (length + 1)
    position = 1 + np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    stops, node = np.repeat(starts, length) + position, np.repeat(at, length) + position
    hashes, inside, arcs = range_hashes(raw), np.arange(len(position)), []
    for size in range(1, vocabulary.longest + 1):
        inside = inside[position[inside] >= size]
        piece = vocabulary.find(hashes(stops[inside] - size, stops[inside]))
        found = np.flatnonzero(piece >= 0)
        arcs.append((position[inside[found]], node[inside[found]], np.full(len(found), size), piece[found]))
    end, into, size, piece = map(np.concatenate, zip(*arcs, strict=True))
    out_of, gain = into - size, scores[piece]

    def sums(order: np.ndarray, depth: np.ndarray, target: np.ndarray, source: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log-probability of reaching each node along the arcs, taken by rising depth."""
        reached = np.full(int((length + 1).sum()), -np.inf)
        reached[begin] = 0.0
        target, source, value = target[order], source[order], gain[order]
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        levels = np.searchsorted(depth[order], np.arange(1, int(length.max()) + 2))
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist(), strict=True):
            if low < high:
                own = heads[np.searchsorted(heads, low) : np.searchsorted(heads, high)]
                reached[target[own]] = np.logaddexp.reduceat(reached[source[low:high]] + value[low:high], own - low)
        return reached

    forward = sums(np.lexsort((into, end)), end, into, out_of, at)
    whole = np.repeat(length, length + 1)
    left = whole[out_of] - (end - size)
    backward = sums(np.lexsort((out_of, left)), left, out_of, into, at + length)
    total = np.repeat(forward[at + length], length + 1)
    return np.bincount(piece, np.exp(forward[out_of] + gain + backward[into] - total[into]), vocabulary.size)
