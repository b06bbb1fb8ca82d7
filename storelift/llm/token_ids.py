"""Token ids of whole texts with an existing tokenizer file.

A byte-level BPE vocabulary never merges across a space that follows a word, so
a text is cut there and each distinct piece is encoded only once per worker. The
ids equal those of encoding the text as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache
from threading import Lock, Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of remembered pieces and their ids in a worker process, about. Beyond half of them, those not seen lately are forgotten.
REMEMBERED_BYTES = 144 << 20
#: Seconds without a text after which it forgets them, so that later stages have the memory.
IDLE_SECONDS = 3.0
#: Characters of text whose new pieces are encoded together.
_TOGETHER = 1 << 20
#: Signs that form a token group of their own at the end of a word.
_SIGNS = ".,;:!?*#$%&|"


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder for a file, shared by all tasks of a worker process."""
    return TokenIds(path)


class TokenIds:
    """Encodes texts with the tokenizer in `path`; strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.model._resize_cache(0)
        self._signs: dict[str, bytes] = {}
        step = settings.get("pre_tokenizer") or {}
        self._by_piece = (
            settings.get("normalizer") is None
            and step.get("type") == "ByteLevel"
            and step.get("use_regex", True)
            and not step.get("add_prefix_space", True)
        )
        self._known: dict[str, bytes | None] = {}
        self._earlier: dict[str, bytes | None] = {}
        self._known_bytes = 0
        self._in_use = Lock()
        self._idle = Timer(0, self._forget)
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level vocabularies spell a space as this letter.
        self._begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._begins[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        line_feed = self._whole("\n")
        self._begins[line_feed] = True
        self._by_piece = self._by_piece and len(line_feed) == 1 and "Ġ" in vocabulary

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for a null or empty text."""
        self._idle.cancel()
        with self._in_use:
            out = self._encode_all(texts)
        self._idle = Timer(IDLE_SECONDS, self._forget)
        self._idle.daemon = True
        self._idle.start()
        return out

    def _forget(self) -> None:
        if self._in_use.acquire(blocking=False):
            self._known, self._earlier, self._known_bytes = {}, {}, 0
            self._in_use.release()

    def _encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= _TOGETHER:
                out += self._encode(held)
                held, size = [], 0
        return out + self._encode(held)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_piece:
            return [self._whole(text) for text in texts]
        if not texts:
            return []
        # Each piece stands for itself and the space before it, or the line feed that it begins with.
        marked = [f"\n{text.replace('\n', ' \n')}" for text in texts]
        split = pc.split_pattern(pa.array(marked, pa.large_string()), " ")
        coded = split.values.dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(pieces))
        ids = pa.array(list(map(self._known.__getitem__, pieces)), pa.large_binary()).take(coded.indices)
        ends = split.offsets.to_numpy()
        # A null stands for a piece that only the whole text decides.
        nulls = np.append(0, np.cumsum(ids.is_null().to_numpy(zero_copy_only=False)))[ends]
        places = (np.frombuffer(ids.buffers()[1], np.int64)[ends] // 4).tolist()
        data = np.frombuffer(ids.buffers()[2] or b"", np.uint32)
        return [
            self._whole(text) if unclear or " \n" in text else data[start + 1 : end]
            for text, unclear, start, end in zip(texts, np.diff(nulls).tolist(), places[:-1], places[1:], strict=True)
        ]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of each piece, or None where white space at either end makes them depend on what is beside it."""
        if self._known_bytes > REMEMBERED_BYTES // 2:
            self._known, self._earlier, self._known_bytes = {}, self._known, 0
        signed, after_line = [], set()
        new = pieces.difference(self._known)
        again = new.intersection(self._earlier)
        self._known.update(zip(again, map(self._earlier.__getitem__, again)))
        self._known_bytes += sum(map(len, again)) * 2 + 200 * len(again)
        new -= again
        # Most pieces are letters only and need no closer look.
        after_space = set(filter(str.isalpha, new))
        # An entry of the store takes about 200 bytes besides its letters and ids.
        self._known_bytes += sum(map(len, new)) * 2 + 200 * len(new)
        for piece in new - after_space:
            if not piece or piece[-1].isspace() or piece.removeprefix("\n")[0].isspace():
                self._known[piece] = None
                continue
            word = piece.rstrip(_SIGNS)
            if word != piece and word[-1:].isalpha():
                signed.append((piece, word))
                if word in self._known:
                    continue
                if word in self._earlier:
                    self._known[word] = self._earlier[word]
                    continue
                piece = word
            (after_line if piece[0] == "\n" else after_space).add(piece)
        self._encode_pieces(list(after_space), " ")
        self._encode_pieces(list(after_line), "")
        for piece, word in signed:
            signs = piece[len(word) :]
            if signs not in self._signs:
                self._signs[signs] = self._whole(signs).tobytes()
            self._known[piece] = self._known[word] + self._signs[signs]

    def _encode_pieces(self, pieces: list[str], before: str) -> None:
        """Remember the ids of each piece with `before` in front."""
        for k in range(0, len(pieces), 4000):
            some = pieces[k : k + 4000]
            (coded,) = self._tokenizer.encode_batch_fast([before + before.join(some)], add_special_tokens=False)
            ids = np.array(coded.ids, np.uint32)
            # Only the first token of a piece begins with a space or is a line feed, so no separator is needed.
            data, starts = ids.tobytes(), (4 * np.flatnonzero(self._begins[ids])).tolist()
            self._known.update(zip(some, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)])), strict=True))
