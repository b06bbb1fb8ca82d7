"""Token ids of whole texts, and texts from ids, for BPE vocabularies that mark the end of a word.

Such a tokenizer drops white space, so the stretches between it are encoded by
themselves, and each distinct one of a few megabytes of text only once. The
tokenizer file's own rules cut a stretch into words. A word's ids come from an
array of its parts beside the ranks of adjacent ones: find the smallest rank,
delete the boundary there, look up the two ranks beside it, and repeat until no
neighbours can merge. All words take each step together.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelift.llm.words import text_slices, word_spans

#: Bytes of text whose distinct stretches are encoded together.
TOGETHER = 4 << 20
#: Bytes of a word up to which scanning all ranks is faster than keeping them in a heap.
SHORT_WORD = 256
_NEVER = 1 << 30


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder for a file, shared by all tasks of a worker process."""
    return WordBpe(path)


class WordBpe:
    """Encodes and decodes with the merges of a tokenizer file, as the tokenizers library does."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix") or settings["decoder"]:
            raise ValueError(f"{path} is not a plain BPE vocabulary with word ends")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError(f"{path} has added tokens that reach beyond their own letters")
        rules = Tokenizer.from_str(json.dumps(settings))
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        if self._split(self._normalize("a \n\tb")) != self._split("a b") or len(self._split("a b")) != 2:
            raise ValueError(f"{path} keeps white space")
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        #: By the ids of two adjacent parts: rank of their merge.
        self._merges = {}
        whole = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[a], vocabulary[b]] = rank
            whole.append(vocabulary[a + b])
        self._whole = np.array(whole, np.int64)
        self._shift = max(vocabulary.values()).bit_length()
        keys = np.array([(a << self._shift) | b for a, b in self._merges], np.int64)
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = keys[order], np.array([*self._merges.values()], np.int64)[order]
        letters = byte_letters()
        self._inner = np.array([vocabulary[c] for c in letters], np.int64)
        self._last = np.array([vocabulary[c + end] for c in letters], np.int64)
        self._added = {t["content"]: t["id"] for t in added}
        self._added_pattern = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or r"(?!)")
        tokens = vocabulary | self._added
        self.tokens = [""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            self.tokens[number] = token

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        text = pa.array(words, pa.large_string())
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        places = np.frombuffer(text.buffers()[1], np.int64)[: len(words) + 1]
        parts, sizes = self._inner[data[: places[-1]]], np.diff(places)
        parts[places[1:] - 1] = self._last[data[places[1:] - 1]]
        short = sizes <= SHORT_WORD
        if short.all():
            return self._merge_short(parts, sizes)
        ids, counts = self._merge_short(parts[np.repeat(short, sizes)], sizes[short])
        out, each = [np.zeros(0, np.int64)] * len(words), iter(np.split(ids, np.cumsum(counts)[:-1]))
        for k in range(len(words)):
            out[k] = next(each) if short[k] else np.array(self._merge_long(parts[places[k] : places[k + 1]].tolist()), np.int64)
        return np.concatenate(out), np.array([len(ids) for ids in out])

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a << self._shift) | b
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_ranks[at], _NEVER)

    def _merge_short(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word = np.repeat(np.arange(len(sizes)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = [(parts[:0], word[:0])]
        #: The rank of each part with the next one of its word.
        ranks = np.full(len(parts), _NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._ranks(parts[inside], parts[inside + 1])
        while len(parts):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # Rank and place in one number: the least of a word is its first smallest rank.
            least = np.minimum.reduceat((ranks << 32) | np.arange(len(ranks)), starts)
            able = least < _NEVER << 32
            if not able.all():
                going = np.repeat(able, np.diff(np.append(starts, len(parts))))
                done.append((parts[~going], word[~going]))
                parts, word, ranks = parts[going], word[going], ranks[going]
                continue
            at = least & 0xFFFFFFFF
            parts[at] = self._whole[ranks[at]]
            kept = np.ones(len(parts), bool)
            kept[at + 1] = False
            parts, word, ranks = parts[kept], word[kept], ranks[kept]
            at -= np.arange(len(at))
            beside = np.concatenate([at, at[at > 0] - 1])
            ranks[beside] = _NEVER
            beside = beside[beside + 1 < len(parts)]
            beside = beside[word[beside] == word[beside + 1]]
            ranks[beside] = self._ranks(parts[beside], parts[beside + 1])
        ids, word = (np.concatenate(columns) for columns in zip(*done, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _rank(self, a: int, b: int) -> int:
        return self._merges.get((a, b), _NEVER)

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order; a heap finds the smallest rank, and links skip deleted parts."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, k) for k in range(n - 1) if (rank := self._rank(parts[k], parts[k + 1])) < _NEVER]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            right = after[k]
            if parts[k] < 0 or right == n or self._rank(parts[k], parts[right]) != rank:
                continue  # one of the two has merged since
            parts[k] = int(self._whole[rank])
            parts[right], after[k] = -1, after[right]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (rank := self._rank(parts[left], parts[after[left]])) < _NEVER:
                    heapq.heappush(heap, (rank, left))
        return [part for part in parts if part >= 0]

    def stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids for texts without ASCII white space: where each text's ids start and how many there are."""
        joined, usual = " ".join(texts), np.ones(len(texts), bool)
        if self._added_pattern.search(joined) or len(joined.split()) != len(texts):
            usual = np.array([len(t.split()) == 1 and not self._added_pattern.search(t) for t in texts], bool)
            joined = " ".join([t for t, u in zip(texts, usual, strict=True) if u])
        parts = self._normalize(joined).split(" ") if joined else []
        if len(parts) != usual.sum():
            usual, parts = np.zeros(len(texts), bool), []
        # Latin letters alone are one word.
        plain = np.array([p.isalpha() and max(p) < "\u0370" for p in parts], bool)
        owners = np.flatnonzero(usual)
        groups = [(owners[plain], *self.words([p for p, one in zip(parts, plain, strict=True) if one]))]
        words, own = self._cut([p for p, one in zip(parts, plain, strict=True) if not one])
        groups.append((owners[~plain][own], *self.words(words)))
        for k in np.flatnonzero(~usual).tolist():
            ids = self._with_added(texts[k])
            groups.append((np.array([k]), ids, np.array([len(ids)])))

        starts, counts, size = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), 0
        for owner, ids, each in groups:
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            starts[owner[first]] = size + (np.cumsum(each) - each)[first]
            counts += np.bincount(owner, each, len(texts)).astype(np.int64)
            size += len(ids)
        return np.concatenate([ids for _, ids, _ in groups]).astype(np.uint32), starts, counts

    def _cut(self, parts: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of normalized texts, and the text that each comes from; the file's rules never look across a space."""
        text = " ".join(parts)
        spans = [span for _, span in self._split(text)] if text else []
        ends = np.cumsum([len(part) + 1 for part in parts])
        return [text[a:b] for a, b in spans], np.searchsorted(ends, [a for a, _ in spans], "right").astype(np.int64)

    def _with_added(self, text: str) -> np.ndarray:
        out, at = [], 0
        for found in [*self._added_pattern.finditer(text), None]:
            words, _ = self._cut([self._normalize(text[at : found.start() if found else None])])
            out += [self.words(words)[0], np.array([self._added[found[0]]] if found else [], np.int64)]
            at = found.end() if found else at
        return np.concatenate(out)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, none for a null one."""
        for _, _, raw, offsets in text_slices(texts, TOGETHER):
            starts, ends, rows = word_spans(raw, offsets)
            inside = np.zeros(len(raw) + 1, np.int8)
            inside[starts] += 1
            inside[ends] -= 1
            letters = raw[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
            places = np.append(0, np.cumsum(ends - starts))
            distinct = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters)).dictionary_encode()
            pool, starts, counts = self.stretches(distinct.dictionary.to_pylist())
            which = distinct.indices.to_numpy()
            ends = np.cumsum(counts[which])
            total = int(ends[-1]) if len(ends) else 0
            ids = pool[np.repeat(starts[which] - ends + counts[which], counts[which]) + np.arange(total)]
            yield from np.split(ids, np.append(0, ends)[rows[1:-1]])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with spaces between, as these vocabularies decode; ids outside the vocabulary are dropped."""
        if len(ids) and ids.max() >= len(self.tokens):
            ids = ids[ids < len(self.tokens)]
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_words(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, tokens, decoded) for every row: the ids of its whole text, and the text that they decode to.

    `tokens` are little-endian unsigned 32-bit integers. A null, empty or blank
    text has none and decodes to empty text. The strings of added tokens in a text
    become those tokens. Repeated rows and null ids stay, other columns are
    ignored, and an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            at, held, size = 0, [], 0
            for ids in bpe.encode(batch.column("text")):
                held.append(ids)
                size += len(ids)
                if size > 1 << 20:
                    yield _encoded(bpe, batch.column("doc_id").slice(at, len(held)), held)
                    at, held, size = at + len(held), [], 0
            yield _encoded(bpe, batch.column("doc_id").slice(at), held)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, tokens binary, decoded string")


def _encoded(bpe: WordBpe, doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
    tokens = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
    return pa.RecordBatch.from_arrays([doc_ids, tokens, pa.array(map(bpe.decode, ids), pa.string())], ["doc_id", "tokens", "decoded"])


def decode_words(encoded: DataFrame, tokenizer: str, tokens_column: str = "tokens") -> DataFrame:
    """All columns but the ids, and `decoded`, the text of each row's ids; null ids decode to empty text."""
    kept = [c for c in encoded.columns if c not in (tokens_column, "decoded")]
    rows = encoded.select(*kept, F.col(tokens_column).alias("decoded"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column("decoded").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit("")).schema)
