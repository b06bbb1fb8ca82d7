"""Words and word shingles of whole texts as 64-bit hashes, many documents at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z fold to a-z. All of these are single bytes in
UTF-8, so the text never has to be decoded. Hashing is vectorised: prefix sums
of a polynomial over the bytes give the hash of any byte range at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: A random-looking 64-bit value for each folded byte.
_VALUE = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLD]
_SHINGLE = np.random.Generator(np.random.PCG64(20240502)).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; one-to-one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) for runs of rows of about `max_bytes`.

    A longer text forms a run of its own; a null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (one more at the end)."""
    n = len(raw)
    word = np.zeros(n + 1, bool)
    np.logical_not(_SPACE[raw], out=word[:n])
    starts_here, ends_here = word.copy(), word.copy()
    starts_here[1:] &= ~word[:-1]
    ends_here[:-1] &= ~word[1:]
    if n:
        first = offsets[:-1][offsets[:-1] < n]
        starts_here[first] = word[first]
        last = offsets[1:][offsets[1:] > 0] - 1
        ends_here[last] = word[last]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)


def range_hashes(raw: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from start and end bytes to one 64-bit hash per range, equal for ranges equal after folding A-Z."""
    powers, inverse = _power_tables(len(raw) + 1)
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[raw] * powers[: len(raw)], out=prefix[1:], dtype=np.uint64)
    return lambda starts, ends: mix((prefix[ends] - prefix[starts]) * inverse[starts])


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, equal for words equal after folding A-Z."""
    return range_hashes(raw)(starts, ends)


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of `width` words.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    n = len(hashes)
    runs = np.zeros(max(n - width + 1, 0), np.uint64)
    for k in range(width):
        runs += hashes[k : k + len(runs)] * _SHINGLE[k]
    runs = mix(runs)
    out = []
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - start >= width:
            own = np.sort(runs[start : end - width + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif end > start:
            short = (hashes[start:end] * _SHINGLE[: end - start]).sum(dtype=np.uint64)
            out.append(mix(np.array([short]) + _SHINGLE[63 - (end - start)]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
