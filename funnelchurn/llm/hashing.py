"""64-bit fingerprints of words, word sequences and byte windows, computed with numpy.

All of them are polynomial hashes modulo 2**64 whose sums are running totals over the text, so the
fingerprint of any stretch is a difference of two totals. Words are runs of characters other than
ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_STEP = np.array([pow(0xD1342543DE82EF95, i + 1, 2**64) for i in range(64)], dtype=np.uint64)
#: Words are hashed in stretches of about this many bytes, so a long text needs little memory.
_STRETCH = 1 << 20
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; grown as longer stretches need it."""
    known = _tables.get(base)
    if known is None or len(known) < size:
        known = np.full(1 << int(max(size - 1, 1)).bit_length(), base, dtype=np.uint64)
        known[0] = 1
        known = _tables[base] = np.cumprod(known)
    return known[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes of words: all but ASCII white space, or letters, digits and whatever isn't ASCII.
_VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def word_spans(x: np.ndarray, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text's bytes."""
    inside = np.zeros(len(x) + 2, np.int8)
    inside[1:-1] = (_LETTERS if letters else _VISIBLE)[x]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(text: str) -> np.ndarray:
    """One fingerprint for each word of ``text``, in order."""
    x = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return span_hashes(x, *word_spans(x))


def span_hashes(x: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint for each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STRETCH, "right")))
        a, b = starts[i], ends[j - 1]
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_LOWER[x[a:b]] * _powers(_BASE, b - a), out=total[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (total[e] - total[s]) * _powers(_INVERSE, b - a)[s]
        i = j
    return mix(out)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``words`` words.

    A text with fewer words has its whole word sequence as its only shingle; one without words
    has none.
    """
    h = word_hashes(text)
    size = min(words, len(h))
    if not size:
        return h
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total += h[i:len(h) - size + 1 + i] * _STEP[i % 64]
    return np.unique(mix(total))


def window_hashes(x: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each window of ``size`` bytes of ``x``."""
    n = len(x) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(x) + 1, np.uint64)
    np.cumsum((x.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(x)), out=total[1:])
    return mix((total[size:] - total[:n]) * _powers(_INVERSE, n))


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """The least value in each run of ``width`` values, in linear time."""
    n = len(h) - width + 1
    if n <= 0:
        return h[:0]
    full = np.concatenate([h, np.full(-len(h) % width, np.iinfo(h.dtype).max, h.dtype)])
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])
