"""Word and n-gram hashes of whole texts, computed on byte arrays.

Texts are joined into one buffer and every word is hashed with a few array
operations, so a task spends nanoseconds per byte and no Python call per
word.  A word is a maximal run of the bytes that ``is_word`` marks; A-Z count
as a-z.  Two different words share a 64-bit hash with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BUFFER_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words that end at ASCII white space.
SPACE_WORDS = np.ones(256, dtype=bool)
SPACE_WORDS[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, letters and all non-ASCII characters.
LETTER_WORDS = np.zeros(256, dtype=bool)
LETTER_WORDS[ord("0") : ord("9") + 1] = True
LETTER_WORDS[ord("a") : ord("z") + 1] = True
LETTER_WORDS[0x80:] = True

_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_upto(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, n), [[_STEP], [_STEP_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class HashedWords:
    """Word hashes of several texts; those of text i lie in bounds[i]:bounds[i + 1]."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    def last_word(self) -> np.ndarray:
        """For each word, the bound at which its text ends."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))


def hash_words(texts: list[bytes], is_word: np.ndarray) -> Iterator[HashedWords]:
    """Hashed words of all texts, a few megabytes at a time; texts stay whole."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < _BUFFER_BYTES):
            size += len(texts[end]) + 1
            end += 1
        yield _hash_buffer(texts[start:end], start, is_word)
        start = end


def _hash_buffer(texts: list[bytes], first: int, is_word: np.ndarray) -> HashedWords:
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers_upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return HashedWords(first, hashes, np.searchsorted(starts, text_starts))


def ngram_hashes(hashes: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, one per start position."""
    count = max(len(hashes) - n + 1, 0)
    out = np.full(count, seed, dtype=np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_STEP) + hashes[i : i + count])
    return out
