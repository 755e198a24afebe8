"""Words of UTF-8 texts as stable 64-bit hashes, computed with numpy inside tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes depend on the bytes alone, so every executor gets the same.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=np.bool_)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_WORD_VALUES = np.where(_SPACE, np.uint64(0), BYTE_VALUES)


class _Powers:
    """Powers of the hash base and of its inverse, extended to the longest text seen."""

    forth = np.ones(1, dtype=np.uint64)
    back = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forth) < n:
            size = 1 << max(16, (n - 1).bit_length())
            cls.forth = np.cumprod(np.full(size, _STEP, dtype=np.uint64))
            cls.back = np.cumprod(np.full(size, _STEP_BACK, dtype=np.uint64))
        return cls.forth, cls.back


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def byte_codes(data: bytes, fold: bool = False) -> np.ndarray:
    """The bytes as an array; ``fold`` lower-cases A to Z."""
    codes = np.frombuffer(data, dtype=np.uint8)
    return _LOWER[codes] if fold else codes


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin."""
    word = ~_SPACE[codes]
    word[1:] &= _SPACE[codes[:-1]]
    return np.flatnonzero(word)


def word_ends(codes: np.ndarray) -> np.ndarray:
    """Byte positions of the last byte of each word."""
    word = ~_SPACE[codes]
    word[:-1] &= _SPACE[codes[1:]]
    return np.flatnonzero(word)


def word_hashes(codes: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """One hash per word, in text order."""
    starts = word_starts(codes) if starts is None else starts
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    forth, back = _Powers.upto(len(codes))
    sums = np.add.reduceat(_WORD_VALUES[codes] * forth[:len(codes)], starts)
    return mixed(sums * back[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words; none if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        out = out * np.uint64(_STEP) + words[j:j + n]
    return mixed(out)


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, an empty one none."""
    words = word_hashes(codes)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def segment_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per run of words, where ``first`` holds the position each run starts at."""
    forth, back = _Powers.upto(len(words))
    return mixed(np.add.reduceat(words * forth[:len(words)], first) * back[first])


def stretch_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per stretch of words from a start up to its end; stretches may overlap."""
    forth, back = _Powers.upto(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * forth[:len(words)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * back[starts])
