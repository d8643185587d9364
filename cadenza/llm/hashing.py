"""Vectorised hashes of byte strings and of runs of words inside one text.

A prefix polynomial hash gives the hash of any substring from two array
look-ups, so the hashes of all word shingles or of all fixed-length windows of
a text are a few numpy operations, whatever the number of shingles.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte, so that similar bytes share nothing.
_BYTES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: int, n: int) -> np.ndarray:
    known = _powers[kind]
    if len(known) < n:
        size = max(n, 2 * len(known))
        steps = np.full(size, np.uint64(base), np.uint64)
        steps[0] = 1
        _powers[kind] = known = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


class PrefixHash:
    """Hashes of the substrings of one byte string."""

    def __init__(self, data: bytes | np.ndarray):
        b = np.frombuffer(data, np.uint8) if isinstance(data, (bytes, bytearray, memoryview)) else data
        self.sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTES[b] * _power("up", _BASE, len(b)), dtype=np.uint64, out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal substrings [start, end), but with weak low bits."""
        return (self.sums[end] - self.sums[start]) * _power("down", _INVERSE, len(self.sums))[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of every substring [start, end)."""
        return mix64(self.raw(start, end))


def _sliding(f: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """f over each run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = f(x[:-step], x[step:])
        done += step
    return x


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that are the smallest of some run of ``width`` neighbours.
    Equal runs give equal positions, so these can stand for the whole run."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    edge = np.zeros(width - 1, hashes.dtype)
    least = np.concatenate((edge, _sliding(np.minimum, hashes, width), edge))
    return np.flatnonzero(hashes == _sliding(np.maximum, least, width))


def word_hashes(text: bytes, words: int) -> tuple[np.ndarray, int]:
    """(hash of each run of ``words`` words in order, number of words) of a
    text whose A-Z count as a-z and whose words are parted by ASCII white
    space.  A shorter text gives its whole word sequence as one hash; a text
    without words gives none."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64), 0
    joined = np.frombuffer(b" ".join(parts), np.uint8)
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    n = len(parts)
    k = min(words, n)
    return PrefixHash(joined).of(starts[: n - k + 1], ends[k - 1:]), n
