"""Fast similarity sketches of word-shingle sets.

A sketch has a fixed number of coordinates, and two sets agree on a coordinate
with a probability equal to their Jaccard similarity.  Each round throws every
shingle into one hashed bin and a coordinate keeps the smallest value of the
first round that reached it.  A round costs one hash per shingle, not one per
shingle and coordinate; small sets need more rounds, and the last rounds put
every shingle into one given bin each, so every coordinate of a set that is
not empty is filled (Dahlgaard, Knudsen and Thorup, "Fast Similarity
Sketching", 2017).
"""

from __future__ import annotations

import numpy as np

from cadenza.llm.hashing import mix64

_SEED = np.uint64(0xD6E8FEB86659FD93)


def similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (a power of two) coordinates of a non-empty set of hashes,
    given in ascending order."""
    shift = np.uint64(64 - (size.bit_length() - 1))
    # First round: the bin is the leading bits, so each bin's minimum is the
    # first hash at or after the start of the bin.
    starts = np.arange(size, dtype=np.uint64) << shift
    out = shingles[np.minimum(np.searchsorted(shingles, starts), len(shingles) - 1)]
    open_ = (out >> shift) != np.arange(size, dtype=np.uint64)
    first, at_once = 1, 1 + size // len(shingles)
    while open_.any():
        rounds = np.arange(first, min(first + at_once, 2 * size), dtype=np.uint64)
        h = mix64(shingles[None, :] + rounds[:, None] * _SEED)
        bins = (h >> shift).astype(np.int64)
        bins[rounds >= size] = rounds[rounds >= size, None].astype(np.int64) - size
        row, col = np.nonzero(open_[bins])
        bins, h = bins[row, col], h[row, col]
        order = np.lexsort((h, row, bins))
        filled, least = np.unique(bins[order], return_index=True)
        out[filled] = h[order[least]] + rounds[row[order[least]]]
        open_[filled] = False
        first += at_once
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` coordinates, distinct between bands."""
    bands = sketch.reshape(-1, rows)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64) * _SEED
    for j in range(rows):
        key = mix64(key ^ bands[:, j])
    return key.view(np.int64)
