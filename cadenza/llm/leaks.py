"""Benchmark items that leaked into the corpus, also with small edits.

An item of m characters within e edits of a passage shares at least
m + 1 - q(e + 1) of its q-grams with it (the q-gram lemma), and their diagonals,
position in the text less position in the item, differ by at most e.  So:

1. a bit table drops the q-grams of a text that no item has;
2. the others are counted by item and by overlapping bands of diagonals, and
   only bands that reach the bound go on;
3. an alignment limited to the band counts the edits.

A repetitive item, such as a grid of numbers, shares each of its q-grams with many
places on many diagonals; there step 2 counts places of the text in wider bands.

Long items are also searched in overlapping windows, each like an item of its
own, so that a document that quotes only a part is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
#: Characters of benchmark text searched in one pass; more take more passes.
PER_PASS = 1_000_000
#: Length of the windows of longer items, and how far apart they start.
WINDOW, STEP = 200, 40
_BREAKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_TABLE = 22
#: An item that has one q-gram more often is repetitive.
REPEATED = 8
#: Shared q-grams counted at once, which bounds the memory that long texts take.
AT_ONCE = 2_000_000


def normalised(text: bytes | None) -> np.ndarray:
    """Words in lower case, with single spaces for all that parts them."""
    lower = (text or b"").decode("utf-8", "replace").lower().encode()
    return np.frombuffer(b" ".join(lower.translate(_BREAKS).split()), np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    if len(data) < Q:
        return np.empty(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    last = len(data) - Q + 1
    return (eight[:last] * np.uint64(0x9E3779B97F4A7C15)) ^ \
        (eight[Q - 8: Q - 8 + last] * np.uint64(0xC2B2AE3D27D4EB4F))


def pieces(item: np.ndarray) -> list[np.ndarray]:
    """The item and, if it is longer than a window, its windows."""
    last = len(item) - WINDOW
    starts = [*range(0, last, STEP), last] if last > 0 else []
    return [item, *(item[a: a + WINDOW] for a in starts)]


class _Short:
    """Items too short for q-grams, found as whole words in a row."""

    def __init__(self, items: dict[int, bytes]):
        self.items: dict[int, dict[bytes, list[int]]] = {}
        for k, item in items.items():
            self.items.setdefault(item.count(b" ") + 1, {}).setdefault(item, []).append(k)

    def find(self, text: np.ndarray) -> list[int]:
        words = text.tobytes().split() if self.items else []
        return [k for n, known in self.items.items()
                for run in known.keys() & {b" ".join(x) for x in zip(*(words[i:] for i in range(n)))}
                for k in known[run]]


def edits_within(item: np.ndarray, text: np.ndarray, first: int, last: int, most: int) -> int:
    """Fewest edits between ``item`` and a passage of ``text``, over alignments
    on the diagonals first .. last; more than ``most`` count as most + 1."""
    diagonals = np.arange(first, last + 1)
    ramp = np.arange(len(diagonals))
    inside = (diagonals >= 0) & (diagonals <= len(text))
    cost = np.where(inside, 0, most + 1)
    for i, c in enumerate(item.tolist(), 1):
        j = diagonals + i
        ok = (j >= 1) & (j <= len(text))
        differ = np.ones(len(j), np.int64)
        differ[ok] = text[j[ok] - 1] != c
        step = np.where(ok, cost + differ, most + 1)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)      # a character of the item is missing
        step = np.minimum.accumulate(step - ramp) + ramp      # the text has one more
        cost = np.where((j >= 0) & (j <= len(text)), step, most + 1)
        if cost.min() > most:
            break
    return min(int(cost.min()), most + 1)


class _Index:
    """The q-grams of some benchmark items and of their windows."""

    def __init__(self, bodies: dict[int, np.ndarray], budget: float):
        # Windows of a repetitive item may be equal; each is searched once.
        parts = {(k, x.tobytes()): None for k, body in bodies.items() for x in pieces(body)}
        self.items = [(k, x, len(x) == len(bodies[k])) for k, x in parts]
        sizes = np.array([len(x) for _, x, _ in self.items])
        self.edits = np.minimum((sizes * budget).astype(int), (sizes - Q) // Q)
        self.least = sizes + 1 - Q * (self.edits + 1)
        self.spread = self.edits.copy()
        grams, places = [], []
        for i, (_, x, _) in enumerate(self.items):
            gram = _grams(np.frombuffer(x, np.uint8))
            once, times = np.unique(gram, return_counts=True)
            if times.max() > REPEATED:
                # Every place in the text would match many in the item.  Count it
                # once, for all diagonals on which the item can reach it.
                self.spread[i] += len(gram) - 1
                grams.append(once)
                places.append(np.zeros(len(once), int))
            else:
                grams.append(gram)
                places.append(np.arange(len(gram)))
        self.width = 2 ** np.ceil(np.log2(self.spread + 1)).astype(int)
        gram = np.concatenate(grams)
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate(places)[order]
        self.known = np.zeros(1 << _TABLE, bool)
        self.known[self.gram >> np.uint64(64 - _TABLE)] = True

    def _bands(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, band) where enough q-grams are shared, in order."""
        grams = _grams(text)
        place = np.flatnonzero(self.known[grams >> np.uint64(64 - _TABLE)])
        low = np.searchsorted(self.gram, grams[place], "left")
        times = np.searchsorted(self.gram, grams[place], "right") - low
        place, low, times = (x[times > 0] for x in (place, low, times))
        keys, counts = [np.empty(0, int)], [np.empty(0, int)]
        total = np.cumsum(times)
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, AT_ONCE))
        for a, b in zip(cuts, [*cuts[1:], len(place)]):
            n = times[a:b]
            entry = np.repeat(low[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.item[entry]
            diagonal = np.repeat(place[a:b], n) - self.at[entry]
            width = self.width[item]
            band = diagonal // width
            # Bands overlap, so that some band has all shared q-grams.
            also = diagonal - band * width <= self.spread[item]
            # Diagonals start at most one item before the text.
            key = (item << 40) + band + (1 << 39)
            key, shared = np.unique(np.concatenate((key, key[also] - 1)), return_counts=True)
            keys.append(key)
            counts.append(shared)
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        shared = np.bincount(which, np.concatenate(counts), len(key))
        item = key >> 40
        enough = shared >= self.least[item]
        return item[enough], (key[enough] & ((1 << 40) - 1)) - (1 << 39)

    def find(self, text: np.ndarray) -> dict[int, tuple[int, int]]:
        """For each item found in a text how many characters of it, negated, and
        with how many edits: the whole item if possible, else its best window."""
        items, bands = self._bands(text)
        best: dict[int, tuple[int, int]] = {}
        whole_text = text.tobytes() if len(items) else b""
        cuts = np.flatnonzero(np.diff(items, prepend=-1))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(items)]):
            i = int(items[a])
            name, piece, whole = self.items[i]
            size, edits = best.get(name, (0, int(self.edits[i]) + 1))
            # An item comes before its windows.
            if not whole and (-size > len(piece) or edits == 0):
                continue
            if piece in whole_text:
                best[name] = (-len(piece), 0)
                continue
            data, spare, width = np.frombuffer(piece, np.uint8), int(self.edits[i]), int(self.width[i])
            most = min(spare, edits - 1)
            for first, last in _joined(bands[a:b] * width - spare,
                                       bands[a:b] * width + width + int(self.spread[i]) + spare):
                edits = edits_within(data, text, first, last, most)
                if edits <= most:
                    best[name] = (-len(piece), edits)
                    most = edits - 1
        return best


def _joined(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of diagonals, given in order, with those that overlap joined up to
    a length at which an alignment's rows still fit a processor's cache."""
    start, end = int(first[0]), int(last[0])
    for a, b in zip(first[1:].tolist(), last[1:].tolist()):
        if a <= end and b - start <= 1 << 15:
            end = b
        else:
            yield start, end
            start, end = a, b
    yield start, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, budget: float = 0.05,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in a document, whole or in part, with at most
    ``budget`` edits per character.

    Returns (id, item_id, edits, item_chars, found_chars), one row for each
    document and item found in it.  An item of more than 200 bytes counts as
    found if 200 bytes of it are; ``found_chars`` is what ``edits`` refers to, the
    whole item or one window.  Case, punctuation and white space do not count.
    Items shorter than 12 bytes must occur as the same whole words, and for items
    under 240 bytes the budget is what the q-gram bound can tell, at least one
    edit from 24 bytes.  Null and empty texts contain and match nothing; null and
    repeated ids are reported as they are.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"),
                             F.col(item_text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    schema = "id long, item_id long, edits int, item_chars int, found_chars int"
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PER_PASS
    out = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = [(r["id"], normalised(r["text"])) for r in
                items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()]
        part = [(i, x) for i, x in part if len(x)]
        if not part:
            continue
        names, bodies = zip(*part)

        def search(batches: Iterator[pd.DataFrame], names=names, bodies=bodies) -> Iterator[pd.DataFrame]:
            long = {k: x for k, x in enumerate(bodies) if len(x) >= Q}
            index = _Index(long, budget) if long else None
            short = _Short({k: x.tobytes() for k, x in enumerate(bodies) if len(x) < Q})
            for batch in batches:
                found = []
                for i, text in batch.itertuples(index=False):
                    text = normalised(text)
                    best = {k: (-len(bodies[k]), 0) for k in short.find(text)}
                    best |= index.find(text) if index else {}
                    found += [(i, names[k], edits, len(bodies[k]), -size)
                              for k, (size, edits) in sorted(best.items())]
                yield pd.DataFrame(found, columns=["id", "item_id", "edits", "item_chars", "found_chars"])
        out = out.union(texts.mapInPandas(search, schema))
    return out.withColumnRenamed("id", id_col)


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
