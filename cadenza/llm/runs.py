"""Periodic runs: stretches of a text that repeat the same few words.

A run is a stretch of words that are equal a period apart and that no neighbouring
word continues.  Every run holds a Lyndon word (one that sorts before all its
proper endings) that is the longest such word to start at its place, under the
usual order of words or under the reversed one (Bannai et al., "The Runs Theorem",
2017).  So the runs of a text are found among 2n candidates:

1. The first phase of Baier's suffix sorter groups all suffixes by the longest
   Lyndon word that they start with ("Linear-time Suffix Sorting", 2016).  It is
   done once for each order, and gives the lengths of these words directly.
2. Each such word is taken as one period and extended to both sides as far as
   words a period apart agree, by hashes and binary search.

Runs of interest hold several periods, so all their windows of five words occur
twice at least.  Only stretches made of such windows are searched; most texts have
none.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import mix64, word_hashes

#: Every run of interest has at least so many words and periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: In such a run every window of so many words occurs twice.
_WINDOW = 5


class Run(NamedTuple):
    start: int
    length: int
    period: int


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes are kept in groups that share the Lyndon word known so far, in sorted
    order: ``order`` lists them, and a group is named by where it begins.  Groups
    are finished from the last to the first.  A finished group's suffixes each
    extend the nearest suffix before them that is in an earlier group; suffixes
    extended more often come after those extended less often.
    """
    n = len(letters)
    first = np.argsort(letters, kind="stable")
    _, begin, size = np.unique(letters[first], return_index=True, return_counts=True)
    group = np.empty(n, np.int64)
    group[first] = np.repeat(begin, size)
    group, order = group.tolist(), first.tolist()
    place = np.argsort(first).tolist()
    end = dict(zip(begin.tolist(), (begin + size).tolist()))
    length, before = [1] * n, list(range(-1, n - 1))
    done = n
    while done:
        current = group[order[done - 1]]
        members = sorted(order[current:done])
        own = length[members[0]]
        extended: Counter[int] = Counter()
        for i in members:
            j, passed = before[i], []
            while j >= 0 and group[j] >= current:
                passed.append(j)
                j = before[j]
            before[i] = j
            for k in passed:
                before[k] = j
            if j >= 0:
                extended[j] += 1
        by_times: dict[int, list[int]] = {}
        for j, times in extended.items():
            by_times.setdefault(times, []).append(j)
        for times in sorted(by_times, reverse=True):
            split: dict[int, int] = {}
            for j in by_times[times]:
                # Move the suffix to the end of its group ...
                old = group[j]
                last = split.get(old, end[old]) - 1
                other = order[last]
                order[place[j]], order[last] = other, j
                place[other], place[j] = place[j], last
                split[old] = last
                length[j] += times * own
            # ... and make those moved a group of their own.
            for old, start in split.items():
                if start > old:
                    end[start], end[old] = end[old], start
                    for k in range(start, end[start]):
                        group[order[k]] = start
        done = current
    return np.array(length, np.int64)


class _Common:
    """How far two places of one word sequence agree, forwards and backwards."""

    def __init__(self, letters: np.ndarray):
        self.letters, self.n = letters, len(letters)
        values = mix64(letters.astype(np.uint64) + np.uint64(1))
        # hashes[b][i]: the hash of the 2**b words from i on.
        self.hashes = [values]
        while 2 << (len(self.hashes) - 1) <= self.n:
            last, half = self.hashes[-1], 1 << (len(self.hashes) - 1)
            self.hashes.append(mix64(last[:-half] * np.uint64(3) + mix64(last[half:])))

    def after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from i and j > i on."""
        out = np.zeros(len(i), np.int64)
        for b in reversed(range(len(self.hashes))):
            fits = np.flatnonzero(j + out + (1 << b) <= self.n)
            same = self.hashes[b][i[fits] + out[fits]] == self.hashes[b][j[fits] + out[fits]]
            out[fits[same]] += 1 << b
        return out

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words that end before i and j > i."""
        out = np.zeros(len(i), np.int64)
        for b in reversed(range(len(self.hashes))):
            fits = np.flatnonzero(i - out >= 1 << b)
            same = (self.hashes[b][i[fits] - out[fits] - (1 << b)]
                    == self.hashes[b][j[fits] - out[fits] - (1 << b)])
            out[fits[same]] += 1 << b
        return out


def runs_of(letters: np.ndarray) -> list[Run]:
    """All runs of interest in a sequence of numbers, by start and period."""
    common, found = _Common(letters), set()
    for key in (letters, -letters):
        period = lyndon_lengths(key)
        at = np.flatnonzero(np.arange(len(letters)) + period < len(letters))
        q = period[at]
        back, on = common.before(at, at + q), common.after(at, at + q)
        ok = back + q + on >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.update(map(Run._make, zip((at - back)[ok].tolist(), (back + q + on)[ok].tolist(), q[ok].tolist())))
    for start, length, q in found:
        if not np.array_equal(letters[start: start + length - q], letters[start + q: start + length]):
            raise ArithmeticError("two different word sequences have one 64-bit hash")
    return sorted(found, key=lambda r: (r.start, r.period))


def _repetitive_stretches(text: bytes) -> list[tuple[int, int]]:
    """(start, end) in words of the stretches that can hold a run."""
    windows, n = word_hashes(text, _WINDOW)
    if n < LEAST_WORDS:
        return []
    order = np.argsort(windows, kind="stable")
    twin = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows) + 2, bool)
    again[1 + order[1:][twin]] = again[1 + order[:-1][twin]] = True
    edges = np.flatnonzero(np.diff(again.view(np.int8)))
    return [(a, b + _WINDOW - 1) for a, b in edges.reshape(-1, 2).tolist() if b + _WINDOW - 1 - a >= LEAST_WORDS]


def periodic_runs(text: bytes) -> list[Run]:
    """All runs of interest of a text, in words, by start and period."""
    stretches = _repetitive_stretches(text)
    if not stretches:
        return []
    words, found = text.split(), []
    for start, end in stretches:
        numbers: dict[bytes, int] = {}
        letters = np.array([numbers.setdefault(w, len(numbers)) for w in words[start:end]])
        found += [Run(start + r.start, r.length, r.period) for r in runs_of(letters)]
    return found


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words, one space apart, with only the first period of each run."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period: start + length] = False
        words = [w for w, k in zip(words, keep.tolist()) if k]
    return b" ".join(words)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text and the text without its repeats.

    Returns (id, runs, collapsed), one row per document.  ``runs`` holds the
    start, length and period, in words, of every run of at least ``LEAST_WORDS``
    words and ``LEAST_PERIODS`` periods, by start and period.  ``collapsed`` has
    the remaining words, one space apart: of every run, only its first period
    stays.  Words are parted by ASCII white space and compared as they are.

    A null text counts as empty and has no runs; null and repeated ids are kept as
    they are.  An empty table gives an empty result; other columns are not read.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            runs = [periodic_runs(t) for t in texts]
            yield pd.DataFrame({
                "id": batch["id"], "runs": [[r._asdict() for r in found] for found in runs],
                "collapsed": [collapse(*x).decode() for x in zip(texts, runs)]})
    schema = "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(search, schema).withColumnRenamed("id", id_col))


def longest_run(runs: Column) -> Column:
    """The longest run; of equally long ones the first, then that of the shortest
    period.  Null without runs."""
    return F.get(F.array_sort(runs, lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                              .when(a["start"] != b["start"], a["start"] - b["start"])
                              .otherwise(a["period"] - b["period"]).cast("int")), 0)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest, and digests of the list of
    all runs and of the collapsed text."""
    found = find_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", longest_run(F.col("runs")))
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
