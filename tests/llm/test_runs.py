"""Periodic runs against a search over all periods."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            shorter = any(q % p == 0 and words[start: start + length - p] == words[start + p: start + length]
                          for p in range(1, q))
            if length >= max(6, 4 * q) and i > start and not shorter:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng, n: int) -> list[str]:
    words: list[str] = []
    while len(words) < n:
        few = rng.integers(0, 5, int(rng.integers(1, 9))).tolist()
        words += few * int(rng.integers(1, 8)) + rng.integers(0, 50, int(rng.integers(0, 9))).tolist()
    return [f"w{k}" for k in words]


def test_lyndon_lengths():
    rng = np.random.default_rng(3)
    for _ in range(300):
        word = rng.integers(0, int(rng.integers(1, 5)), int(rng.integers(1, 25)))
        letters = word.tolist()
        longest = [max(e - i for e in range(i + 1, len(letters) + 1)
                       if all(letters[i:e] < letters[k:e] for k in range(i + 1, e))) for i in range(len(letters))]
        assert runs.lyndon_lengths(word).tolist() == longest


def test_runs_equal_those_of_a_search_over_all_periods():
    rng = np.random.default_rng(4)
    for _ in range(300):
        letters = rng.integers(0, int(rng.integers(1, 4)), int(rng.integers(1, 60)))
        assert runs.runs_of(letters) == all_runs(letters.tolist())
        words = made_up_words(rng, 150)
        assert runs.periodic_runs(" ".join(words).encode()) == all_runs(words)


def test_very_long_repetitive_texts():
    for few in (1, 2, 7):
        n = 200_000
        found = runs.periodic_runs(b" ".join(b"w%d" % (i % few) for i in range(n)))
        assert found == [(0, n, few)]


def test_report_over_documents(spark):
    rng = np.random.default_rng(5)
    texts = [(i, "\t".join(made_up_words(rng, 80))) for i in range(20)]
    texts += [(20, None), (21, ""), (22, " \n"), (23, "a A a A a A a A"), (23, "a a a a a"), (24, "é " * 7)]
    # Extra columns with names that the operator uses.
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in texts], "text string, doc_id long, runs string, start int")
    got = sorted(map(tuple, runs.run_report(docs).collect()), key=str)

    def line(i, text):
        words = (text or "").split()
        found = all_runs(words)
        best = min(found, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        return (i, len(found), *best, found and 1000 * best[1] // best[2] or None,
                hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in found).encode()).hexdigest(),
                hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest())
    assert got == sorted((line(*x) for x in texts), key=str)
    assert runs.run_report(docs.where(F.lit(False))).count() == 0
