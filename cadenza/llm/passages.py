"""Passages that documents share, also where single words differ.

1. Runs of five words with the smallest hash of their neighbourhood are the
   seeds.  Each is matched with its first occurrence in the corpus, so a passage
   in many documents gives one match per document, not all pairs.  Parts of a
   passage may occur alone in earlier documents; so pairs of seeds some way
   apart whose first documents differ are matched too, each with the first
   document that has both.
2. The matches of two documents are chained: collinear matches add up, and
   words skipped in either document cost.  The best predecessor is the largest
   prefix of a Fenwick tree.
3. All chains, be they a single seed, are aligned word by word, which sets the
   ends of a passage and how much of it agrees.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.hashing import mix64, window_minima, word_hashes

SEED_WORDS = 5
#: Any run of SEED_WORDS + WIDTH - 1 equal words holds a common seed.
WIDTH = 8
#: How many words after a seed its partners start: one partner in each range, the
#: one with the smallest hash, so that edits between the two do not matter.
APART = ((25, 35), (35, 45))
#: Matches on one diagonal with at most so many words between them are one segment.
JOINED = 40
#: Cost of a skipped word, against 1 for a matched one.
GAP_COST = 0.15
#: Words beyond a chain's ends that are aligned too.
MARGIN = 50
#: Places in the earlier document are rounded to so many words, so that
#: documents sharing a passage also share the slice they are aligned with.
GRID = 64


def _seeds(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                h, _ = word_hashes(text, SEED_WORDS)
                at = window_minima(h, WIDTH)
                found.append((at, h[at]))
            if found:
                at, seed = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"id": np.repeat(batch["id"], [len(a) for a, _ in found]),
                                    "at": at, "seed": seed.view(np.int64)})
    return docs.mapInPandas(rows, "id long, at long, seed long")


def seed_pairs(at: np.ndarray, seed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, words between the starts, hash) of the pairs of seeds, given by
    ascending ``at``, that do not have one ``first`` document:
    if they do, it is matched by each of them already."""
    found = []
    for low, high in APART:
        start, end = np.searchsorted(at, at + low), np.searchsorted(at, at + high)
        best = np.full(len(at), -1)
        for step in range(high - low):
            i = np.flatnonzero(start + step < end)
            j = start[i] + step
            better = (first[i] != first[j]) & ((best[i] < 0) | (seed[j] < seed[best[i]]))
            best[i[better]] = j[better]
        i = np.flatnonzero(best >= 0)
        j = best[i]
        found.append((at[i], at[j] - at[i], mix64(seed[i].view(np.uint64) * np.uint64(3)
                                                  + mix64(seed[j].view(np.uint64))).view(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def _paired(seeds: DataFrame) -> DataFrame:
    """The pairs of seeds (id, at, seed, other) of every document."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at, seed, first = (np.concatenate(batch[c].to_list()) for c in ("at", "seed", "first"))
                # All documents in one sequence, too far apart for pairs between them.
                at = at + np.repeat(np.arange(len(batch)) << 40, batch["at"].str.len())
                at, apart, pair = seed_pairs(at, seed, first)
                yield pd.DataFrame({"id": batch["id"].to_numpy()[at >> 40], "at": at & ((1 << 40) - 1),
                                    "apart": apart, "seed": pair})
    by_document = seeds.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("at", "seed", "other"))).alias("all"))
    return (by_document.select("id", "all.at", "all.seed", F.col("all.other").alias("first"))
            .mapInPandas(rows, "id long, at long, apart long, seed long"))


def _first(seeds: DataFrame, *place: str) -> DataFrame:
    """The first occurrence of every seed that several documents have."""
    return (seeds.groupBy("seed").agg(F.min(F.struct("id", *place)).alias("first"),
                                      F.max("id").alias("last"))
            .where("last > first.id").select("seed", "first")
            # Read back, so that Spark can split a very frequent seed in the join.
            .checkpoint())


def best_chains(at: np.ndarray, there: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chain the matches (at, there), given by ascending ``at``.

    Matches next to each other on one diagonal form a segment (start, end,
    start there).  Returns the chains of segments, in order, with the most
    matched words less GAP_COST for each word skipped on either side; every
    segment is in one chain.
    """
    if len(at) == 1:
        return [[(int(at[0]), int(at[0]) + SEED_WORDS, int(there[0]))]]
    by_diagonal = np.lexsort((at, at - there))
    a, d = at[by_diagonal], (at - there)[by_diagonal]
    cut = np.flatnonzero((np.diff(d) != 0) | (np.diff(a) > JOINED)) + 1
    start = a[np.concatenate(([0], cut))]
    end = a[np.concatenate((cut - 1, [len(a) - 1]))] + SEED_WORDS
    shift = d[np.concatenate(([0], cut))]
    n = len(start)
    score, last = (end - start).astype(float), np.full(n, -1)
    if n > 1:
        # Reach a segment at its start, after all segments that end before it.
        ends_there = end - shift
        ranks = np.unique(ends_there)
        slot = np.searchsorted(ranks, ends_there) + 1
        upto = np.searchsorted(ranks, start - shift, "right")
        tree = [(-np.inf, -1)] * (len(ranks) + 1)
        ended = iter(np.argsort(end, kind="stable").tolist())
        waiting = next(ended)
        for j in np.argsort(start, kind="stable").tolist():
            while waiting is not None and end[waiting] <= start[j]:
                value = (score[waiting] + GAP_COST * (end[waiting] + ends_there[waiting]), waiting)
                k = slot[waiting]
                while k < len(tree):
                    tree[k] = max(tree[k], value)
                    k += k & -k
                waiting = next(ended, None)
            k, best = upto[j], (-np.inf, -1)
            while k:
                best = max(best, tree[k])
                k -= k & -k
            gain = best[0] - GAP_COST * (2 * start[j] - shift[j])
            if gain > 0:
                score[j] += gain
                last[j] = best[1]
    chains, used = [], np.zeros(n, bool)
    for j in np.argsort(-score, kind="stable").tolist():
        chain = []
        while j >= 0 and not used[j]:
            used[j] = True
            chain.append((int(start[j]), int(end[j]), int(start[j] - shift[j])))
            j = last[j]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chained(pairs: DataFrame) -> DataFrame:
    """One row per chain, with the words to align in the other document."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id_, other, at, there in zip(*(batch[c] for c in ("id", "other", "at", "there"))):
                for c in best_chains(at, there):
                    low, high = c[0][2] - MARGIN, c[-1][2] + c[-1][1] - c[-1][0] + MARGIN
                    out.append((id_, other, max(0, low // GRID * GRID), -(-high // GRID) * GRID,
                                [x for segment in c for x in segment]))
            yield pd.DataFrame(out, columns=["id", "other", "from", "to", "chain"])
    return pairs.select("id", "other", "matches.at", "matches.there").mapInPandas(
        rows, "id long, other long, `from` long, `to` long, chain array<long>")


def align(chain: list[tuple[int, int, int]], words: np.ndarray, low: int,
          others: np.ndarray, other_low: int) -> tuple[int, int, int, int, int]:
    """Align a chain: (start, end, start there, end there, equal words).

    Between two segments the alignment changes its diagonal once, where most
    words agree.  Outside the chain it goes on while at least half of the words
    agree.
    """
    def equal(start: int, end: int, shift: int) -> np.ndarray:
        same = np.zeros(max(0, end - start), bool)
        # Only where both documents have words.
        first = max(start, low, shift + other_low)
        last = min(end, low + len(words), shift + other_low + len(others))
        if first < last:
            there = first - shift - other_low
            same[first - start: last - start] = words[first - low: last - low] == others[there: there + last - first]
        return same

    def reach(same: np.ndarray) -> int:
        if not len(same):
            return 0
        gains = (2 * same.view(np.int8) - 1).cumsum()
        best = len(gains) - int(gains[::-1].argmax())
        return best if gains[best - 1] >= 0 else 0

    total = sum(int(equal(s, e, s - t).sum()) for s, e, t in chain)
    for (s, e, t), (s2, _, t2) in zip(chain, chain[1:]):
        before, after = equal(e, s2, s - t), equal(e, s2, s2 - t2)
        total += int((np.concatenate(([0], np.cumsum(before)))
                      + np.concatenate((np.cumsum(after[::-1])[::-1], [0]))).max())
    (s, _, t), (s2, e2, t2) = chain[0], chain[-1]
    left = equal(s - MARGIN, s, s - t)[::-1]
    right = equal(e2, e2 + MARGIN, s2 - t2)
    a, b = reach(left), reach(right)
    return (s - a, e2 + b, t - a, t2 + e2 - s2 + b,
            total + int(left[:a].sum()) + int(right[:b].sum()))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_words: int = 50, agreement: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document (one
    with a smaller id) has too, with at least ``agreement`` of the words equal.

    Returns (id, start, end, other_id, other_start, other_end, equal_words),
    one row per passage and earlier document; words are counted from 0, A-Z
    count as a-z and words are parted by ASCII white space.  Passages found
    through different earlier documents may overlap.  A passage can be missed
    if no five words in a row agree, or if earlier documents have its seeds and
    their pairs in several shorter pieces.

    Null and empty texts and rows with a null id have no passages.  Rows that
    repeat an id stand for one document and do not match each other.  An empty
    table gives an empty result; other columns are not read.
    """
    texts = (docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("binary").alias("text"))
             .where("id IS NOT NULL AND text IS NOT NULL"))
    seeds = _seeds(texts)
    known = (seeds.join(_first(seeds, "at"), "seed")
             .select("id", "at", "seed", F.col("first.id").alias("other"), F.col("first.at").alias("there"))
             .checkpoint())
    # All seeds of a shared passage are in ``known``, in the first document too.
    paired = _paired(known).checkpoint()
    ends = F.array(F.struct("at", F.col("first.at").alias("there")),
                   F.struct((F.col("at") + F.col("apart")).alias("at"),
                            (F.col("first.at") + F.col("first.apart")).alias("there")))
    wider = (paired.join(_first(paired, "at", "apart"), "seed").where("id > first.id")
             .select("id", F.col("first.id").alias("other"), F.inline(ends).alias("at", "there")))
    pairs = (known.where("id > other").select("id", "other", "at", "there").union(wider)
             .groupBy("id", "other")
             .agg(F.sort_array(F.collect_set(F.struct("at", "there"))).alias("matches")))
    chains = _chained(pairs).checkpoint()

    def words(text: bytes) -> np.ndarray:
        return (word_hashes(text, 1)[0] >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id_, text, lows, highs in batch.itertuples(index=False):
                h = words(text)
                out += [(id_, a, b, h[a:b]) for a, b in zip(lows.tolist(), highs.tolist())]
            yield pd.DataFrame(out, columns=["other", "from", "to", "words"])

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id_, text, *found in batch.itertuples(index=False):
                own = words(text)
                for other, start, chain, theirs in zip(*found):
                    segments = [tuple(x) for x in chain.reshape(-1, 3).tolist()]
                    s, e, s2, e2, same = align(segments, own, 0, theirs, int(start))
                    if e - s >= least_words and same >= agreement * max(e - s, e2 - s2):
                        out.append((id_, s, e, int(other), s2, e2, same))
            yield pd.DataFrame(out, columns=["id", "start", "end", "other_id", "other_start",
                                             "other_end", "equal_words"])

    ranges = (chains.select(F.col("other").alias("id"), "from", "to").distinct()
              .groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("ranges")))
    slices = (texts.join(ranges, "id").select("id", "text", "ranges.from", "ranges.to")
              .mapInPandas(sliced, "other long, `from` long, `to` long, words array<int>"))
    to_align = (chains.join(slices, ["other", "from", "to"]).groupBy("id")
                .agg(F.collect_list(F.struct("other", "from", "chain", "words")).alias("all")))
    found = (texts.join(to_align, "id").select("id", "text", "all.other", "all.from", "all.chain", "all.words")
             .mapInPandas(aligned, "id long, start long, end long, other_id long, other_start long, "
                                   "other_end long, equal_words long"))
    # Two chains of one passage may both grow to all of it.
    before = (Window.partitionBy("id", "other_id").orderBy("start", F.desc("end"), "other_start", "other_end")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("_reached", F.max("end").over(before))
            .where("_reached IS NULL OR end > _reached").drop("_reached")
            .withColumnRenamed("id", id_col))


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _without_words(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """The text without the given ranges of words, which may overlap."""
    at = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out, done = [], 0
    for start, end in sorted(zip(starts, ends)):
        if at[start] > done:
            out.append(text[done: at[start]])
        done = max(done, at[end])
    return b"".join([*out, text[done:]])


def cut_passages(text: Column, passages: Column) -> Column:
    """A text without the given passages, an array of structs with their first
    word and the word after their last, ``start`` and ``end``."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_without_words(*x).decode() for x in zip(texts, starts, ends)], dtype=object)
    return F.when(passages.isNull() | text.isNull(), text).otherwise(
        cut(F.coalesce(text, F.lit("")).cast("binary"),
            F.coalesce(passages["start"], F.array().cast("array<bigint>")),
            F.coalesce(passages["end"], F.array().cast("array<bigint>"))))


def repeated_passages(spark, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return shared_passages(spark.read.parquet(f"{root}/documents.parquet"))
