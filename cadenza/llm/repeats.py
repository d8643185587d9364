"""Remove long byte strings that occurred earlier in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier
(in a document with a smaller id, or further up in the same document).

Sorting every suffix of a corpus would shuffle each byte many times.  Instead
each window of ``length`` bytes is represented by its anchor, the k-gram in it
with the smallest hash.  Equal windows have equal anchors at equal offsets, and
one anchor stands for dozens of windows, so:

1. documents that are whole copies of an earlier one are settled by a digest;
2. only anchors are counted, and only repeated ones go on, with the bytes
   around them;
3. anchors are dealt out by k-gram, and each task sorts what follows and what
   precedes them as suffixes (see ``suffixes``).  Both orders give, for every
   offset, which anchors have equal windows there, and so which windows
   occurred before;
4. an anchor too frequent for one task has its windows grouped by Spark.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import PrefixHash, window_minima
from cadenza.llm.suffixes import sort_suffixes

GRAM = 24
#: Bytes of a text that are hashed at once.
CHUNK = 1 << 20
#: Anchors that one task sorts on average, and most for one k-gram.  More
#: frequent k-grams are left to Spark.
PER_TASK, PER_GRAM = 30_000, 300_000


def anchors(text: bytes, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams with the smallest hash in any window
    of ``length`` bytes; none for a text shorter than a window."""
    data, width = np.frombuffer(text, np.uint8), length - gram + 1
    at, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, CHUNK):
        part = data[start: start + CHUNK + length - 1]
        i = np.arange(len(part) - gram + 1)
        h = PrefixHash(part).of(i, i + gram)
        hit = window_minima(h, width)
        at.append(hit + start)
        found.append(h[hit])
    where, first = np.unique(np.concatenate(at), return_index=True)
    return where, np.concatenate(found)[first]


def _around(text: bytes, at: int, length: int) -> bytes:
    """The bytes of all windows that an anchor can stand for."""
    return text[max(0, at - length + GRAM): at + length]


def own_repeats(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Positions and hashes of a text's anchors, without those whose
    surroundings the text had before; these come as repeated ranges."""
    at, gram = anchors(text, length)
    _, kind, times = np.unique(gram, return_inverse=True, return_counts=True)
    new, seen, spans = np.ones(len(at), bool), set(), []
    for i in np.flatnonzero(times[kind] > 1).tolist():
        p = int(at[i])
        key = (min(p, length - GRAM), _around(text, p, length))
        if key in seen:
            new[i] = False
            spans.append((p - key[0], min(p + length, len(text))))
        seen.add(key)
    return at[new], gram[new], merged(spans)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [own_repeats(text, length)[:2] for text in batch["text"]]
            if found:
                at, gram = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"gram": gram.view(np.int64),
                                    "id": np.repeat(batch["id"], [len(a) for a, _ in found]),
                                    "at": at})
    # A hash next to the id compresses better in a shuffle than between small numbers.
    return docs.mapInPandas(rows, "gram long, id long, at long")


def _later_copies(docs: DataFrame, length: int) -> DataFrame:
    """(id, end): documents of ``length`` bytes or more whose whole text a
    document with a smaller id has.  An id with other texts too is left out."""
    texts = docs.select("id", F.length("text").alias("end"),
                        F.unhex(F.sha2("text", 256)).alias("digest"))
    first = (texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first < last").select("digest", "first")
             # Read back, so that Spark can split a very frequent text in the join.
             .checkpoint())
    copy = F.expr(f"coalesce(id > first, false) AND end >= {length}")
    return (texts.join(first, "digest", "left")
            .groupBy("id").agg(F.max("end").cast("long").alias("end"), F.every(copy).alias("copy"))
            .where("copy").select("id", "end"))


def _with_context(docs: DataFrame, length: int, tasks: int) -> DataFrame:
    """Each anchor with the bytes ``around`` it, which hold all windows it can
    stand for, and the task that compares its k-gram.  ``near`` identifies the
    bytes, and a task that has just sent the same leaves ``around`` null, but
    for frequent anchors."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: set[int] = set()
        for batch in batches:
            near, task, around = [], [], []
            for text, places, frequent in zip(batch["text"], batch["at"], batch["often"]):
                for p, often in zip(places.tolist(), frequent.tolist()):
                    part = _around(text, p, length)
                    key = int.from_bytes(hashlib.blake2b(
                        part, digest_size=8, salt=min(p, length).to_bytes(8)).digest(), signed=True)
                    near.append(key)
                    task.append(zlib.crc32(text[p: p + GRAM]) % tasks)
                    around.append(part if often or key not in sent else None)
                    sent.add(key)
            if near:
                yield pd.DataFrame({
                    "near": near, "id": np.repeat(batch["id"], batch["at"].map(len)).to_numpy(),
                    "at": np.concatenate(batch["at"].to_list()), "task": task,
                    "often": np.concatenate(batch["often"].to_list()), "around": around})
            if len(sent) > 1_000_000:
                sent.clear()
    return docs.select("id", "text", "places.at", "places.often").mapInPandas(
        rows, "near long, id long, at long, task long, often boolean, around binary")


def _repeated_in_task(length: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "at"], ignore_index=True)
        around = rows.groupby("near")["around"].transform("first")
        lead = np.minimum(rows["at"], length - GRAM)
        rows = rows.assign(around=around, lead=lead, rest=around.map(len) - lead)
        # Anchors in the same surroundings: all but the first repeat all of it.
        first = ~rows.duplicated("near").to_numpy()
        again = rows[~first]
        whole = pd.DataFrame({"id": again["id"], "start": again["at"] - again["lead"],
                              "end": again["at"] + again["rest"]})
        rows = rows[first]
        grams = [a[n: n + GRAM] for a, n in zip(rows["around"], rows["lead"])]
        rows = rows.assign(gram=pd.factorize(np.array(grams, object))[0])
        rows = rows[rows.duplicated("gram", keep=False)].sort_values(
            "gram", kind="stable", ignore_index=True)
        n = len(rows)
        if not n:
            return whole

        data = np.frombuffer(b"".join(rows["around"]), np.uint8)
        lead, rest, gram = (rows[c].to_numpy() for c in ("lead", "rest", "gram"))
        anchor = np.cumsum(lead + rest) - rest
        after = sort_suffixes(data, anchor, rest, gram)
        # What precedes an anchor, read backwards.
        before = sort_suffixes(data[::-1], len(data) - anchor, lead, gram)

        def classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
            out = np.empty(n, np.int64)
            out[order] = np.cumsum(common < depth)
            return out

        least, most = np.full(n, length), np.full(n, -1)
        for offset in range(length - GRAM + 1):
            fits = np.flatnonzero((lead >= offset) & (rest >= length - offset))
            key = (classes(*before, offset) * (n + 1) + classes(*after, length - offset))[fits]
            seen = fits[pd.Series(key).duplicated().to_numpy()]
            least[seen] = np.minimum(least[seen], offset)
            most[seen] = offset
        hit = most >= 0
        at = rows["at"].to_numpy()
        return pd.concat([whole, pd.DataFrame({
            "id": rows["id"][hit], "start": (at - most)[hit], "end": (at - least + length)[hit]})])
    return compare


def _repeated_by_window(rows: DataFrame, length: int) -> DataFrame:
    """The same for k-grams of any frequency: every window is a row."""
    windows = (rows.withColumn("lead", F.least("at", F.lit(length - GRAM)))
               .withColumn("rest", F.length("around") - F.col("lead"))
               .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(length - GRAM))))
               .where(F.expr(f"lead >= offset AND rest >= {length} - offset"))
               .select("id", (F.col("at") - F.col("offset")).alias("start"),
                       F.substring("around", F.expr("int(lead - offset + 1)"), F.lit(length))
                       .alias("window")))
    first = windows.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"))
    return (windows.join(first, "window").where(F.struct("id", "start") > F.col("first"))
            .select("id", "start", (F.col("start") + length).alias("end")))


def _spans_by_anchor(docs: DataFrame, length: int, per_gram: int) -> DataFrame:
    """(id, start, end): byte ranges of ``docs`` (id, text binary, no nulls)
    covered by strings of ``length`` bytes that occur earlier, but for those in
    ``own_repeats``.  Ranges of one document may overlap."""
    copies = _later_copies(docs, length).checkpoint()
    found = _anchor_rows(docs, length)
    repeated = (found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
                .select("gram", (F.col("n") > per_gram).alias("often"), "n").checkpoint())
    total = repeated.agg(F.sum("n")).first()[0] or 0
    places = (found.join(repeated.drop("n"), "gram").groupBy("id")
              .agg(F.collect_list(F.struct("at", "often")).alias("places"))
              .join(copies, "id", "left_anti"))
    around = _with_context(docs.join(places, "id"), length, 1 + total // PER_TASK)
    settled = (around.where("NOT often").drop("often").groupBy("task")
               .applyInPandas(_repeated_in_task(length), "id long, start long, end long")
               .union(copies.select("id", F.lit(0).cast("long").alias("start"), "end")))
    if repeated.where("often").isEmpty():
        return settled
    return settled.union(_repeated_by_window(around.where("often"), length))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint ranges; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given disjoint ranges."""
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text", per_gram: int = PER_GRAM) -> DataFrame:
    """Cut every string of ``length`` bytes that occurs earlier in the corpus.

    Returns (id, n_bytes, spans, kept), one row per input row: the removed
    ranges of the text's UTF-8 bytes and the bytes that remain, which may start
    or end within a character.

    Strings are judged on the input, not on what is left, and never cross
    documents.  A null text counts as empty.  A row with a null id has no place
    in the order: it is not compared and stays whole.  Rows that repeat an id
    stand for one document.  An empty table gives an empty result; other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    named = texts.where("id IS NOT NULL")
    spans = (_spans_by_anchor(named, length, per_gram)
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gone = [merged(own_repeats(t, length)[2] + [
                (s["start"], min(s["end"], len(t))) for s in (found if found is not None else ())
                if s["start"] < len(t)]) for t, found in zip(batch["text"], batch["found"])]
            yield pd.DataFrame({
                "id": batch["id"], "n_bytes": [len(t) for t in batch["text"]],
                "spans": [[{"start": a, "end": b} for a, b in s] for s in gone],
                "kept": [without(t, s) for t, s in zip(batch["text"], gone)]})
    done = named.join(spans, "id", "left").mapInPandas(
        cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    unnamed = texts.where("id IS NULL").select(
        "id", F.length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
        F.col("text").alias("kept"))
    return done.union(unnamed).withColumnRenamed("id", id_col)


def repeated_bytes(spark, root: str) -> DataFrame:
    """How much of each document repeats an earlier string of 100 bytes, with a
    digest of what remains."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
