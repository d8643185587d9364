"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

1. Every document's set of word shingles becomes a short sketch (see
   ``sketches``).  Documents with one and the same set form a class, and only
   classes go on, so thousands of exact copies cost one row.
2. Sketches are cut into bands; classes that share a band share a bucket.
   Each bucket's smallest class is its leader, and the others are compared
   with the leader on their full sets.  That is one comparison per member.
3. Members of a bucket that are still in different groups are compared with
   each other, again on full sets, in blocks of bounded size that hand back
   links between groups, not pairs.
4. Connected components of the links are the groups of near duplicates.

With the defaults (32 bands of 4 coordinates) two documents at a similarity of
0.75 miss each other in all bands with a probability of 6 in a million, and
more similar ones less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import word_hashes
from cadenza.llm.sketches import band_keys, similarity_sketch
from cadenza.operators.components import connected_components

#: Most members of a bucket that one task compares with each other at once.
BLOCK = 400


def _shingles(text: bytes | None, words: int) -> np.ndarray:
    return np.unique(word_hashes(text or b"", words)[0])


def _sketched(docs: DataFrame, words: int, size: int, rows: int) -> DataFrame:
    """(id, n_shingles, set_hash, bands): set_hash is null for an empty set."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                s = _shingles(text, words)
                out.append((len(s), None, None) if not len(s) else
                           (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                            band_keys(similarity_sketch(s, size), rows)))
            yield pd.DataFrame({"id": batch["id"], **dict(zip(
                ("n_shingles", "set_hash", "bands"), zip(*out)))} if out else
                {"id": [], "n_shingles": [], "set_hash": [], "bands": []})
    return docs.mapInPandas(sketch, "id long, n_shingles long, set_hash binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [
                _shingles(t, words).view(np.int64) for t in batch["text"]]})
    return docs.mapInPandas(sets, "id long, shingles array<long>")


def _similar(a: str, b: str, percent: int) -> F.Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _links_between_groups(percent: int):
    """Links between members of one block that are in different groups, one
    for each pair of groups."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sizes = np.array([len(s) for s in block["shingles"]])
        owner = np.repeat(np.arange(len(block)), sizes)
        _, shingle, times = np.unique(np.concatenate(block["shingles"].to_list()),
                                      return_inverse=True, return_counts=True)
        common = np.flatnonzero(times > 1)
        column = np.full(len(times), -1)
        column[common] = np.arange(len(common))
        column = column[shingle]
        shared = np.zeros((len(block), len(block)), np.float32)
        for start in range(0, len(common), 10_000):
            here = (column >= start) & (column < start + 10_000)
            has = np.zeros((len(block), min(10_000, len(common) - start)), np.float32)
            has[owner[here], column[here] - start] = 1
            shared += has @ has.T
        group = block["component"].to_numpy()
        ids = block["id"].to_numpy()
        linked = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) \
            & (group[:, None] < group[None, :])
        i, j = np.nonzero(linked)
        found = pd.DataFrame({"src": ids[i], "dst": ids[j], "a": group[i], "b": group[j]})
        return found.drop_duplicates(["a", "b"])[["src", "dst"]]
    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75, size: int = 128,
                    rows: int = 4) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` per cent or more, directly or through others.

    Returns (id, n_shingles, component_id, kept), one row per input row.
    A-Z count as a-z and words are parted by ASCII white space; a document of
    fewer words than a shingle has its whole word sequence as its only
    shingle.  ``component_id`` is the smallest id of the group and ``kept``
    marks the document with that id.

    A null, empty or blank text has no shingles and is a group of its own.  A
    row with a null id joins the group of its exact copies, if one has an id;
    else its ``component_id`` is null and it is kept.  Rows that repeat an id
    stand for one document.  An empty table gives an empty result.  Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    sketched = _sketched(texts, words, size, rows).checkpoint()
    classes = (sketched.where(F.col("set_hash").isNotNull() & F.col("id").isNotNull())
               .groupBy("set_hash").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))

    banded = classes.select("id", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
               .where("n > 1"))
    members = (banded.join(buckets, "band").where("id != leader")
               .select("band", "leader", "id").checkpoint())

    pairs = members.select("leader", "id").distinct()
    wanted = pairs.select("id").union(pairs.select("leader")).distinct()
    sets = _sets(texts.join(wanted, "id", "left_semi"), words).checkpoint()
    a = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("a"))
    b = sets.select("id", F.col("shingles").alias("b"))
    links = (pairs.join(a, "leader").join(b, "id").where(_similar("a", "b", percent))
             .select(F.col("id").alias("src"), F.col("leader").alias("dst")))
    groups = connected_components(links).checkpoint()

    grouped = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("band", "id", F.coalesce("component", "id").alias("component")))
    unsettled = (grouped.groupBy("band")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                      F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
                 .where("low < high").select("band", "blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    blocks = (grouped.join(unsettled, "band")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"),
                      "id", "component")
              .join(sets, "id"))
    missed = (blocks.groupBy("band", "i", "j")
              .applyInPandas(_links_between_groups(percent), "src long, dst long").checkpoint())
    if not missed.isEmpty():
        groups = connected_components(missed.union(groups.select("node", "component")))

    named = (classes.select("set_hash", "id")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_hash", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (sketched.drop("bands").join(named, "set_hash", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Every document of the corpus with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
