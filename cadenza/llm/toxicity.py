"""Toxic documents, found by how well dictionaries of two kinds compress them.

Text near to what a zstandard dictionary was made from compresses better with
it.  One dictionary holds the words typical of documents labelled toxic, the
other those typical of ordinary ones, and both hold the common words, so only
telling words make a difference.  A short word saves almost nothing as text;
each word is therefore compressed as an eight-byte signature.

A document is compressed in windows of a few words, and the windows that the
toxic dictionary shortens by a word or more are counted.  What share of the
labelled documents with that count is toxic is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import word_hashes

WINDOW = 8
#: Bytes that a window must save to count; a known word saves five or more.
SAVING = 4
#: Most telling windows that are told apart.
MOST = 6
#: Common words in both dictionaries.
COMMON = 2000
_LEVEL = 12
#: The compressor does not look for matches in the last bytes of its input.
_TAIL = bytes(8)
_BREAKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").translate(_BREAKS), 1)[0]


def _dictionary(words: np.ndarray) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(words.tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def telling_windows(text: bytes | None, ordinary, toxic) -> int:
    """Windows of a text that the toxic dictionary compresses clearly better."""
    data, step = _words(text).tobytes(), 8 * WINDOW
    return sum(len(ordinary.compress(w)) - len(toxic.compress(w)) >= SAVING
               for w in (data[i: i + step] + _TAIL for i in range(0, len(data), step)))


def _telling_windows(text: Column, dictionaries: tuple[bytes, bytes]) -> Column:
    """Telling windows of each text, up to ``MOST``."""
    @F.pandas_udf("int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        both = []
        for words in dictionaries:
            d = _dictionary(np.frombuffer(words, np.uint64))
            d.precompute_compress(level=_LEVEL)
            both.append(zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=d, write_content_size=False, write_dict_id=False))
        for texts in batches:
            yield pd.Series([min(MOST, telling_windows(t, *both)) for t in texts], dtype="int32")
    return count(text.cast("binary"))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, ordinary and toxic, and the share of toxic documents
    for each number of telling windows."""

    dictionaries: tuple[bytes, bytes]
    shares: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """How likely each text is toxic, from 0 to 1.  Null and empty texts
        have no telling window and get the lowest score."""
        return F.get(F.array(*map(F.lit, self.shares)), _telling_windows(text, self.dictionaries))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most_documents: int = 20_000,
          contrast: float = 5.0) -> ToxicityModel:
    """Learn from at most ``most_documents`` labelled documents, chosen by a hash
    of their ids.  Every other one makes the dictionaries, the rest set the
    shares.

    A word is typical of a class if the share of its documents that have it is
    ``contrast`` times that of the other class, and if so clear a difference is
    not to be expected by chance from any word of the vocabulary.  So a rare word
    counts too, once a few documents tell.  All such words enter a dictionary; there
    are no more than the chosen documents have words.  Rows without an
    id, label or text teach nothing; with no toxic label every score is 0.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("id"),
                            F.col(label_col).cast("int").alias("toxic"))
              .dropna().orderBy(F.xxhash64("id"), "id").limit(most_documents))
    sample = (docs.select(F.col(id_col).cast("long").alias("id"),
                          F.col(text_col).cast("binary").alias("text"))
              .where("text IS NOT NULL").join(F.broadcast(chosen), "id")
              .withColumn("fits", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0)
              .checkpoint())

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_words(t)) for t in batch["text"]]
            if found:
                yield pd.DataFrame({"word": np.concatenate(found).view(np.int64),
                                    "toxic": np.repeat(batch["toxic"], list(map(len, found)))})
    half = sample.where("fits")
    toxic, ordinary = half.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                               F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    counts = (half.select("toxic", "text").mapInPandas(words, "word long, toxic int")
              .groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
              .select("word", "n", "a", (F.col("n") - F.col("a")).alias("b")).checkpoint())
    vocabulary = counts.count()

    def typical(own: str, other: str, size: int, others: int) -> np.ndarray:
        if not size or not others:
            return np.empty(0, np.int64)
        # Chernoff's bound: by chance, ``own`` of n documents or more are in the
        # class with a probability of at most exp(-evidence).
        part, rest = F.col(own) / F.col("n"), F.col(other) / F.col("n")
        evidence = (F.col(own) * F.log(part * (size + others) / size)
                    + F.when(rest > 0, F.col(other) * F.log(rest * (size + others) / others)).otherwise(0.0))
        rows = (counts.where(F.col(own) / size >= contrast * (F.col(other) + 1) / others)
                .select("word", evidence.alias("evidence"))
                .where(F.col("evidence") >= float(np.log(vocabulary)))
                .orderBy(F.desc("evidence"), "word").collect())
        return np.array([r["word"] for r in rows], np.int64)
    typical_toxic = typical("a", "b", toxic, ordinary)
    typical_ordinary = typical("b", "a", ordinary, toxic)
    common = np.array([r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()],
                      np.int64)
    common = np.setdiff1d(common, np.concatenate((typical_toxic, typical_ordinary)))
    # Both dictionaries have the common words at the same distance from their end.
    size = max(len(typical_toxic), len(typical_ordinary), 1)
    filler = np.random.default_rng(1).integers(1 << 62, size=size)
    dictionaries = tuple(np.concatenate((filler[len(own):], own, common)).tobytes()
                         for own in (typical_ordinary, typical_toxic))
    windows = _telling_windows(F.col("text"), dictionaries).alias("windows")
    seen = {r["windows"]: (r["n"], r["toxic"]) for r in
            sample.where("NOT fits").select("toxic", windows).groupBy("windows")
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()}
    shares, least = [], 0.0
    for k in range(MOST + 1):
        n, hits = seen.get(k, (0, 0))
        # A count that few documents have leans on the one below it.
        least = max(least, (hits + least) / (n + 1))
        shares.append(float(least))
    return ToxicityModel(dictionaries, tuple(shares))


def document_toxicity(spark, root: str) -> DataFrame:
    """Every document's toxicity score.  The model learns from four fifths of
    the labels, split by a checksum of the id; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
