"""Document quality by a generalised additive model with pairwise interactions.

The score is a sum of look-up tables: one per feature of the text and a few for
pairs of features.  Training goes round the features again and again, and each
turn adds a small step of a shallow tree fitted to what the others leave
unexplained (Lou, Caruana and Gehrke, "Intelligible Models for Classification
and Regression", 2012, and its sequel on pairwise interactions).  So each
table shows how its feature counts, and scoring only adds up table entries.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["words", "word_length", "upper_case", "digits", "full_stops_and_commas",
            "other_signs", "not_ascii", "spaces", "line_length", "distinct_words",
            "commonest_word", "repeated_lines"]
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 150, 0.1

_KIND = np.zeros(256, np.int64)
_KIND[[9, 10, 11, 12, 13, 32]] = 1
_KIND[48:58] = 2
_KIND[65:91] = 3
_KIND[97:123] = 4
_KIND[[44, 46]] = 5
_KIND[128:] = 6


def features(text: bytes | None) -> list[float]:
    """The features of one text, as shares where that makes sense; zeros for an
    empty one."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(text)
    signs, space, digit, upper, lower, stops, wide = np.bincount(
        _KIND[np.frombuffer(text, np.uint8)], minlength=7).tolist()
    _, times = np.unique(np.fromiter(map(hash, words), np.int64, len(words)), return_counts=True)
    lines = [x for x in text.splitlines() if x.strip()]
    return [np.log1p(len(words)), (n - space) / len(words), upper / max(1, upper + lower),
            digit / n, stops / n, signs / n, wide / n, space / n, np.log1p(n / len(lines)),
            len(times) / len(words), times.max() / len(words), 1 - len(set(lines)) / len(lines)]


def _measured(docs: DataFrame, schema: str) -> DataFrame:
    """``docs`` with its text replaced by its features."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(features=[features(t) for t in batch["text"]])
    return docs.mapInPandas(measure, schema + ", features array<double>")


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _curve_step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree of few leaves over the bins of one feature."""
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            gain = (g * _leaf(g, w) + (g[-1] - g) * _leaf(g[-1] - g, w[-1] - w)
                    - g[-1] * _leaf(g[-1], w[-1]))[:-1]
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), a + int(gain.argmax()) + 1)
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum())
    return out


def _surface_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of two features into four quadrants, and its gain."""
    def quadrants(x: np.ndarray) -> np.ndarray:
        c = x.cumsum(0).cumsum(1)
        top, left, all_ = c[:, -1:], c[-1:, :], c[-1, -1]
        return np.stack((c, top - c, left - c, all_ - top - left + c))
    g, w = quadrants(gradient), quadrants(weight)
    gain = (g * _leaf(g, w)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = _leaf(g[:, i, j], w[:, i, j])
    low = np.arange(len(gradient))
    return np.where(low[:, None] <= i, np.where(low <= j, value[0], value[1]),
                    np.where(low <= j, value[2], value[3])), float(gain.max())


class AdditiveModel:
    """Look-up tables over the bins of features and of pairs of features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit rows of features to labels 0 and 1."""
        share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        self.base = float(np.log(share / (1 - share)))
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c, inner)) if len(x) else np.empty(0) for c in x.T]
        self.curves = [np.zeros(BINS) for _ in FEATURES]
        self.surfaces: dict[tuple[int, int], np.ndarray] = {}
        if not len(y):
            return
        bins = self._bins(x)
        coarse = bins * PAIR_BINS // BINS
        total = np.full(len(y), self.base)

        def unexplained() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)
        for _ in range(ROUNDS):
            for k, curve in enumerate(self.curves):
                g, w = (np.bincount(bins[:, k], v, BINS) for v in unexplained())
                step = RATE * _curve_step(g, w)
                curve += step
                total += step[bins[:, k]]

        def grids(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
            cell = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
            return tuple(np.bincount(cell, v, PAIR_BINS ** 2).reshape(PAIR_BINS, -1)
                         for v in unexplained())
        pairs = sorted(itertools.combinations(range(len(FEATURES)), 2),
                       key=lambda p: -_surface_step(*grids(p))[1])[:PAIRS]
        self.surfaces = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in pairs}
        for _ in range(ROUNDS // 3):
            for pair, surface in self.surfaces.items():
                step = RATE * _surface_step(*grids(pair))[0]
                surface += step
                total += step[coarse[:, pair[0]], coarse[:, pair[1]]]

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of features."""
        bins = self._bins(x)
        coarse = bins * PAIR_BINS // BINS
        total = self.base + sum(c[bins[:, k]] for k, c in enumerate(self.curves))
        for (a, b), surface in self.surfaces.items():
            total = total + surface[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_documents: int = 20_000) -> AdditiveModel:
    """Learn from at most ``most_documents`` labelled documents, chosen by a
    hash of their ids.  Only their features reach the driver.  Rows without an
    id or label teach nothing; without any, every score is a half."""
    chosen = (labels.select(F.col(id_col).cast("long").alias("id"),
                            F.col(label_col).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id").limit(most_documents))
    sample = (docs.select(F.col(id_col).cast("long").alias("id"),
                          F.col(text_col).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "id"))
    rows = _measured(sample, "id long, label int").orderBy("id").toPandas()
    x = np.array(rows["features"].to_list(), float).reshape(-1, len(FEATURES))
    return AdditiveModel(x, rows["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, score) for every row, score from 0 to 1.  Null and empty texts are
    scored by their features, which are all 0; null and repeated ids are kept
    as they are; other columns are not read."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([features(t) for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"id": batch["id"], "score": model.predict(x)})
    return (docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(add_up, "id long, score double").withColumnRenamed("id", id_col))


def document_quality(spark, root: str) -> DataFrame:
    """Every document's quality score.  The model learns from three quarters of
    the labels, split by a checksum of the id; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
