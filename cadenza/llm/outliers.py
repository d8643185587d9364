"""Quality rules: fixed limits, and robust outliers among a text's statistics.

A few statistics of each text (``text_statistics``) are brought to a scale on
which ordinary texts spread evenly.  For every language and source the centre and
spread of these vectors are estimated by the minimum covariance determinant
(Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator", 1999): the half of the texts whose covariance has the
least determinant counts, so junk cannot hide itself by shifting the estimate.
Texts too many spreads from the centre (the Mahalanobis distance) are outliers.

The search repeats one step: take the half that is nearest by the estimate so
far, and estimate anew.  The half is found from sums by ranges of the distance,
so a step is one aggregation, however many texts a source has, and no text is
left out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"
#: For each part of a text's vector, the least spread that counts as usual.  Also
#: where all ordinary texts agree, a text this far from them is no outlier yet.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.1, "repeated_lines": 0.5, "repeated_words": 0.1}
#: Short texts say little: their shares are taken as if they had so many ordinary
#: words more, of five characters each.
ORDINARY_WORDS = 50
#: Squared distance beyond which a text is an outlier: of vectors that spread
#: normally, one in 100,000 is further away (chi-square with four parts).
CUT = 28.47
#: The covariance of the nearest half, times this, is that of all (normal spread).
_HALF_TO_ALL = 2.11
_PARTS = range(len(LEAST_SPREAD))
_PRODUCTS = [(i, j) for i in _PARTS for j in _PARTS if i <= j]
#: Ranges of the distance for each doubling.
_RANGES = 16
#: Words in a window that counts as repeated if it occurs twice in a text.
WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that a text has twice or more."""
    last = F.size(words) - WINDOW

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(rows: Column) -> Column:
            return F.filter(rows, lambda r, k: r["h"].eqNullSafe(F.get(rows, k - 1)["h"])
                            | r["h"].eqNullSafe(F.get(rows, k + 1)["h"]))
        at = _let(placed, lambda rows: F.sort_array(again(rows)["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(at, start, lambda s, i: F.struct(
            (i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")),
            lambda s: s["n"])
    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))))
    return F.when(last < 1, 0).otherwise(_let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of one text: its words (parted by ASCII white space), their
    characters, symbols such as ``#`` and ``|``, lines that repeat an earlier
    one (blank lines aside), and words in repeated windows."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{_SPACE}+"))
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return {
        "_counted": counted,
        "word_chars": F.char_length(text) - F.regexp_count(text, F.lit(_SPACE)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }


def _vector(n: Column, stats: dict[str, Column]) -> list[Column]:
    """A text's statistics, each on a scale of its least spread."""
    more = n + ORDINARY_WORDS
    parts = {
        "word_length": F.log((stats["word_chars"] + 5 * ORDINARY_WORDS) / more),
        "symbols": F.sqrt(stats["n_symbols"] / more),
        "repeated_lines": F.log1p(stats["n_dup_lines"]),
        "repeated_words": F.sqrt(stats["n_repeat_words"] / more),
    }
    return [parts[name] / least for name, least in LEAST_SPREAD.items()]


def _det(m: list[list[Column]]) -> Column:
    if len(m) == 1:
        return m[0][0]
    return reduce(add, (m[0][j] * _det([row[:j] + row[j + 1:] for row in m[1:]]) * (-1) ** j
                        for j in range(len(m))))


def _estimates(groups: DataFrame, centre: list[Column], spread: dict[tuple[int, int], Column],
               *keys: str) -> DataFrame:
    """(keys, m, inverse, det): centre, inverse covariance and its determinant.
    One least spread is added to every part, so that no group is degenerate."""
    covariance = F.array(*(spread[i, j] + float(i == j) for i, j in _PRODUCTS))

    def inverted(s: Column) -> Column:
        matrix = [[F.get(s, _PRODUCTS.index((min(i, j), max(i, j)))) for j in _PARTS] for i in _PARTS]

        def cofactor(i: int, j: int) -> Column:
            return _det([row[:j] + row[j + 1:] for k, row in enumerate(matrix) if k != i]) * (-1) ** (i + j)
        return _let(_det(matrix), lambda det: F.struct(
            det.alias("det"), F.array(*(cofactor(i, j) / det for i, j in _PRODUCTS)).alias("inverse")))
    found = groups.select(*keys, F.array(*centre).alias("m"), _let(covariance, inverted).alias("found"))
    return found.select(*keys, "found.det", "m", "found.inverse")


def _distance() -> Column:
    """Squared Mahalanobis distance of the vector ``v`` from its group's centre."""
    away = [F.col("v")[i] - F.col("m")[i] for i in _PARTS]
    return reduce(add, (F.col("inverse")[k] * away[i] * away[j] * (1.0 if i == j else 2.0)
                        for k, (i, j) in enumerate(_PRODUCTS)))


def _with_estimates(rows: DataFrame, estimates: DataFrame, groups: list[str]) -> DataFrame:
    """Join on the group, where null is a group as well."""
    named = estimates.withColumnsRenamed({g: f"_{g}" for g in groups})
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups), F.lit(True))
    return rows.join(named, same, "left").drop(*(f"_{g}" for g in groups))


def _first_estimates(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Two starts for every group, both about the medians: one takes the parts as
    independent, with their quartiles for a spread, the other takes the directions
    in which texts lie, whatever their distance."""
    # Rounded, so that few distinct values are counted, however many texts.
    quartiles = rows.groupBy(*groups).agg(*(
        F.percentile(F.round(F.col("v")[i], 2), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}")
        for i in _PARTS)).select(*groups, F.array(*(F.col(f"q{i}")[1] for i in _PARTS)).alias("m"), F.array(
            *(F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(0.1)) for i in _PARTS)).alias("w"))
    quartiles = quartiles.checkpoint()
    centre, width = [F.col("m")[i] for i in _PARTS], [F.col("w")[i] for i in _PARTS]
    apart = _estimates(quartiles.withColumn("start", F.lit(0)), centre,
                       {(i, j): width[i] ** 2 if i == j else F.lit(0.0) for i, j in _PRODUCTS}, "start", *groups)
    away = F.array(*((F.col("v")[i] - centre[i]) / width[i] for i in _PARTS))
    signs = _with_estimates(rows, quartiles, groups).select(*groups, "m", "w", away.alias("a")).withColumn(
        "a2", F.aggregate("a", F.lit(0.0), lambda s, x: s + x * x))
    signs = signs.groupBy(*groups).agg(
        F.first("m").alias("m"), F.first("w").alias("w"),
        *(F.avg(F.when(F.col("a2") > 0, F.col("a")[i] * F.col("a")[j] / F.col("a2")).otherwise(0.0)).alias(f"u{i}{j}")
          for i, j in _PRODUCTS))
    directed = _estimates(signs.withColumn("start", F.lit(1)), centre, {
        (i, j): F.col(f"u{i}{j}") * width[i] * width[j] * len(_PARTS) for i, j in _PRODUCTS}, "start", *groups)
    return apart.union(directed)


def _nearest_half(rows: DataFrame, estimates: DataFrame, groups: list[str]) -> DataFrame:
    """New estimates from the half of each group that is nearest by the old ones."""
    keys = ["start", *groups]
    near = _with_estimates(rows, estimates, groups).withColumn(
        "range", F.floor(F.log2(F.greatest(_distance(), F.lit(1e-6))) * _RANGES))
    sums = near.groupBy(*keys, "range").agg(
        F.count("*").alias("n"), *(F.sum(F.col("v")[i]).alias(f"x{i}") for i in _PARTS),
        *(F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"x{i}{j}") for i, j in _PRODUCTS))
    # A group has at most some hundred ranges.
    upto = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    half = (sums.withColumn("nearer", F.coalesce(F.sum("n").over(upto), F.lit(0)))
            .withColumn("all", F.sum("n").over(Window.partitionBy(*keys)))
            .where("2 * nearer < all").groupBy(*keys)
            .agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in sums.columns if c.startswith("x"))))
    mean = [F.col(f"x{i}") / F.col("n") for i in _PARTS]
    return _estimates(half, mean, {
        (i, j): (F.col(f"x{i}{j}") / F.col("n") - mean[i] * mean[j]) * _HALF_TO_ALL for i, j in _PRODUCTS}, *keys)


def typical_vectors(rows: DataFrame, groups: list[str], most_steps: int = 20) -> DataFrame:
    """(groups, m, inverse) of the half of each group's vectors ``v`` whose
    covariance has the least determinant found.  The search ends once a step makes
    no determinant smaller by a tenth, which moves distances by under 3 %."""
    estimates = _nearest_half(rows, _first_estimates(rows, groups), groups).checkpoint()
    for _ in range(most_steps):
        better = _nearest_half(rows, estimates, groups).checkpoint()
        before = estimates.select("start", *groups, F.col("det").alias("before"))
        same = reduce(lambda a, b: a & b, (before[c].eqNullSafe(better[c]) for c in ["start", *groups]))
        if better.join(before, same).where("det < before * 0.9").isEmpty():
            break
        estimates = better
    best = estimates.groupBy(*groups).agg(F.min(F.struct("det", "start", "m", "inverse")).alias("best"))
    return best.select(*groups, "best.m", "best.inverse").checkpoint()


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: tuple[str, ...] = ("lang", "source"), least_words: int = 10,
                  most_repeated: float = 0.2) -> DataFrame:
    """Judge every text by fixed limits and against the others of its group.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance, kept), one row per document.  ``base_failed``: fewer
    than ``least_words`` words, or more than the share ``most_repeated`` of them
    in repeated windows.  ``distance`` is the squared distance from the typical
    texts of the same ``group_cols``; texts within the limits and not further
    than ``CUT`` are kept.

    A null text counts as empty and fails.  Null is a language and a source like
    others.  A group of one text has no outlier.  Repeated ids are judged row by
    row; an empty table gives an empty result; other columns are not read.
    """
    groups = [f"group{i}" for i in range(len(group_cols))]
    counts = text_statistics(F.col(text_col))
    counted = docs.select(F.col(id_col).alias("id"), *(F.col(c).alias(g) for c, g in zip(group_cols, groups)),
                          *(c.alias(name) for name, c in counts.items()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = counted.select("id", *groups, F.col("_counted.n").alias("n_words"), "word_chars", "n_symbols",
                           "n_dup_lines", F.col("_counted.repeated").alias("n_repeat_words"))
    stats = stats.select("id", *groups, *(F.col(c).cast("long").alias(c) for c in names))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = stats.select("*", failed.alias("base_failed"), F.array(*_vector(
        F.col("n_words"), {c: F.col(c) for c in names})).alias("v")).checkpoint()
    typical = typical_vectors(rows.where("NOT base_failed").select(*groups, "v"), groups)
    judged = _with_estimates(rows, typical, groups).withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= CUT)
    return judged.select(F.col("id").alias(id_col), *names, "base_failed", "distance",
                         F.coalesce(kept, F.lit(False)).alias("kept"))


def rule_checked_documents(spark, root: str) -> DataFrame:
    """Every document of the corpus, judged by the quality rules."""
    return quality_rules(spark.read.parquet(f"{root}/documents.parquet"))
