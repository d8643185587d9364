"""Mix the sources of a corpus to target weights.

Every document has a fixed hash, and a source takes the documents whose hash is
below a threshold.  The threshold that fills a source's target is found without
sorting documents: their sizes are summed by ranges of the hash, and only the
range in which the target is reached is split further.  Thresholds for smaller
targets nest in those for larger ones, so a smaller mix is part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.serial import assign_serial

#: Bits of the hash in use, and bits by which a range is split at once.
BITS, STEP = 60, 12


def _targets(sources: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Add each source's target: its weight's part of ``share`` of all words,
    but at most ``cap`` times its size; what that leaves goes to the others."""
    place = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place))
    most, level = F.col("source_size") * cap, 0.0
    while True:
        full = F.col("weight") * level > most
        total, capped, open_ = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (share * total - capped) / open_ if open_ else level
        if new <= level:
            return sources.withColumn("target", F.least(most, F.col("weight") * level)).drop("weight")
        level = new


def _thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(place, below): the hash below which a source's documents add up as near
    as possible to ``rest`` words."""
    done = edge = None
    for used in range(STEP, BITS + 1, STEP):
        shift = BITS - used
        rows, keys = sizes.withColumn("prefix", F.shiftright("hash", shift)), ["place", "prefix"]
        if edge is not None:
            rows = (rows.withColumn("range", F.shiftright("prefix", STEP))
                    .join(edge.select("place", F.col("prefix").alias("range")), ["place", "range"]))
        # Sums come first, so that a large source is one row per range.
        sums = rows.groupBy(*keys).agg(F.sum("size").alias("words"),
                                       (F.min("hash") == F.max("hash")).alias("single"))
        before = F.sum("words").over(Window.partitionBy("place").orderBy("prefix")) - F.col("words")
        open_ = wanted if edge is None else edge
        found = (sums.withColumn("before", before).join(open_.select("place", "rest"), "place")
                 .where("before <= rest AND before + words > rest")
                 .select("place", "prefix", "words", "single",
                         (F.col("rest") - F.col("before")).alias("rest")).checkpoint())
        last = F.col("single") | F.lit(shift == 0)
        nearest = F.col("prefix") + (2 * F.col("rest") >= F.col("words")).cast("long")
        settled = found.where(last).select("place", F.shiftleft(nearest, shift).alias("below"))
        done = settled if done is None else done.union(settled)
        edge = found.where(~last)
        if edge.isEmpty():
            break
    return done


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0,
                cap: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often a mix takes each document.

    Sources in order of their names' code points, null last, have the
    ``weights`` in turn.  Together they share ``share`` times the words of the
    corpus; no source gives more than ``cap`` times its own words, and the
    others share what it leaves.  A target of more than a source's size takes
    all its documents and some of them once more.

    Returns (id, source, size, source_size, target, copies, taken), one row per
    document: ``size`` in words parted by ASCII white space, ``copies`` how
    often it is taken and ``taken`` the words this adds.  A source's taken words
    differ from its target by half of one document at most.

    The choice depends on the id alone and is the same in every run.  Rows that
    repeat an id, or have none, are taken alike.  A null text has no words.  An
    empty table gives an empty result; other columns are not read.
    """
    words = F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - BITS).alias("hash")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = assign_serial(sources, ["source"], serial_col="place")
    sources = _targets(sources, weights, share, cap).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).checkpoint()
    placed = sizes.join(sources.withColumnRenamed("source", "name"),
                        F.col("source").eqNullSafe(F.col("name"))).drop("name")
    wanted = sources.select("place", (F.col("target") - F.col("whole") * F.col("source_size"))
                            .alias("rest")).where("rest > 0")
    below = _thresholds(placed.select("place", "hash", "size"), wanted)
    copies = (F.col("whole") + F.coalesce(F.col("hash") < F.col("below"), F.lit(False)).cast("long"))
    return placed.join(below, "place", "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
        "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


#: The corpus mix: sources weigh 3, 1, 2 in turn and give 150 % of all words.
CORPUS_WEIGHTS, CORPUS_SHARE = (3.0, 1.0, 2.0), 1.5


def corpus_mix(spark, root: str) -> DataFrame:
    """Each document's part in the corpus mix."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"),
                        CORPUS_WEIGHTS, CORPUS_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
