"""Turn raw documents into a training corpus, one stage after the other.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the shared checkpoint folder and reads it again, so a failure repeats
one stage at most.

    from corpus_pipeline import run
    corpus = run(spark, "/data/crawl")    # a folder with documents, labels and benchmark

All stages take null and empty texts and rows with null ids for clean, and give
an empty result for an empty table.  Rows that repeat an id stand for one
document and stay or go together.  Further columns pass through, whatever their
names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import leaks, minhash, mixing, passages, toxicity
from cadenza.session import work_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or the same after as many underscores as make it a new column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id is in the only column of ``ids``."""
    gone = ids.toDF("gone")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, minhash.near_duplicates(docs).where("NOT kept").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too.  The
    rest of the document stays, be it empty."""
    id_, spans = _unused(docs, "id"), _unused(docs, "passages")
    found = (passages.shared_passages(docs).groupBy(F.col("doc_id").alias(id_))
             .agg(F.collect_list(F.struct("start", "end")).alias(spans)))
    cut = docs.join(found, F.col("doc_id") == F.col(id_), "left").withColumn(
        "text", passages.cut_passages(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(id_).isNull(), F.col("n_chars")).otherwise(length))
    return cut.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, leaks.find_leaks(docs, items).select("doc_id").distinct())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the corpus mix does.  A new column ``copy``
    (``_copy`` if there is one already) numbers its rows from 1."""
    id_, source, copies = (_unused(docs, name) for name in ("id", "mixed_source", "copies"))
    taken = (mixing.mix_sources(docs, mixing.CORPUS_WEIGHTS, mixing.CORPUS_SHARE)
             .where("copies > 0").select("doc_id", "source", "copies").distinct().toDF(id_, source, copies))
    both = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(id_)) & F.col("source").eqNullSafe(F.col(source)))
    return (both.withColumn(_unused(docs, "copy"), F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .drop(id_, source, copies))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
