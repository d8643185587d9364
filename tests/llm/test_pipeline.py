"""The stages of the corpus pipeline keep columns of any name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

pytest.importorskip("corpus_pipeline")

import corpus_pipeline


def test_further_columns_pass_through(spark):
    """Made-up documents: two share a passage, and columns have the names that the
    stages could use themselves."""
    shared = " ".join(f"w{k}" for k in range(60))
    names = ["_id", "id", "_source", "_copies", "copies", "passages", "_passages", "gone", "_gone", "copy", "COPIES2"]
    docs = spark.createDataFrame([(1, shared, "a"), (2, f"{shared} and more", "b")], "doc_id long, text string, source string")
    docs = docs.select("*", *(F.lit(name).alias(name) for name in names))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: shared, 2: "and more"}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "_copy"]
    assert mixed.count() > 0
    assert all(r[name] == name for frame in (cut, mixed) for r in frame.collect() for name in names)
