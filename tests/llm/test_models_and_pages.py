"""Classifiers on held-out rows, vectors and URLs against plain versions, and
the corpus pipeline on a small corpus with odd rows.  All rows are made up."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import quality, toxicity, urls, vectors


def corpus(spark, n=900):
    """Made-up documents: every fifth is toxic, every fourth is noisy."""
    rng = np.random.default_rng(11)
    bad = ["foulword", "slur", "vileterm"]
    rows, labels = [], []
    for i in range(n):
        words = [f"w{k}" for k in rng.zipf(1.3, 120) % 5000]
        if i % 5 == 0:
            for at in rng.integers(0, 120, 5):
                words[at] = bad[int(rng.integers(3))]
        text = (" ".join(words) if i % 4 else "!! ".join(words).upper())
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_held_out_rows(spark):
    docs, labels = corpus(spark)
    seen = labels.where("doc_id % 3 != 0")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "w1 w2")], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(odd)
    truth = {r["doc_id"]: r for r in labels.where("doc_id % 3 = 0").collect()}

    model = toxicity.train(docs, seen)
    toxic = {r["doc_id"]: r["s"] for r in every.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    good = {r["doc_id"]: r["score"] for r in quality.score(every, quality.train(docs, seen)).collect()}
    assert np.mean([(toxic[i] >= 0.5) == r["toxic"] for i, r in truth.items()]) > 0.97
    assert np.mean([(good[i] >= 0.5) == r["quality"] for i, r in truth.items()]) > 0.97
    assert all(0 <= s <= 1 for s in (*toxic.values(), *good.values()))
    assert toxic[-1] == toxic[-2] < 0.5 and good[-1] == good[-2]

    unlabelled = toxicity.train(docs, labels.limit(0))
    assert docs.where(unlabelled.score(F.col("text")) > 0).count() == 0
    assert quality.score(docs.limit(3), quality.train(docs, labels.limit(0))).count() == 3


def test_many_rare_insults_are_learnt(spark):
    """Fifty made-up insults, each in about 4 % of the toxic documents."""
    rng = np.random.default_rng(13)
    rows = []
    for i in range(6000):
        words = [f"w{k}" for k in rng.zipf(1.3, 60) % 5000]
        if i % 5 == 0:
            for at in rng.choice(60, 2, replace=False):
                words[at] = f"insult{int(rng.integers(50))}"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    got = docs.where("doc_id % 3 = 0").select("toxic", (model.score(F.col("text")) >= 0.5).alias("found")).collect()
    assert np.mean([r["found"] for r in got if r["toxic"]]) > 0.95
    assert np.mean([r["found"] for r in got if not r["toxic"]]) < 0.02


def test_a_block_of_close_vectors_takes_little_memory():
    rng = np.random.default_rng(14)
    unit = 1 + rng.normal(size=(4096, 64)) * 0.01
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    side = pd.DataFrame({"id": np.arange(4096), "copies": 1, "unit": [v.tobytes() for v in unit]})
    block = pd.concat([side.assign(side=0), side.assign(side=1)])
    tracemalloc.start()
    found = vectors._partners(0.95)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert found["links"].sum() == 4096 * 4095 and set(found["group"][found["links"] == 0]) == {0}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 60)
    monkeypatch.setattr(vectors, "SLICE", 16)
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * 0.25).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)] + [(430, (2 * np.array(rows[0][1])).tolist())]
    odd = [(500, None), (501, [0.0] * 6), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
           (503, [float("nan")] * 6), (504, [float("inf")] + [1.0] * 5), (505, [1.0, 2.0]),
           (506, [1.0, 2.0]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    m = np.array([v for _, v in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    linked = m @ m.T >= 0.95
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.where(linked, group[None, :], len(rows)).min(1)
    got = {r["vec_id"]: r for r in vectors.similar_vectors(frame).collect()}
    for i in range(len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, group[i])
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(500, 507))
    assert got[None]["kept"] and vectors.similar_vectors(frame.limit(0)).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 37 = 0").union(spark.createDataFrame([("elsewhere",)], "key string"))
    levels = urls.build_cascade(listed, universe)
    assert len(levels) > 1
    assert universe.where(urls.is_listed(F.col("key"), levels) != (F.col("key") % 37 == 0)).count() == 0
    assert urls.build_cascade(listed.limit(0), universe) == []


def test_urls(spark):
    found = ["http://a.example.org/en/12", "HTTP://EXAMPLE.org/es/x?a=/b", "https://org", "https://org/",
             "http://xorg/", "ftp://shop.com/fr/", "http://shop.com/de/1#x", "http://spam.net/a://b",
             "http://fine.net/?q", "no url", "", None, "http:///p", "http://é.org/ü"]
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    unwanted = spark.createDataFrame([("spam.net",), (None,)], "host string")
    for r in urls.judge_urls(pages, rules, unwanted).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", found[r["page_id"]] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "block" if host == "spam.net" else "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)
    assert urls.judge_urls(pages.limit(0), rules, unwanted).count() == 0


def test_pipeline(spark, tmp_path):
    docs, labels = corpus(spark)
    copy = docs.where("doc_id = 1").first()["text"]
    item = docs.where("doc_id = 2").first()["text"][:120]
    more = [(1001, copy, None, "s0", None), (1002, f"before {item} after", "en", None, 3),
            (1003, None, "en", "s1", None), (None, "", None, None, None)]
    docs = docs.union(spark.createDataFrame(more, docs.schema)).withColumn("id", F.lit("kept"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    left, found = docs, []
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        found.append({r["doc_id"] for r in left.select("doc_id").collect()})
        assert left.columns[:6] == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    toxic, near, repeated, leaked, mixed = found
    assert 1 in toxic and len([i for i in toxic if i and i < 900 and i % 5 == 0]) < 9
    assert len([i for i in toxic if i and i < 900 and i % 5]) > 700
    assert toxic - near == {1001} and repeated == near and near - leaked == {2, 1002}
    assert {1003, None} <= leaked and mixed <= leaked
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == left.count()


def test_hosts_of_any_length_and_long_lists(spark):
    """Made-up hosts: one of 20,000 labels, and 30,000 unwanted ones."""
    long = "a." * 20_000 + "example.org"
    pages = spark.range(60_000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.net/", "id").alias("url"))
    pages = pages.union(spark.createDataFrame([(-1, f"http://{long}/es/x"), (-2, f"http://{long}/x")], pages.schema))
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    unwanted = spark.range(0, 60_000, 2).select(F.format_string("h%d.net", "id").alias("host"))
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules, unwanted).collect()}
    assert got.pop(-1) == ("example.org/es/", "block") and got.pop(-2) == ("org/", "allow")
    assert len(got) == 60_000 and all(v == (None, "allow" if i % 2 else "block") for i, v in got.items())
