"""The jobs over a corpus folder: all their columns, on made-up documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest

from cadenza.llm import licenses, outliers, quality, repeats, toxicity

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(21)
    notices = ["Under the MIT license.", "apache LICENSE, version 2", "CC BY-NC", "cc by nc cc by nc", "é under the mit licence"]
    out = {i: " ".join(f"w{k}" for k in rng.integers(0, 900, 60)) + "\n" + notices[i % 5] * (i % 3) for i in range(80)}
    out |= {80 + i: "x " * i + out[i] for i in range(20)}
    return out | {100: None, 101: "", 102: " \n", 103: "a b c d e f " * 9, 104: "same line\n\nsame line\n# $ é"}


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, f"s{i % 2}", "en", None, t) for i, t in texts.items()], SCHEMA).write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_repeated_bytes(spark, corpus, texts):
    seen, want = set(), []
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p: p + 100] in seen:
                gone[p: p + 100] = True
            seen.add(data[p: p + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.repeated_bytes(spark, corpus).collect())) == want
    assert sum(w[3] for w in want) > 10


def test_document_licenses(spark, corpus, texts):
    rows = {r["doc_id"]: r for r in licenses.document_licenses(spark, corpus).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for label, phrase in licenses.BASE for k in range(len(words))
                 if words[k: k + len(phrase.split())] == phrase.split()]
        places, labels = [k for k, _ in found], sorted({label for _, label in found})
        r = rows[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(labels))
        every = r["labels"].split(",")
        assert set(labels) <= set(every) and every == sorted(set(every)) and 0 <= r["score"] <= 1


def test_quality_counts(spark, corpus, texts):
    rows = {r["doc_id"]: r for r in outliers.rule_checked_documents(spark, corpus).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k: k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = rows[i]
        assert tuple(r)[:7] == (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])


@pytest.mark.parametrize("job, parts, rest, least", [
    (quality.document_quality, 4, 2, 0.7), (toxicity.document_toxicity, 5, 0, 0.5)])
def test_scores(spark, corpus, texts, job, parts, rest, least):
    rows = job(spark, corpus).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == rest)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)
