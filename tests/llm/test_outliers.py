"""Quality rules: counts against plain Python, outliers against planted ones."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import outliers


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng, n: int) -> str:
    return " ".join("abcdefghijklm"[: k] for k in rng.integers(2, 9, n)) if n else ""


def judged(spark, rows):
    """Made-up documents, with further columns whose names the operator uses."""
    docs = spark.createDataFrame([(*r, 1.5, "x") for r in rows],
                                 "doc_id long, lang string, source string, text string, v double, group0 string")
    return {(r["doc_id"], tuple(r)[1:6]): r for r in outliers.quality_rules(docs).collect()}


def test_counts_and_limits(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, int(rng.integers(1, 60)), int(rng.integers(0, 200))))
             for _ in range(60)]
    texts += [None, "", " \n\x0b", "a\nb\r\na\n\na", "é#|| x" * 9, "one two three four five " * 3, "\tone  two\x0cthree "]
    got = judged(spark, [(i, "en", "s", t) for i, t in enumerate(texts)])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, *_, repeated = want = counts(text)
        row = got[i, want]
        assert row["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (row["base_failed"] and row["kept"])


def test_outliers_do_not_hide_each_other(spark):
    """A third of one source is junk; another source and one without a name are
    clean, and a last one has a single text."""
    rng = np.random.default_rng(9)
    rows = [(i, "en", "a", " ".join(f"{w}{k}" for k, w in enumerate(prose(rng, 150).split()))) for i in range(200)]
    junk = [(i, "en", "a", re.sub(r"(\S+)", r"\1###", rows[i - 200][3])) for i in range(200, 290)]
    other = [(i, None, None if i % 2 else "b", rows[i - 300][3]) for i in range(300, 500)]
    got = judged(spark, rows + junk + other + [(600, "xx", "c", rows[0][3])])
    kept = {i for (i, _), r in got.items() if r["kept"]}
    assert not kept & set(range(200, 290))
    assert len(kept & set(range(200))) >= 198 and len(kept & set(range(300, 500))) >= 198 and 600 in kept


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert outliers.quality_rules(empty).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "en", "s", "x")], "doc_id long, lang string, source string, text string")
    plan = outliers.quality_rules(docs.where(F.col("doc_id") > 0))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
