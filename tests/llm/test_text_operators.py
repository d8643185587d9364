"""Text operators against plain Python versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import leaks, licenses, minhash, mixing, passages, repeats
from cadenza.llm.sketches import similarity_sketch
from cadenza.llm.suffixes import sort_suffixes

SCHEMA = "text string, doc_id long, source string, id long, words string"


def frame(spark, texts, sources=None):
    """Rows with columns whose names clash with those the operators use."""
    return spark.createDataFrame(
        [(t, i, s, -1, "x") for i, t, s in
         ((i, t, (sources or {}).get(i)) for i, t in texts)], SCHEMA)


def some_words(rng, n, size=4000):
    return [f"w{k}" for k in rng.integers(0, size, n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, runs, nulls and empty texts."""
    rng = np.random.default_rng(7)
    out = [(i, " ".join(some_words(rng, int(rng.integers(1, 400))))) for i in range(60)]
    passage = some_words(rng, 90)
    for i in range(60, 110):
        base = out[i % 7][1].split()
        for _ in range(i % 13):
            base[int(rng.integers(len(base)))] = "edit"
        out.append((i, " ".join(base)))
    out += [(i, " ".join(some_words(rng, 50) + passage + some_words(rng, i % 9))) for i in range(110, 125)]
    out += [(125, None), (126, ""), (127, " \n\t"), (128, "ONE two"), (129, "one\ttwo"),
            (130, "the " * 3000), (131, "the " * 2000), (132, "é" * 400), (None, out[3][1]), (None, None)]
    return out


def components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(ids, links)
    rows = minhash.near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r["doc_id"] is None:
            assert (r["component_id"], r["kept"]) in ((want[3], False), (None, True))
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == want[r["doc_id"]])


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared, n in ((30, 40), (300, 400), (1, 1)):
        agree = []
        for _ in range(80):
            x = rng.integers(1, 1 << 62, 2 * n - shared, dtype=np.uint64) << np.uint64(2)
            a, b = np.sort(x[:n]), np.sort(x[n - shared:])
            agree.append((similarity_sketch(a, 128) == similarity_sketch(b, 128)).mean())
        assert abs(np.mean(agree) - shared / (2 * n - shared)) < 0.03


def test_suffix_sort_equals_sorted_strings():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(1, 50))
        data = rng.integers(97, 99, 300).astype(np.uint8)
        start, length = rng.integers(0, 250, n), rng.integers(0, 50, n)
        group = np.sort(rng.integers(0, 4, n))
        rows = [(int(g), bytes(data[s:s + k])) for g, s, k in zip(group, start, length)]
        order, common = sort_suffixes(data, start, length, group)
        assert [rows[i] for i in order] == sorted(rows)
        assert [c == -1 for c in common] == [i == 0 or group[i] != group[i - 1] for i in range(n)]


@pytest.mark.parametrize("per_gram", [repeats.PER_GRAM, 3])
def test_repeated_bytes_equal_a_set_of_all_windows(spark, texts, per_gram):
    seen, want = set(), {}
    for i, t in sorted((i, (t or "").encode()) for i, t in texts if i is not None):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 99):
            if t[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(t[p:p + 100])
        want[i] = np.frombuffer(t, np.uint8)[~gone].tobytes()
    rows = repeats.remove_repeats(frame(spark, texts), per_gram=per_gram).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r["doc_id"] is None:
            assert r["spans"] == []
        else:
            assert bytes(r["kept"]) == want[r["doc_id"]]
            assert r["n_bytes"] - sum(s["end"] - s["start"] for s in r["spans"]) == len(r["kept"])


def test_passages_are_found_through_edits_and_cut(spark):
    rng = np.random.default_rng(3)
    passage = some_words(rng, 120)
    edited = [w if i not in (15, 40, 77) else "edit" for i, w in enumerate(passage) if i != 60]
    docs = frame(spark, [(1, " ".join(some_words(rng, 80) + passage + some_words(rng, 30))),
                         (2, " ".join(some_words(rng, 300))),
                         (3, "Start here.\n" + " ".join(edited) + "\nThe end."),
                         (4, " ".join(passage[:45])), (5, None), (6, ""), (None, " ".join(passage))])
    found = passages.shared_passages(docs)
    (row,) = found.collect()
    assert (row["doc_id"], row["other_id"], row["start"], row["end"]) == (3, 1, 2, 121)
    assert (row["other_start"], row["other_end"], row["equal_words"]) == (80, 200, 116)
    cut = docs.where("doc_id = 3").select(passages.cut_passages(F.col("text"), F.array(
        F.struct(F.lit(2).cast("long").alias("start"), F.lit(121).cast("long").alias("end")))))
    assert cut.first()[0] == "Start here.\nThe end."


def test_short_and_edited_passages_are_found(spark):
    rng = np.random.default_rng(31)
    docs, want = [], set()
    for i in range(200):
        passage = some_words(rng, 51 if i % 2 else 60, 10 ** 6)
        edited = list(passage)
        # Three words stay at either end, so that it is clear where the passage ends.
        for at in rng.choice(np.arange(3, 48), 5 * (i % 2), replace=False):
            edited[at] = "edit"
        alone = i % 4 == 0
        docs += [(i, " ".join(some_words(rng, 70, 10 ** 6) + passage)),
                 (1000 + i, " ".join(edited if alone else some_words(rng, 40, 10 ** 6) + edited
                                     + some_words(rng, 40, 10 ** 6)))]
        want.add((1000 + i, i))
    rows = passages.shared_passages(frame(spark, docs)).collect()
    assert sorted((r["doc_id"], r["other_id"]) for r in rows) == sorted(want)


@pytest.mark.parametrize("edits", [(), (12, 44)])
def test_passage_is_found_where_its_parts_occur_alone_before(spark, edits):
    rng = np.random.default_rng(32)
    passage = some_words(rng, 60, 10 ** 6)
    edited = ["edit" if i in edits else w for i, w in enumerate(passage)]
    texts = [passage[:30], passage[30:], passage, edited]
    docs = frame(spark, [(i, " ".join(some_words(rng, 80, 10 ** 6) + t + some_words(rng, 80, 10 ** 6)))
                         for i, t in enumerate(texts, 1)])
    (row,) = passages.shared_passages(docs).collect()
    assert (row["doc_id"], row["other_id"], row["start"], row["end"]) == (4, 3, 80, 140)


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    return min(row)


def test_leaks_equal_a_full_alignment(spark):
    rng = np.random.default_rng(4)
    items = [(k, " ".join(some_words(rng, 40, 300))) for k in range(4)] + [(8, None), (9, "tiny")]
    texts = []
    for i in range(40):
        body = list(items[i % 4][1])
        for _ in range(i // 3):
            at = int(rng.integers(len(body)))
            body[at:at + int(rng.integers(0, 2))] = "q" * int(rng.integers(0, 2))
        texts.append((i, " ".join(some_words(rng, 20, 300)) + ", " + "".join(body).upper() + "!"))
    texts += [(98, None), (99, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"]
           for r in leaks.find_leaks(frame(spark, texts), benchmark).collect()}
    want = {}
    for i, t in texts:
        for k, item in items[:4]:
            a, b = (bytes(leaks.normalised((x or "").encode())) for x in (item, t))
            edits = edit_distance_within(a, b)
            if edits <= int(len(a) * 0.05):
                want[i, k] = edits
    assert got == want and 10 < len(want) < 40


def test_leaks_of_parts_and_of_short_items(spark):
    rng = np.random.default_rng(41)
    long = some_words(rng, 200)
    items = [(1, " ".join(long)), (2, "Tiny one?"), (3, "..."), (4, "tin")]
    texts = [(1, " ".join(some_words(rng, 50) + long[:160] + some_words(rng, 50))),
             (2, " ".join(some_words(rng, 50) + long[70:125])), (3, " ".join(long)),
             (4, "A tiny, ONE."), (5, "tiny ones"), (6, " ".join(long[:20])), (7, "")]
    found = leaks.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    size = len(items[0][1])
    assert sorted((r["doc_id"], r["item_id"], r["edits"], r["found_chars"]) for r in found.collect()) == [
        (1, 1, 0, 200), (2, 1, 0, 200), (3, 1, 0, size), (4, 2, 0, 8)]


def test_leaks_of_repetitive_items(spark):
    """Made-up grids of numbers, against a full alignment and in a long text."""
    rng = np.random.default_rng(42)
    grids = ["0 1 " * 40, "7 7 7 0 " * 22, "12 " * 50, "0 0 0 0 1 " * 15 + "end of it"]
    items = [(k, g) for k, g in enumerate(grids)]
    texts = []
    for i in range(60):
        body = list(grids[i % 4])
        for at in rng.integers(0, len(body), i // 5):
            body[at] = "5"
        texts.append((i, "intro " + "".join(body) + grids[(i + 1) % 4][:60]))
    want = {}
    for i, t in texts:
        for k, item in items:
            a, b = (bytes(leaks.normalised(x.encode())) for x in (item, t))
            edits = edit_distance_within(a, b)
            if edits <= int(len(a) * 0.05):
                want[i, k] = edits
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"]
           for r in leaks.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == want and len(want) > 15

    long = [(1, "0 1 " * 250_000), (2, ("0 1 " * 9 + "2 ") * 27_000), (3, "0 " * 500_000)]
    benchmark = spark.createDataFrame([(9, "0 1 " * 225)], "item_id long, text string")
    found = leaks.find_leaks(frame(spark, long), benchmark).collect()
    assert [(r["doc_id"], r["edits"], r["found_chars"]) for r in found if r["doc_id"] != 2] == [(1, 0, 899)]


def test_licenses(spark):
    docs = frame(spark, [
        (0, "Released UNDER the MIT-license; under the mit license."), (1, None), (2, ""),
        (3, "Work: CC BY NC SA 4.0"), (4, "mit der Lizenz und by nc"),
        (5, "Licensed under the GNU General Public License, version 2. All rights reserved"),
        (6, "cc by nc cc by nc"), (7, "under the mit licensee")])
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    places = {i: [(n["license"], n["start"], n["end"]) for n in r["notices"]] for i, r in got.items()}
    assert [(n["start"], n["end"]) for n in got[0]["base"]] == [(1, 5), (5, 9)]
    assert places[0] == [("mit", 0, 5), ("mit", 5, 9)]
    assert places[3] == [("cc-by-nc-sa", 1, 7)]          # not also cc-by inside it
    assert places[5] == [("gpl-2", 0, 9), ("proprietary", 9, 12)]
    assert [n["start"] for n in got[6]["base"]] == [0, 3]
    assert all(places[i] == [] and got[i]["base"] == [] for i in (1, 2, 4, 7))
    assert (got[1]["n_words"], got[4]["n_words"]) == (0, 6)


def example(pattern):
    """A text that a rule's pattern matches: first choices, no optional parts."""
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\??)", lambda m: "" if m[2] else m[1], pattern)
    return re.sub(r"\[(.)[^]]*\](\??)|.\?", lambda m: m[1] if m[1] and not m[2] else "", pattern).replace("\\d", "0")


def test_every_license_rule_finds_its_example(spark):
    texts = [example(rule[0]) for rule in licenses.RULES]
    rows = licenses.scan_licenses(frame(spark, list(enumerate(texts)))).collect()
    found = {r["doc_id"]: {n["license"] for n in r["notices"]} for r in rows}
    missed = [(t, rule[2], found[i]) for i, (t, rule) in enumerate(zip(texts, licenses.RULES))
              if rule[2] not in found[i]]
    assert missed == []


def test_license_rules_end_with_the_name_that_is_searched_first(spark):
    """So a text without the name can't match the rule."""
    assert all(pattern.endswith(name) for pattern, _, _, _, name in licenses.RULES)


def test_words_between_any_characters(spark):
    """Words are runs of digits, letters and all that is not ASCII."""
    signs = [*map(chr, range(128)), "\x80", "é", "\u2028", "\u212a", "漢", "\U0001f600"]
    texts = [f"a{c}b {c}" for c in signs] + [None, "", " "]
    rows = licenses.scan_licenses(frame(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["n_words"] for r in rows} == {
        i: len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", t or "")) for i, t in enumerate(texts)}


def test_license_identifiers_and_texts(spark):
    want = {"SPDX-License-Identifier: MIT": "mit", "This is licensed under MIT.": "mit",
            "BSD 3-Clause License": "bsd-3", "MPL-2.0": "mpl-2", "SPDX-License-Identifier: ISC": "isc",
            "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
            "Redistribution and use in source and binary forms, with or without": "bsd",
            "She studied at MIT and likes BSD.": None, "a simple example": None}
    rows = licenses.scan_licenses(frame(spark, list(enumerate(want)))).collect()
    found = {r["doc_id"]: [n["license"] for n in r["notices"]] for r in rows}
    assert [found[i] for i in range(len(want))] == [[x] if x else [] for x in want.values()]


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(5)
    sizes = {i: int(rng.integers(0, 40)) for i in range(900)}
    sources = {i: (None, "b", "B", "é", "z")[min(4, i % 9)] for i in sizes}
    docs = frame(spark, [(i, "word " * n) for i, n in sizes.items()] + [(901, None)], sources)
    rows = mixing.mix_sources(docs, (3.0, 1.0, 2.0), 1.5).collect()
    assert len(rows) == 901 and all(r["taken"] == r["copies"] * r["size"] for r in rows)
    assert max(r["copies"] for r in rows) <= 2
    names = sorted({r["source"] for r in rows} - {None}) + [None]
    total = {s: sum(r["size"] for r in rows if r["source"] == s) for s in names}
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        over = sum(min(2 * total[s], level * weight[s]) for s in names) > 1.5 * sum(total.values())
        low, high = (low, level) if over else (level, high)
    for s in names:
        target = min(2 * total[s], low * weight[s])
        assert {round(r["target"], 3) for r in rows if r["source"] == s} == {round(target, 3)}
        assert abs(sum(r["taken"] for r in rows if r["source"] == s) - target) <= 20
    again = mixing.mix_sources(docs.repartition(5), (3.0, 1.0, 2.0), 1.5).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == \
        sorted((r["doc_id"], r["copies"]) for r in rows)


def test_empty_tables(spark):
    none = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for out in (minhash.near_duplicates(none), repeats.remove_repeats(none),
                passages.shared_passages(none), leaks.find_leaks(none, benchmark),
                licenses.scan_licenses(none), mixing.mix_sources(none)):
        assert out.count() == 0
