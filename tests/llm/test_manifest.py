"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadenza.llm import manifest

SCHEMA = "doc_id long, source string, text string, place long, digest string, tree string, proof int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes, and each node's siblings on the way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                around = ("".join(nodes[run[0]:k]), "".join(nodes[k + 1: run[-1] + 1]))
                for i in below[k]:
                    ways[i].append(around)
        nodes, below = [digest(*nodes[r[0]: r[-1] + 1]) for r in runs], [sum((below[k] for k in r), []) for r in runs]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is None, row[0], leaf(row)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    found = [tree([x[2] for x in sorted(by_source[s])]) for s in sources]
    root, above = tree([subroot for subroot, _ in found])
    return sorted((x[2], subroot, root, tuple(way + up)) for s, (subroot, ways), up in zip(sources, found, above)
                  for x, way in zip(sorted(by_source[s]), ways))


def leaves(spark, rows):
    """Made-up rows, with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 5, "x", "y", 7) for r in rows], SCHEMA).withColumn(
        "leaf", manifest.digest_of("doc_id", "source", "text"))


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 4, "": 1, "a": 2200, "b": 729, "é": 28, "z": 3}
    out = [(i, s, f"text {i}\nof é {s}") for s, n in sizes.items() for i in range(n)]
    return out + [(5, "z", None), (5, "z", None), (None, "z", ""), (None, None, None)]


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    proved = manifest.prove_rows(leaves(spark, rows))
    assert {"place", "digest", "tree"} < set(proved.columns)
    got = sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"])))
                 for r in proved.select("leaf", "subroot", "root", "proof").collect())
    assert got == expected(rows)


def test_changed_rows_are_found(spark, rows):
    now = leaves(spark, rows[:900]).withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text"))
                                               .otherwise(F.col("text")))
    now = now.withColumn("now", manifest.digest_of("doc_id", "source", "text"))
    got = manifest.verify_rows(now, "now").collect()
    assert len(got) == 900
    assert all(r["verified"] == (r["doc_id"] % 3 != 0) for r in got)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_one_row_is_its_own_root_and_no_row_has_none(spark):
    one = manifest.prove_rows(leaves(spark, [(1, "a", "b")])).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert manifest.prove_rows(leaves(spark, [])).count() == 0
