"""A Merkle manifest of a dataset: one digest that stands for all its rows.

Every row has a digest, its leaf.  The leaves of a source, by ascending id, are
hashed in runs of three, and so are the results, until one digest is left.  The
sources' digests are hashed the same way into the root.

The tree is kept as records: a digest and the digests below it, down to
``HEIGHT`` levels at once.  To prove rows, their requests go down from the root.
The digits of a row's rank in base three name the child to follow at each level,
and the other children are collected.  Rows below one record share the way to
it, so requests are joined with records, not with the root one by one.  A proof
lists what was collected from the leaf up: hashing the leaf with it, level by
level, must give the root again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.serial import assign_serial

FAN_OUT = 3
#: Levels in one record, which so has up to 729 digests at its bottom.
HEIGHT = 6
_WIDTH = FAN_OUT ** HEIGHT
_PROOF = "array<struct<before: string, after: string>>"


def digest_of(*columns: str) -> Column:
    """The digest of a row: the SHA-256, in lower-case hex, of its values one after
    the other, each as its number of UTF-8 bytes, a colon and the value in
    decimal or as it is; ``-`` stands for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def _next_level(digests: Column) -> Column:
    """The digests of each run of ``FAN_OUT`` neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN_OUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.concat(
        *(F.coalesce(F.get(digests, i * FAN_OUT + k), F.lit("")) for k in range(FAN_OUT))), 256))


def _records(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """Build a tree over each ``tree`` of ``nodes`` (tree, place, digest), where
    places count from 0.  Returns its records (tree, place, digest, children,
    levels) from the bottom up."""
    found = []
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("n"))
    while True:
        children = F.sort_array(F.collect_list(F.struct("place", "digest", *carried)))
        # As many levels as leave one digest; below further records, all levels.
        steps = F.filter(F.array(*(F.lit(FAN_OUT ** k) for k in range(HEIGHT))), lambda k: k < F.col("n"))
        records = (nodes.groupBy("tree", F.floor(F.col("place") / _WIDTH).alias("block"))
                   .agg(children.alias("children")).join(sizes, "tree")
                   .withColumn("levels", F.aggregate(
                       steps, F.array(F.col("children.digest")),
                       lambda levels, _: F.concat(levels, F.array(_next_level(F.element_at(levels, -1))))))
                   .select("tree", F.col("block").alias("place"), F.element_at("levels", -1)[0].alias("digest"),
                           "children", "levels", "n").checkpoint())
        found.append(records)
        if records.where(F.col("n") > _WIDTH).isEmpty():
            return found
        nodes, carried = records.select("tree", "place", "digest"), ()
        sizes = sizes.select("tree", F.ceil(F.col("n") / _WIDTH).alias("n"))


def _way_up(levels: Column, leaf: Column) -> Column:
    """What was not selected on the way from the top of a record to its digest
    number ``leaf``, as a path from that digest up."""
    down = F.sequence(F.size(levels) - 2, F.lit(0), F.lit(-1))

    def unselected(level: Column) -> Column:
        rank = F.floor(leaf / F.pow(F.lit(float(FAN_OUT)), level)).cast("int")
        digit, row = rank % FAN_OUT, levels[level]
        siblings = [(k, F.coalesce(F.get(row, rank - digit + k), F.lit(""))) for k in range(FAN_OUT)]
        return F.struct(
            F.concat(*(F.when(k < digit, s).otherwise("") for k, s in siblings)).alias("before"),
            F.concat(*(F.when(k > digit, s).otherwise("") for k, s in siblings)).alias("after"))
    path = F.reverse(F.transform(down, unselected))
    return F.when(F.size(levels) > 1, path).otherwise(F.array().cast(_PROOF))


def _descend(requests: DataFrame, records: list[DataFrame], *carried: str) -> DataFrame:
    """Follow ``requests`` (tree, place, digest, proof and others) from the top
    records to the bottom; ``proof`` grows by the way taken."""
    others = [c for c in requests.columns if c not in ("tree", "place", "digest", "proof")]
    for level, record in reversed(list(enumerate(records))):
        kept = carried if level == 0 else ()
        # The place keeps apart what equal rows have in common.
        opened = (requests.join(record.select("tree", "place", "digest", "children", "levels"),
                                ["tree", "place", "digest"])
                  .select("tree", *others, "proof", "levels", F.posexplode("children").alias("leaf", "child")))
        requests = opened.select(
            "tree", F.col("child.place").alias("place"), F.col("child.digest").alias("digest"), *others,
            *(F.col(f"child.{c}").alias(c) for c in kept),
            F.concat(_way_up(F.col("levels"), F.col("leaf")), "proof").alias("proof"))
    return requests


def prove_rows(leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source",
               leaf_col: str = "leaf") -> DataFrame:
    """Hash all leaves into one root and prove each of them.

    ``leaves`` has one row per row of the dataset, with its digest (see
    ``digest_of``).  Sources ascend by the bytes of their names, null first, and
    leaves by id, null last; rows that repeat an id ascend by their digest.

    Returns all columns of ``leaves`` and ``subroot`` (the digest of the row's
    source), ``root`` and ``proof``.  A proof has a struct for each level from
    the leaf to the root: the digests ``before`` and ``after`` the row's own in
    its run, joined.  Columns of ``leaves`` with these names are replaced.  An empty
    table gives an empty result.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof")))
    # Null comes before all names, the empty one too.
    named = leaves.select(row.alias("row"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                          F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"))
    placed = assign_serial(named, ["id", "digest"], start=0, partition_by=["tree"], serial_col="place")
    per_source = _records(placed.select("tree", "place", "digest", "row"), "row")
    sources = assign_serial(per_source[-1].select("tree", "digest"), ["tree"], start=0, serial_col="place")
    whole = _records(sources.select(F.lit("").alias("tree"), "place", "digest", F.col("tree").alias("name")), "name")
    start = whole[-1].select("tree", "place", "digest", F.col("digest").alias("root"),
                             F.array().cast(_PROOF).alias("proof"))
    subroots = _descend(start, whole, "name").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "digest",
        F.col("digest").alias("subroot"), "root", "proof")
    return _descend(subroots, per_source, "row").select("row.*", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give.  Any other leaf gives another."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def verify_rows(docs: DataFrame, current_leaf: str, id_col: str = "doc_id", source_col: str = "source",
                leaf_col: str = "leaf") -> DataFrame:
    """Check rows against the root of the dataset as it was.

    ``docs`` has the digest of each row as it was and, in ``current_leaf``, as it
    is now.  Returns (id, leaf, subroot, root, proof_sha256, folded_root,
    verified): ``folded_root`` is what the current digest and the row's proof
    give, and ``verified`` tells whether this is the root.
    """
    proved = prove_rows(docs.select(id_col, source_col, leaf_col, current_leaf), id_col, source_col, leaf_col)
    checked = proved.select(id_col, leaf_col, "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                            fold(F.col(current_leaf), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
