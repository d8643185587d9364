"""Near-duplicate embeddings by an exact range join in a metric space.

On unit vectors a cosine bound is a bound on the distance.  A few vectors serve
as pivots, and every vector's home is the cell of its nearest pivot.  By the
triangle inequality a vector can only have a partner at home in another cell if
it lies close enough to the plane between the two pivots; it visits those cells
as a guest.  So each cell finds all partners of its own vectors alone.

How many cells a vector visits depends on the data: few if the vectors form
clusters, most of them if they spread evenly in many dimensions, where no exact
method can tell distant vectors apart by a few distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.components import connected_components

#: Vectors per pivot, and most pivots.
CELL, MOST_PIVOTS = 8192, 1024
#: Vectors that a task compares with as many others at once.
BLOCK = 4096
#: How many of them at once.
SLICE = 256


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors of length one as bytes, without those that have no direction."""
    for batch in batches:
        out = []
        for v in batch["vector"]:
            # A null component arrives as not-a-number.
            v = np.asarray(v, float)
            top = np.abs(v).max(initial=0.0)
            ok = np.isfinite(top) and top > 0
            v = v / top if ok else v
            out.append((v / np.sqrt(v @ v)).tobytes() if ok else None)
        kept = batch.drop(columns="vector").assign(unit=out)
        yield kept[kept["unit"].notna()]


def _cells(pivots: np.ndarray, cosine: float):
    # Farthest that a vector within the bound can be from the plane between its
    # pivot and another, with a margin for rounding.
    reach = np.sqrt(1 - cosine * cosine) + 1e-9 if cosine > 0 else 2.0
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(-1), 1e-300))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            near = np.frombuffer(b"".join(batch["unit"]), float).reshape(len(batch), -1) @ pivots.T
            home = near.argmax(1)
            row = np.arange(len(batch))
            visits = near[row, home][:, None] - near <= reach * apart[home]
            visits[row, home] = True
            i, cell = np.nonzero(visits)
            yield batch.iloc[i].assign(cell=cell, home=cell == home[i])
    return assign


def _partners(cosine: float):
    """For one block of a cell's own vectors and one of all its vectors: how
    many partners each own vector has, and what it is connected with."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, all_ = rows[rows["side"] == 0], rows[rows["side"] == 1]
        if not len(own) or not len(all_):
            return pd.DataFrame({"id": [], "links": [], "group": []})
        a, b = (np.frombuffer(b"".join(x["unit"]), float).reshape(len(x), -1) for x in (own, all_))
        a_id, b_id, copies = own["id"].to_numpy(), all_["id"].to_numpy(), all_["copies"].to_numpy()
        wide = b.astype(np.float32).T
        links, other, joined = np.zeros(len(a), np.int64), b_id.copy(), []
        # Slices bound the memory: close vectors may all be partners of each other.
        for start in range(0, len(a), SLICE):
            part, own_id = a[start: start + SLICE], a_id[start: start + SLICE]
            i, j = np.nonzero(part.astype(np.float32) @ wide >= cosine - 1e-4)
            ok = own_id[i] != b_id[j]
            for k in range(0, len(i), 1 << 15):
                x, y = i[k: k + (1 << 15)], j[k: k + (1 << 15)]
                ok[k: k + (1 << 15)] &= np.einsum("ij,ij->i", part[x], b[y]) >= cosine
            i, j = i[ok], j[ok]
            links[start: start + SLICE] = np.bincount(i, copies[j], len(part))
            # Smallest id within reach, until nothing changes: a star for each group.
            group, before = own_id.copy(), other.copy()
            while len(i):
                least = np.minimum(group[i], other[j])
                if (least == group[i]).all() and (least == other[j]).all():
                    break
                np.minimum.at(group, i, least)
                np.minimum.at(other, j, least)
            # A group that an earlier slice named is linked by its old name.
            joined.append(pd.DataFrame({"id": np.concatenate((own_id, before)),
                                        "group": np.concatenate((group, other))})
                          .query("id != group").drop_duplicates())
        return pd.concat([pd.DataFrame({"id": a_id, "links": links, "group": a_id}),
                          pd.concat(joined).drop_duplicates().assign(links=0)[["id", "links", "group"]]])
    return compare


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Group vectors with a cosine of at least ``cosine`` (above 0), directly or
    through others.

    Returns (id, n_links, component_id, kept), one row per input row: how many
    other vectors are linked directly, the smallest id of the group, and whether
    it is the row's own.

    A vector that is null, empty or zero, holds null or non-finite components, or
    has another dimension than most, links with nothing.  So does a row with a
    null id; its component is null and it is kept.  Rows that
    repeat an id stand for one vector.  An empty table gives an empty result;
    other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    clean = (rows.where("id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
             .mapInPandas(_unit, "id long, unit binary").dropDuplicates(["id"]).checkpoint())
    usual = clean.groupBy(F.length("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    clean = clean.where(F.length("unit") == (usual["size"] if usual else 0))
    kinds = clean.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    n = kinds.count()
    pivots = [r["unit"] for r in kinds.orderBy(F.xxhash64("id"))
              .limit(min(MOST_PIVOTS, 1 + n // CELL)).select("unit").collect()]
    out_schema = "id long, links long, `group` long"
    if pivots:
        placed = kinds.mapInPandas(
            _cells(np.array([np.frombuffer(p, float) for p in pivots]), cosine),
            "unit binary, id long, copies long, cell int, home boolean").checkpoint()
        sizes = placed.groupBy("cell").agg(
            F.ceil(F.count_if("home") / BLOCK).alias("own"),
            F.ceil(F.count("*") / BLOCK).alias("all"))
        sized = placed.join(sizes, "cell").where("own > 0")
        block = F.xxhash64("id")
        one = sized.where("home").select(
            "cell", F.pmod(block, "own").alias("i"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("all") - 1)).alias("j"),
            F.lit(0).alias("side"), "id", "copies", "unit")
        two = sized.select(
            "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("own") - 1)).alias("i"),
            F.pmod(block, "all").alias("j"), F.lit(1).alias("side"), "id", "copies", "unit")
        found = (one.union(two).groupBy("cell", "i", "j")
                 .applyInPandas(_partners(cosine), out_schema).checkpoint())
    else:
        found = vectors.sparkSession.createDataFrame([], out_schema)
    groups = connected_components(found.where("id != `group`")
                                  .select(F.col("id").alias("src"), F.col("group").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (kinds.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    linked = clean.join(named, "unit").select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark, root: str) -> DataFrame:
    """Every embedding with its group of near duplicates."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
