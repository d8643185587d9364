"""Connected components with the alternating large-star / small-star contraction.

Records linked through something they share (learners at one address) would give
all pairs of a shared group as edges: quadratic in the group's size, and one
placeholder address may hold a third of all learners.  ``links_through`` links each
of them to the smallest one instead, so edges grow linearly.

The edge set is then rewritten until every component is a star around its
smallest node (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014):

* large-star: every node links its larger neighbours to the smallest node of
  its neighbourhood;
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Both steps are a partial-aggregating ``min`` per node and a join back to the
edges.  The minima are read back before the join: only then can adaptive execution
split the edges of a node with millions of neighbours over several tasks.
The number of rounds grows with the logarithm of the component size rather
than with its diameter.  Each round checkpoints the edges to cut the lineage,
so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links_through(rows: DataFrame, shared: str, node: str) -> DataFrame:
    """(src, dst): each ``node`` of ``rows`` with the smallest node that has the same
    ``shared`` value.  Nulls share nothing."""
    rows = rows.select(F.col(shared).alias("_shared"), F.col(node).alias("src")).dropna()
    least = rows.groupBy("_shared").agg(F.min("src").alias("dst")).checkpoint()
    return rows.join(least, "_shared").select("src", "dst").where("src > dst")


def _symmetric(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _symmetric(e)
    m = both.groupBy("src").agg(F.min("dst").alias("_m"))
    m = m.select("src", F.least("src", "_m").alias("_m")).checkpoint()
    out = (both.join(m, "src").where(F.col("dst") > F.col("src"))
           .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    both = _symmetric(e)
    smaller = both.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("_m")).checkpoint()
    spokes = (smaller.join(m, "src").where(F.col("dst") != F.col("_m"))
              .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))
    centre = m.select("src", F.col("_m").alias("dst"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every node has at most one edge to a smaller node, and no such target
    has one itself: each component is a star around its smallest node, which
    both steps leave unchanged."""
    centres = e.select(F.col("src").alias("dst")).distinct()
    if e.join(centres, "dst", "left_semi").limit(1).count() > 0:
        return False
    return e.groupBy("src").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst) and ``nodes``;
    the component is the smallest node of its connected component."""
    e = (edges.select("src", "dst")
         .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                & (F.col("src") != F.col("dst"))))
    # Orient every edge from the larger to the smaller node.
    e = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
         .distinct().checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    # A star: every non-centre node has one edge, to its component's centre.
    labelled = e.groupBy("src").agg(F.min("dst").alias("component")) \
                .select(F.col("src").alias("node"), "component")
    centres = e.select(F.col("dst").alias("node")).distinct() \
               .select("node", F.col("node").alias("component"))
    out = labelled.unionByName(centres.join(labelled.select("node"), "node", "left_anti"))
    if nodes is not None:
        alone = (nodes.select(F.col(nodes.columns[0]).alias("node")).distinct()
                 .join(out.select("node"), "node", "left_anti")
                 .select("node", F.col("node").alias("component")))
        out = out.unionByName(alone)
    return out
