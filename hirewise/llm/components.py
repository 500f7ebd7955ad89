"""Connected components of a graph that is far larger than one machine.

Each round puts the nodes in a new random order, merges every node into the
first of its neighbours (itself included) and keeps only the edges between
merged nodes. The number of nodes falls by a constant factor a round in
expectation, whatever the shape of the graph, so long chains need no more than
a logarithmic number of rounds. A hub with millions of edges is reduced by a
map-side minimum, and its side of the joins can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewise.llm.tables import saved


def _rank(node: str, turn: int):
    """A node's place in the random order of one round."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: bigint) to one node of its component.

    Returns (``node``, ``root``), one row per node; all nodes of a component
    share one ``root``. Edges with a NULL end are ignored, repeated edges and
    loops do no harm, and no edges give no rows.
    """
    ends = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    live = saved(ends.union(ends.select("b", "a")).distinct(), "edges")
    merges: list[DataFrame] = []
    while not live.isEmpty():
        turn = len(merges)
        best = F.least(_rank("a", turn), F.min(_rank("b", turn)))
        merge = saved(live.groupBy("a").agg(best["node"].alias("root")).withColumnRenamed("a", "node"), "merge")
        merges.append(merge)
        left = merge.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        right = merge.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        live = saved(
            live.join(left, "a").join(right, "b").where("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
            "edges",
        )
    if not merges:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # A merged node may have been merged again later: follow the merges from the last one back.
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = saved(
            merges.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")),
            "roots",
        )
    return roots
