"""Connected components of a graph given as edges, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.config import cut_lineage


#: Edges per task; the graph shrinks to few tasks when it is small.
EDGES_PER_TASK = 500_000


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and the node itself.

    With ``larger``, only neighbours above the node are linked anew; without,
    the node and its neighbours below it.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    if larger:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two local steps that replace edges by edges to smaller nodes
    until every node points at the smallest of its component.  The number of
    passes grows with the logarithm of the number of nodes, and edges never
    become more than nodes and edges were.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            break
        before, tasks = state, 1 + state[0] // EDGES_PER_TASK
        edges = _star(_star(edges.coalesce(tasks), larger=True), larger=False)
        edges = cut_lineage(edges.coalesce(tasks))
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
