"""Connected components of an undirected graph, with no task holding a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.sources.tables import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves only neighbours above the node (the large-star step);
    otherwise edges run from the larger to the smaller node (the small-star step).
    """
    if larger_only:
        arcs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        arcs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = arcs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = arcs.join(smallest, "a")
    moved = linked.where(F.col("b") > F.col("a")) if larger_only else linked
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        out = out.unionByName(smallest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, not null).

    The component is its smallest node. Large-star and small-star steps alternate
    until the edges no longer change; each round is written to the shared folder,
    so a lost executor costs one round at most. Loops and repeated edges are
    allowed; nodes that have only loops are not returned.
    """
    edges = materialize(edges.where("a != b").select("a", "b").distinct(), "edges")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state = mark
        edges = materialize(_to_smallest(_to_smallest(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
