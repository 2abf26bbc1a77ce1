"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``: the smallest id it is linked with.

    Edges point from the larger id to the smaller.  One step moves every larger
    neighbour of a node to the node's smallest neighbour, the next does the same for
    the smaller ones.  Both only keep a minimum per node and the links themselves, so
    nothing is gathered per component, and the number of rounds grows with the
    logarithm of the longest chain.  An empty table gives an empty result.
    """
    edges = stored(_pointed(links), "links")
    before = None
    while True:
        edges, now = _round(edges)
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return members.union(roots)


def _pointed(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _smallest(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("a").agg(F.min("b").alias("smallest")), "smallest")


def _round(edges: DataFrame) -> tuple[DataFrame, tuple]:
    both = edges.union(edges.select("b", "a"))
    smallest = _smallest(both)
    # Larger neighbours go to the smallest neighbour (or to the node itself).
    larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "smallest").alias("b"))
    edges = stored(larger.distinct(), "stars")
    smallest = _smallest(edges)
    smaller = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    edges = stored(_pointed(smaller.union(smallest.select("a", "smallest"))), "stars")
    state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, tuple(state)
