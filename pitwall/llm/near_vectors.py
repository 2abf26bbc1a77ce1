"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a group again and again by random directions until its
leaves are small.  Vectors near a split go to both sides, and every tree splits
differently, so that two near vectors meet in a leaf of some tree almost surely.  Vectors
of a leaf are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.graph import connected_components
from pitwall.llm.storage import stored

#: Vectors that a leaf should hold at most.
LEAF_ROWS = 1000

_PLACED = "tree long, node long, id long, copies long, vector array<double>"


def near_vectors(
    vectors: DataFrame, *, min_cosine: float = 0.98, trees: int = 5, spill: float = 0.8, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label are linked if their cosine is at least ``min_cosine``.
    ``n_links`` counts the others that a vector is linked with, ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` marks that vector.

    A vector links with nothing if it is null, empty or zero, holds a null or a value that
    is not finite, or has no label; vectors of different sizes are never linked.  Equal
    vectors are one node with a weight, and links are counted within leaves, so neither
    copies nor dense groups are written out as pairs.  ``spill`` widens the splits, in
    standard deviations of how far two vectors at ``min_cosine`` lie apart along a random
    direction.  Leaves that cannot be split, because all their vectors are alike, are
    compared block by block in several tasks.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    group = F.xxhash64("label", F.size("vector"))
    rows = rows.select("vec_id", F.when(valid, group).alias("group"), F.when(valid, F.col("vector")).alias("vector"))
    # Two independent hashes name a vector's content.
    rows = rows.withColumn("name", F.when(F.col("group").isNotNull(), F.struct(F.xxhash64("group", "vector").alias("a"), F.hash("vector").alias("b"))))
    points = rows.filter("group is not null").groupBy("name").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("group").alias("node"), F.first("vector").alias("vector")
    )
    points = stored(points, "points")

    forest = points.select(F.explode(F.sequence(F.lit(1), F.lit(trees)).cast("array<long>")).alias("tree"), "node", "id", "copies", "vector")
    forest, sizes = _grown(forest, np.sqrt(2 - 2 * min_cosine) * spill, leaf_rows)
    links = stored(_compared(forest, sizes, min_cosine, leaf_rows), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.filter("root != id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = points.select("name", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
    found = stored(found.select(
        "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ), "named-vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "name").join(found, "name", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _sizes(forest: DataFrame) -> DataFrame:
    return stored(forest.groupBy("tree", "node").agg(F.count("*").alias("size")), "leaf-sizes")


def _grown(forest: DataFrame, margin: float, leaf_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split nodes until all are small or no longer get smaller."""
    forest = stored(forest, "forest")
    sizes, before = _sizes(forest), None
    while True:
        largest, large = sizes.agg(F.max("size"), F.count(F.when(F.col("size") > leaf_rows, 1))).first()
        if not large or before is not None and largest > 0.9 * before:
            return forest, sizes
        before = largest
        rows = forest.join(sizes, ["tree", "node"]).select("tree", "node", "id", "copies", "vector", "size")
        forest = stored(rows.mapInArrow(partial(_split, margin=margin, leaf_rows=leaf_rows), _PLACED), "forest")
        sizes = _sizes(forest)


def _unit(column: pa.ListArray) -> np.ndarray | list[np.ndarray]:
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(np.asarray(column.value_lengths()))
    found = np.split(values, ends[:-1])
    return [v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() for v in found]


def _split(batches: Iterator[pa.RecordBatch], margin: float, leaf_rows: int) -> Iterator[pa.RecordBatch]:
    """Move each row down as many levels as its node's size calls for; near a split, to both sides."""
    directions: dict[tuple[int, int], np.ndarray] = {}

    def below(tree: int, node: int, vector: np.ndarray, levels: int) -> list[int]:
        if levels == 0:
            return [node]
        if (tree, node) not in directions:
            if len(directions) > 10_000:
                directions.clear()
            direction = np.random.default_rng([tree, node & (1 << 64) - 1]).standard_normal(len(vector))
            directions[tree, node] = direction / np.linalg.norm(direction)
        at, near = float(directions[tree, node] @ vector), margin / np.sqrt(len(vector))
        sides = [side for side in (1, 2) if (at <= near if side == 1 else at >= -near)]
        return [leaf for side in sides for leaf in below(tree, _child(node, side), vector, levels - 1)]

    for batch in batches:
        vectors = _unit(batch.column("vector"))
        trees, nodes, sizes = (batch.column(c).to_pylist() for c in ("tree", "node", "size"))
        found = [
            below(tree, node, vector, max(0, int(np.ceil(np.log2(size / leaf_rows)))))
            for tree, node, vector, size in zip(trees, nodes, vectors, sizes, strict=True)
        ]
        row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        columns = {c: batch.column(c).take(row) for c in ("tree", "id", "copies", "vector")}
        columns["node"] = pa.array([leaf for f in found for leaf in f], pa.int64())
        yield pa.RecordBatch.from_pydict({c: columns[c] for c in ("tree", "node", "id", "copies", "vector")})


def _child(node: int, side: int) -> int:
    """A node's number is a hash of the way to it."""
    mixed = ((node + side) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (1 << 64) - 1
    mixed = (mixed ^ mixed >> 29) * 0xBF58476D1CE4E5B9 & (1 << 64) - 1
    mixed ^= mixed >> 32
    return mixed - (1 << 64) if mixed >> 63 else mixed


def _compared(forest: DataFrame, sizes: DataFrame, min_cosine: float, leaf_rows: int) -> DataFrame:
    """Per leaf and vector: the weight of links first seen there, and the smallest id it is joined to."""
    leaf = F.xxhash64("tree", "node")
    leaves = stored(forest.select("id", leaf.alias("leaf")).groupBy("id").agg(F.collect_set("leaf").alias("leaves")), "leaves")
    rows = forest.join(sizes, ["tree", "node"]).withColumn("leaf", leaf).join(leaves, "id")
    blocks = F.ceil(F.col("size") / (2 * leaf_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = rows.select("leaf", cell.alias("cell"), "block", "id", "copies", "vector", "leaves")
    return rows.groupBy("leaf", "cell").applyInArrow(lambda leaf: _links(leaf, min_cosine), "id long, links long, root long")


def _links(rows: pa.Table, min_cosine: float) -> pa.Table:
    rows = rows.combine_chunks()
    unit = np.array(_unit(rows["vector"].combine_chunks()))
    ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    if (block != block[0]).any():
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    # A pair counts in the first leaf that both are in.
    leaf = rows["leaf"][0].as_py()
    leaves = rows["leaves"].combine_chunks().take(pa.array(some))
    earlier, row = leaves.flatten().to_numpy(), np.repeat(np.arange(len(some)), leaves.value_lengths())
    row, earlier = row[earlier < leaf], earlier[earlier < leaf]
    names, column = np.unique(earlier, return_inverse=True)
    member = np.zeros((len(some), len(names)), np.float32)
    member[row, column] = 1
    weight = (linked & (member @ member.T == 0)) @ copies
    root = ids.copy()
    while len(ids):
        smallest = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(smallest, root):
            break
        root = smallest
    return pa.table({"id": ids, "links": weight.astype(np.int64), "root": root})
