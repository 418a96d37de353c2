"""Connected components of a large undirected graph.

Every task first reduces its own part of the edges to stars, whose centres are the smallest ids of the
pieces it sees. Alternating large-star and small-star steps (Kiveris et al., *Connected Components in
MapReduce and Beyond*, SoCC 2014) then join the pieces. A graph whose nodes have a place in the plane is first
reduced region by region, so that these steps only see the edges between regions. Each step writes the smallest neighbour of every
node to a table before it joins that table to the edges: both sides of the join are then plain tables,
so adaptive execution can split a centre that has a large part of all edges over many tasks. Every table
is written to the checkpoint folder, so a lost executor costs one step.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.session import cut_lineage

log = logging.getLogger(__name__)

#: Edges that a task holds before it reduces them to stars.
HELD_EDGES = 4_000_000


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the edges ``a[i] - b[i]`` and the smallest node of each one's component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        open_edges = root[a] != root[b]
        if not open_edges.any():
            return nodes, nodes[root]
        a, b = a[open_edges], b[open_edges]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]


def _stars_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def reduced() -> tuple[np.ndarray, np.ndarray]:
        nodes, low = local_components(*(np.concatenate(x) for x in zip(*held)))
        return nodes[nodes != low], low[nodes != low]

    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        size += len(batch)
        if size > HELD_EDGES:
            held = [reduced()]
            size = len(held[0][0])
    if held:
        nodes, low = reduced()
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(low, pa.int64())], names=["a", "b"])


def part_stars(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Edges (a, b) that join each node to the smallest node of its component within one partition.

    The components of the whole graph stay the same. Edges with a null end are left out.
    """
    whole = edges.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b")).dropna()
    return whole.mapInArrow(_stars_of_part, "a bigint, b bigint")


def tile_stars(edges: DataFrame, tile: F.Column, a: str = "a", b: str = "b") -> DataFrame:
    """``part_stars`` of edges dealt out by ``tile``, so that neighbouring edges meet in one task."""
    return part_stars(edges.select(tile.alias("_tile"), F.col(a).alias("a"), F.col(b).alias("b")).repartition("_tile"))


def _pieces_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of the edges and the smallest node of its component within the partition."""
    held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    size, most = 0, HELD_EDGES
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        size += len(batch)
        if size > most:
            held = [local_components(*(np.concatenate(x) for x in zip(*held)))]
            size = len(held[0][0])
            most = max(HELD_EDGES, 2 * size)
    nodes, low = local_components(*(np.concatenate(x) for x in zip(*held)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(low, pa.int64())], names=["node", "low"])


def placed_components(edges: DataFrame, a: tuple[str, F.Column], b: tuple[str, F.Column], vertex: str) -> DataFrame:
    """(``vertex``, component_id) of all nodes of a graph that lies in the plane; the id is a component's smallest node.

    ``a`` and ``b`` name the columns of an edge's ends, each with the region it lies in; a node has one region. Each
    region is reduced by itself. What is left to join are the regions' pieces, along the edges between regions.
    """
    ends = edges.select(F.col(a[0]).cast("bigint").alias("a"), F.col(b[0]).cast("bigint").alias("b"), a[1].alias("at_a"), b[1].alias("at_b"))
    ends = ends.where("a is not null and b is not null")
    inside = F.col("at_a").eqNullSafe(F.col("at_b"))
    # An edge between regions makes both its nodes known, each in its own region.
    own = [F.struct(F.col(f"at_{end}").alias("at"), F.col(end).alias("a"), F.col(end).alias("b")) for end in "ab"]
    parts = F.when(inside, F.array(F.struct(F.col("at_a").alias("at"), "a", "b"))).otherwise(F.array(*own))
    dealt = ends.select(F.explode(parts).alias("e")).select("e.*").repartition("at").select("a", "b")
    pieces = cut_lineage(dealt.mapInArrow(_pieces_of_part, "node bigint, low bigint"))
    between = ends.where(~inside).select("a", "b")
    for end in "ab":
        between = between.join(pieces.select(F.col("node").alias(end), F.col("low").alias(f"low_{end}")), end)
    joined = component_stars(between.select("low_a", "low_b").where("low_a != low_b").distinct(), "low_a", "low_b")
    least = joined.select(F.col("a").alias("low"), F.col("b").alias("least"))
    return pieces.join(least, "low", "left").select(F.col("node").alias(vertex), F.coalesce("least", "low").alias("component_id"))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = cut_lineage(d.groupBy("u").agg(F.min("v").alias("m")))
    return (
        d.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
        .where(F.col("a") != F.col("b"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e).where(F.col("v") < F.col("u"))
    m = cut_lineage(d.groupBy("u").agg(F.min("v").alias("m")))
    out = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return out.where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge (a, b) points from a leaf to a centre that has no parent itself.

    One job: per node, how many parents it has and whether it is also a parent.
    """
    as_child = e.select(F.col("a").alias("n"), F.lit(1).alias("_parents"), F.lit(0).alias("_is_parent"))
    as_parent = e.select(F.col("b").alias("n"), F.lit(0).alias("_parents"), F.lit(1).alias("_is_parent"))
    per_node = as_child.unionByName(as_parent).groupBy("n").agg(
        F.sum("_parents").alias("p"), F.max("_is_parent").alias("c")
    )
    bad = per_node.where((F.col("p") > 1) | ((F.col("p") >= 1) & (F.col("c") == 1)))
    return bad.limit(1).count() == 0


def component_stars(edges: DataFrame, src: str = "a", dst: str = "b", max_rounds: int = 200) -> DataFrame:
    """(a, b) for every node ``a`` that is not the smallest node ``b`` of its component.

    ``edges`` may be directed, repeated or contain self-loops; direction is ignored.
    """
    e = cut_lineage(part_stars(edges, src, dst))
    for rounds in range(max_rounds):
        if _is_star_forest(e):
            log.info("component_stars: converged after %d rounds", rounds)
            return e
        e = cut_lineage(_small_star(cut_lineage(_large_star(e))))
    raise RuntimeError("component_stars: no convergence within the round limit")


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    vertex: str = "node_id",
    src: str = "a",
    dst: str = "b",
    max_rounds: int = 200,
) -> DataFrame:
    """(vertex, component_id) for every vertex; the id is the smallest vertex of its component.

    Vertices without edges form their own components.
    """
    e = component_stars(edges, src, dst, max_rounds)
    return (
        vertices.select(F.col(vertex)).distinct()
        .join(e.select(F.col("a").alias(vertex), F.col("b").alias("component_id")), vertex, "left")
        .select(vertex, F.coalesce("component_id", vertex).alias("component_id"))
    )
