"""The directed walking network: segments, edges, turns and street-graph components.

Segments are the straight pieces between consecutive nodes of walkable ways,
with integer millimetre lengths and millisecond costs so that sums do not
depend on the order of addition. Each open direction of a segment becomes one
edge. A barrier node is given a private copy per segment end: the segment can
still be reached and snapped to, but no route passes through the barrier.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.geo import DEFAULT_ALBERS, AlbersParams, albers_xy
from footreach.functions.tags import has_tag
from footreach.operators.components import placed_components
from footreach.operators.osm import Extract, way_segments
from footreach.operators.profile import DEFAULT_PROFILE, FootProfile, profile_nodes, walkable_ways
from footreach.session import cut_lineage

# Bits reserved for the segment position and end in a barrier copy's vertex id.
_COPY_SHIFT = 1 << 21

#: Side of the regions whose streets are joined to pieces first, in metres and in degrees.
REGION_M, REGION_DEG = 4000.0, 0.04


class Network(NamedTuple):
    """Walkable segments (for snapping) and directed edges (for routing)."""

    segments: DataFrame
    edges: DataFrame


def barrier_copy_id(way_id: Column, pos: Column, end: int) -> Column:
    """Vertex id of a barrier node's private copy at one end (0 = a, 1 = b) of one segment.

    Negative, so it never collides with a node id.
    """
    return -(way_id * F.lit(_COPY_SHIFT) + pos * F.lit(2) + F.lit(end)) - F.lit(1)


def _round_int(v: Column) -> Column:
    return F.floor(v + F.lit(0.5)).cast("long")


def build_network(ex: Extract, profile: FootProfile = DEFAULT_PROFILE, albers: AlbersParams = DEFAULT_ALBERS) -> Network:
    """Profile the extract and build its segments and edges."""
    carry = ["fwd", "bwd", "weight_per_m", "mode", "duration_s", "snappable", "highway"]
    ways = walkable_ways(ex.ways, profile).where(F.col("fwd") | F.col("bwd")).select("way_id", "node_ids", *carry)
    flags = profile_nodes(ex.nodes, profile).where(F.col("is_barrier") | F.col("has_signal"))
    flags = flags.select("node_id", F.col("is_barrier").alias("barrier"), F.col("has_signal").alias("signal"))
    # Nodes get their flags first: there are fewer of them than ends of segments, and they lie by id already.
    nodes = ex.nodes.select("node_id", "lon", "lat").join(flags, "node_id", "left")
    segs = way_segments(ways, nodes, carry, ("barrier", "signal"))
    # A ferry with a stated duration spends it in proportion to each segment's share of the way.
    # Ferry lengths come from a separate plan over the (few) ferry ways only.
    ferries = ways.where(F.col("duration_s").isNotNull()).select("way_id", "node_ids")
    ferry_len = (
        way_segments(ferries, ex.nodes)
        .groupBy("way_id")
        .agg(F.sum("length_m").alias("_way_len"), F.count(F.lit(1)).alias("_way_n"))
    )
    segs = segs.join(ferry_len, "way_id", "left")
    share = F.when(F.col("_way_len") > 0, F.col("length_m") / F.col("_way_len")).otherwise(F.lit(1.0) / F.col("_way_n"))
    weight_ms = F.when(
        F.col("duration_s").isNotNull(), _round_int(F.col("duration_s") * F.lit(1000.0) * share)
    ).otherwise(_round_int(F.col("length_m") * F.col("weight_per_m") * F.lit(1000.0)))
    ax, ay = albers_xy(F.col("a_lon"), F.col("a_lat"), albers)
    bx, by = albers_xy(F.col("b_lon"), F.col("b_lat"), albers)
    segments = segs.select(
        "way_id",
        F.col("pos").cast("int").alias("pos"),
        "a",
        "b",
        F.when(F.coalesce("a_barrier", F.lit(False)), barrier_copy_id(F.col("way_id"), F.col("pos"), 0))
        .otherwise(F.col("a"))
        .alias("va"),
        F.when(F.coalesce("b_barrier", F.lit(False)), barrier_copy_id(F.col("way_id"), F.col("pos"), 1))
        .otherwise(F.col("b"))
        .alias("vb"),
        "a_lon",
        "a_lat",
        "b_lon",
        "b_lat",
        ax.alias("ax"),
        ay.alias("ay"),
        bx.alias("bx"),
        by.alias("by"),
        "length_m",
        _round_int(F.col("length_m") * F.lit(1000.0)).alias("length_mm"),
        weight_ms.alias("weight_ms"),
        "fwd",
        "bwd",
        "snappable",
        "mode",
        "highway",
        (F.coalesce("a_signal", F.lit(False)) & ~F.coalesce("a_barrier", F.lit(False))).alias("a_signal"),
        (F.coalesce("b_signal", F.lit(False)) & ~F.coalesce("b_barrier", F.lit(False))).alias("b_signal"),
    )
    return Network(segments, edges_of(segments))


def edges_of(segments: DataFrame) -> DataFrame:
    """One directed edge per open direction of each segment."""
    common = ["way_id", "pos", "length_mm", "weight_ms"]
    fwd = segments.where("fwd").select(
        F.col("va").alias("src"),
        F.col("vb").alias("dst"),
        F.col("a").alias("src_node"),
        F.col("b").alias("dst_node"),
        *common,
        F.lit(True).alias("forward"),
        F.col("a_signal").alias("src_signal"),
        F.col("ax").alias("src_x"),
        F.col("ay").alias("src_y"),
        F.col("bx").alias("dst_x"),
        F.col("by").alias("dst_y"),
    )
    bwd = segments.where("bwd").select(
        F.col("vb").alias("src"),
        F.col("va").alias("dst"),
        F.col("b").alias("src_node"),
        F.col("a").alias("dst_node"),
        *common,
        F.lit(False).alias("forward"),
        F.col("b_signal").alias("src_signal"),
        F.col("bx").alias("src_x"),
        F.col("by").alias("src_y"),
        F.col("ax").alias("dst_x"),
        F.col("ay").alias("dst_y"),
    )
    return fwd.unionByName(bwd)


def network_components(net: Network) -> DataFrame:
    """(vertex, component_id) of the walking network with direction ignored."""
    va, vb = (F.struct(*(F.floor(F.col(f"{end}{axis}") / REGION_M).cast("long") for axis in "xy")) for end in "ab")
    return placed_components(net.segments, ("va", va), ("vb", vb), "vertex")


def turn_penalties(net: Network, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """Penalty for each pair of edges meeting at a vertex.

    A signal at the turn costs the traffic-light penalty; otherwise a U-turn
    (back along the same segment) costs the U-turn penalty; other turns are free.
    """
    e = net.edges
    frm = e.select(
        F.col("dst").alias("via"),
        F.col("dst_node").alias("via_node"),
        F.struct("way_id", "pos", "forward").alias("from_edge"),
    )
    to = e.select(
        F.col("src").alias("via"),
        F.struct("way_id", "pos", "forward").alias("to_edge"),
        F.col("src_signal").alias("has_signal"),
    )
    t = frm.join(to, "via")
    is_u = (
        (F.col("from_edge.way_id") == F.col("to_edge.way_id"))
        & (F.col("from_edge.pos") == F.col("to_edge.pos"))
        & (F.col("from_edge.forward") != F.col("to_edge.forward"))
    )
    penalty = (
        F.when(F.col("has_signal"), F.lit(profile.traffic_light_penalty_ms))
        .when(is_u, F.lit(profile.u_turn_penalty_ms))
        .otherwise(F.lit(0))
    )
    out = t.select(
        "from_edge", "via", "via_node", "to_edge", is_u.alias("is_u_turn"), "has_signal", penalty.cast("int").alias("penalty_ms")
    )
    if profile.turn_hook is not None:
        out = profile.turn_hook(out)
    return out


def highway_graph(ex: Extract) -> DataFrame:
    """Segments of current ways carrying the ``highway`` key (any value), ignoring every other rule."""
    ways = ex.ways.where(has_tag("highway")).select("way_id", "node_ids")
    return way_segments(ways, ex.nodes)


def _highway_components_of(segs: DataFrame) -> DataFrame:
    a, b = (F.struct(*(F.floor(F.col(f"{end}_{axis}") / REGION_DEG).cast("long") for axis in ("lon", "lat"))) for end in "ab")
    return placed_components(segs, ("a", a), ("b", b), "node_id")


def highway_components(ex: Extract) -> DataFrame:
    """(node_id, component_id) of the undirected highway street graph; id is the smallest node."""
    return _highway_components_of(cut_lineage(highway_graph(ex)))


def component_sizes(ex: Extract) -> DataFrame:
    """Per highway component: nodes, segments and summed segment length."""
    segs = cut_lineage(highway_graph(ex))
    comps = cut_lineage(_highway_components_of(segs))
    n_nodes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    seg_stats = (
        segs.join(comps.withColumnRenamed("node_id", "a"), "a")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("n_segments"), F.sum("length_m").alias("length_m"))
    )
    return n_nodes.join(seg_stats, "component_id", "left").select(
        "component_id",
        "n_nodes",
        F.coalesce("n_segments", F.lit(0)).cast("long").alias("n_segments"),
        F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
    )
