"""Jobs that show what the walking profile makes of the extract, one attribute at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.operators import network, osm
from footreach.operators import profile as prof
from footreach.plans import common
from footreach.plans.walking import materialise, walking_network


def _ways(spark: SparkSession, base_dir: str) -> DataFrame:
    _, ways, _ = common.raw_osm(spark, base_dir)
    return osm.latest_ways(ways)


def prefilter_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.prefilter_ways(_ways(spark, base_dir)).select("way_id")


def drop_blocked_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.drop_blocked_ways(_ways(spark, base_dir)).select("way_id")


def way_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_ways(_ways(spark, base_dir)).select("way_id", "access_fwd", "access_bwd", "fwd_open", "bwd_open")


def way_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_ways(_ways(spark, base_dir)).select(
        "way_id", F.col("dir_fwd").alias("fwd"), F.col("dir_bwd").alias("bwd")
    )


def way_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_ways(_ways(spark, base_dir)).select("way_id", "mode", "duration_s")


def way_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        prof.profile_ways(_ways(spark, base_dir))
        .where(F.col("base_speed_kmh").isNotNull())
        .select("way_id", F.col("base_speed_kmh").alias("speed_kmh"))
    )


def _speeded(spark: SparkSession, base_dir: str, profile: prof.FootProfile = prof.DEFAULT_PROFILE) -> DataFrame:
    return prof.profile_ways(_ways(spark, base_dir), profile).where(F.col("speed_kmh").isNotNull())


def surface_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _speeded(spark, base_dir).select("way_id", "speed_kmh")


def way_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_ways(_ways(spark, base_dir)).select("way_id", "name", "ref", "is_roundabout")


def way_snappable(spark: SparkSession, base_dir: str) -> DataFrame:
    return _speeded(spark, base_dir).select("way_id", "snappable")


def way_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    return _speeded(spark, base_dir).select("way_id", "weight_per_m")


def comfort_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights under the opt-in comfort rates: the class rate where listed, else travel time."""
    p = prof.FootProfile(use_comfort_rates=True)
    return _speeded(spark, base_dir, p).select("way_id", "weight_per_m", "rated")


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, _, _ = common.raw_osm(spark, base_dir)
    return osm.latest_nodes(nodes)


def node_barriers(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_nodes(_nodes(spark, base_dir)).select("node_id", "is_barrier")


def node_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_nodes(_nodes(spark, base_dir)).select("node_id", "has_signal")


def turn_penalties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalty of every turn between walking edges: signal wait or U-turn."""
    return network.turn_penalties(walking_network(common.extract(spark, base_dir)))


def apply_profile(spark: SparkSession, base_dir: str, profile: prof.FootProfile | None = None) -> DataFrame:
    """Run a whole profile (way, node and turn rules as a unit) and list what it makes of each walkable way.

    ``n_segments`` counts the way's segments that can be walked, ``n_barred`` those that end at a barrier, and
    ``turn_penalty_ms`` adds up the penalties of all turns off the way's edges.

    The default here is a variant that reads the comfort rates and treats
    ``highway=cycleway`` as a footpath, to show that the rules swap together.
    """
    if profile is None:
        speeds = dict(prof.DEFAULT_PROFILE.highway_speeds)
        speeds["cycleway"] = 5.0
        profile = prof.FootProfile(highway_speeds=speeds, use_comfort_rates=True)
    ex = common.extract(spark, base_dir)
    net = materialise(network.build_network(ex, profile))
    barred = (F.col("va") != F.col("a")) | (F.col("vb") != F.col("b"))
    segments = net.segments.groupBy("way_id").agg(F.count("*").alias("n_segments"), F.count_if(barred).alias("n_barred"))
    turns = network.turn_penalties(net, profile).groupBy(F.col("from_edge.way_id").alias("way_id"))
    ways = prof.walkable_ways(ex.ways, profile).select(
        "way_id", "mode", "speed_kmh", "weight_per_m", "rated", "fwd", "bwd", "snappable"
    )
    counts = segments.join(turns.agg(F.sum("penalty_ms").alias("turn_penalty_ms")), "way_id", "left")
    return ways.join(counts, "way_id", "left").fillna(0, ["n_segments", "n_barred", "turn_penalty_ms"])
