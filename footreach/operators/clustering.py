"""Stop clusters and request batches, the unit of batched distance requests.

Stops whose search buffers of radius ``max_dist / 3`` meet are linked; clusters
are the connected components of that relation. A cluster's stops are cut, in
``stop_id`` order, into batches sized so one batch's stop-house table stays
near ``max_cells`` cells. Ranking inside a cluster is done per id-range bucket
plus a prefix sum over bucket counts, so a city-sized cluster is never ranked
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footreach.operators.components import connected_components, tile_stars
from footreach.operators.spatial import radius_join, self_radius_pairs

RANK_BUCKET = 4096


def cluster_stops(stops_xy: DataFrame, max_dist: float = 500.0) -> DataFrame:
    """(stop_id, cluster_id): components of the link 'plane distance <= 2/3 * max_dist'."""
    links = self_radius_pairs(stops_xy, 2.0 * max_dist / 3.0).join(
        stops_xy.select(F.col("stop_id").alias("a"), F.col("x").alias("_ax"), F.col("y").alias("_ay")), "a"
    )
    tile = F.struct(F.floor(F.col("_ax") / 2000.0).cast("long"), F.floor(F.col("_ay") / 2000.0).cast("long"))
    comps = connected_components(
        stops_xy.select(F.col("stop_id").alias("node_id")), tile_stars(links, tile), "node_id", "a", "b"
    )
    return comps.select(F.col("node_id").alias("stop_id"), F.col("component_id").alias("cluster_id"))


def cluster_footprints(clusters: DataFrame, stops_xy: DataFrame, max_dist: float = 500.0) -> DataFrame:
    """Per cluster: member count and the extent of the members' ``max_dist / 3`` buffers."""
    r = F.lit(max_dist / 3.0)
    return (
        clusters.join(stops_xy.select("stop_id", "x", "y"), "stop_id")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("n_stops"),
            (F.min("x") - r).alias("min_x"),
            (F.min("y") - r).alias("min_y"),
            (F.max("x") + r).alias("max_x"),
            (F.max("y") + r).alias("max_y"),
        )
    )


def houses_near_cluster(
    clusters: DataFrame, stops_xy: DataFrame, houses_xy: DataFrame, max_dist: float = 500.0
) -> DataFrame:
    """Distinct (cluster_id, house_id) with the house within ``5/6 * max_dist`` of a member stop."""
    near = radius_join(stops_xy.select("stop_id", "x", "y"), houses_xy.select("house_id", "x", "y"), 5.0 * max_dist / 6.0)
    return near.join(clusters, "stop_id").select("cluster_id", "house_id").distinct()


def rank_within(df: DataFrame, group: str, order: str, bucket: int = RANK_BUCKET) -> DataFrame:
    """Add ``rank`` = 1, 2, ... by ``order`` (a long id) inside each ``group``.

    Rows are ranked inside (group, id bucket) slices and shifted by the number
    of rows in earlier buckets of the same group, which comes from a window
    over the small table of bucket counts.
    """
    b = F.floor(F.col(order) / F.lit(bucket)).cast("long")
    keyed = df.withColumn("_bk", b)
    counts = keyed.groupBy(group, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("_off", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    local = F.row_number().over(Window.partitionBy(group, "_bk").orderBy(order))
    return keyed.join(offsets, [group, "_bk"]).withColumn("rank", local + F.col("_off")).drop("_bk", "_off")


def batch_stops(clusters: DataFrame, near: DataFrame, max_cells: int = 100_000) -> DataFrame:
    """(stop_id, cluster_id, batch_no, is_first); clusters with no nearby house get no rows."""
    n = near.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    size = F.greatest(F.lit(1), F.floor(F.lit(max_cells) / F.col("_n"))).cast("long")
    ranked = rank_within(clusters.join(n, "cluster_id"), "cluster_id", "stop_id")
    return ranked.select(
        "stop_id",
        "cluster_id",
        F.floor((F.col("rank") - 1) / size).cast("int").alias("batch_no"),
        (((F.col("rank") - 1) % size) == 0).alias("is_first"),
    )


def batch_candidates(batches: DataFrame, stops_xy: DataFrame, houses_xy: DataFrame, max_dist: float = 500.0) -> DataFrame:
    """Every stop of a batch paired with the houses within ``max_dist`` of the batch's first stop."""
    firsts = batches.where("is_first").join(stops_xy.select("stop_id", "x", "y"), "stop_id")
    near_first = radius_join(
        firsts.select("stop_id", "x", "y"), houses_xy.select("house_id", "x", "y"), max_dist
    ).join(firsts.select("stop_id", "cluster_id", "batch_no"), "stop_id")
    members = batches.select("stop_id", "cluster_id", "batch_no")
    return (
        near_first.select("cluster_id", "batch_no", "house_id")
        .join(members, ["cluster_id", "batch_no"])
        .select("stop_id", "house_id")
    )


def cluster_stats(clusters: DataFrame, near: DataFrame, batches: DataFrame) -> DataFrame:
    """Per cluster: member stops, nearby houses and number of batches (0 when skipped)."""
    s = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_stops"))
    h = near.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_houses"))
    b = batches.groupBy("cluster_id").agg(F.count_distinct("batch_no").alias("n_batches"))
    return (
        s.join(h, "cluster_id", "left")
        .join(b, "cluster_id", "left")
        .select(
            "cluster_id",
            "n_stops",
            F.coalesce("n_houses", F.lit(0)).cast("long").alias("n_houses"),
            F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"),
        )
    )
