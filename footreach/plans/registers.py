"""Jobs over the building and stop registers: cleanup, projection, candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.functions.geo import DEFAULT_ALBERS, albers_lonlat, circle_ring, round_half_away, with_albers
from footreach.functions.polygon import ring_signed_area
from footreach.functions.utm import utm_srid, utm_xy
from footreach.operators import cleaning, network, siting, spatial
from footreach.plans import common
from footreach.session import cut_lineage
from footreach.sources import read_table, schemas, table_path
from footreach.sources.registers import read_register_files


def import_registers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load house registers from GeoPackage files as WGS84 points, published as ``imported_registers``.

    A feature keeps its file's id and its own key in every run. Unusable files are set aside with a reason.
    """
    found = cut_lineage(read_register_files(read_table(spark, table_path(base_dir, "register_files"), schemas.REGISTER_FILES)))
    common.written(found.where("reason is not null").select("file_id", "reason"), "unusable_register_files")
    return common.publish(found.where("reason is null").drop("reason"), "imported_registers")


def clean_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building register rows whose point can be used; the rest are written aside with a reason."""
    valid, bad = cleaning.split_points(common.houses(spark, base_dir))
    common.written(bad, "houses_quarantine")
    return common.written(valid, "houses_clean")


def clean_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop register rows whose point can be used; the rest are written aside with a reason."""
    valid, bad = cleaning.split_points(common.stops(spark, base_dir))
    common.written(bad, "stops_quarantine")
    return common.written(valid, "stops_clean")


def duplicate_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Houses registered more than once (shared map outline) with their canonical id."""
    return cleaning.duplicate_houses(common.houses(spark, base_dir))


def to_albers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable houses in the working equal-area plane (metres)."""
    return common.houses_xy(spark, base_dir).select("house_id", "x", "y")


def to_wgs84(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plane coordinates of usable houses brought back to longitude and latitude."""
    xy = common.houses_xy(spark, base_dir)
    lon, lat = albers_lonlat(F.col("x"), F.col("y"), DEFAULT_ALBERS)
    return xy.select("house_id", lon.alias("lon"), lat.alias("lat"))


def to_utm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable houses between 80 degrees south and 84 degrees north in their UTM zone, with its EPSG code."""
    h = cleaning.clean_points(common.houses(spark, base_dir)).where("lat between -80 and 84")
    h = h.select("house_id", "lon", "lat", utm_srid(F.col("lon"), F.col("lat")).alias("srid"))
    x, y = utm_xy(F.col("lon"), F.col("lat"), F.col("srid"))
    return h.select("house_id", "srid", x.alias("x"), y.alias("y"))


def buffer_points(spark: SparkSession, base_dir: str, dist: float = 500.0, resolution: int = 16) -> DataFrame:
    """A 4 x resolution-gon of radius ``dist`` round each usable stop."""
    xy = common.stops_xy(spark, base_dir)
    return xy.select(
        "stop_id",
        "x",
        "y",
        F.lit(4 * resolution).alias("n_vertices"),
        circle_ring(F.col("x"), F.col("y"), dist, resolution).alias("ring"),
    )


def quantize_coords(spark: SparkSession, base_dir: str) -> DataFrame:
    """House and stop points rounded to five decimals, halves away from zero."""
    h = cleaning.clean_points(common.houses(spark, base_dir)).select(
        F.lit("house").alias("kind"), F.col("house_id").alias("id"), "lon", "lat"
    )
    s = cleaning.clean_points(common.stops(spark, base_dir)).select(
        F.lit("stop").alias("kind"), F.col("stop_id").alias("id"), "lon", "lat"
    )
    return h.unionByName(s).select(
        "kind", "id", round_half_away(F.col("lon")).alias("lon"), round_half_away(F.col("lat")).alias("lat")
    )


def area_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and ring: point count, closure and orientation."""
    a = common.areas(spark, base_dir)
    rings = a.select("area_id", F.posexplode("rings").alias("ring_no", "ring"))
    n = F.size("ring")
    closed = (n >= 1) & (F.col("ring")[0] == F.col("ring")[n - 1])
    area = ring_signed_area(F.col("ring"))
    return rings.select(
        "area_id",
        F.col("ring_no").cast("int").alias("ring_no"),
        F.when(closed & (n >= 2), n - 1).otherwise(n).cast("int").alias("n_points"),
        closed.alias("closed"),
        F.when(area > 0, "ccw").when(area < 0, "cw").otherwise("flat").alias("orientation"),
    )


def polygon_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """(area_id, house_id) for usable houses inside each crop area."""
    h = cleaning.clean_points(common.houses(spark, base_dir)).select("house_id", "lon", "lat")
    return spatial.polygon_join(common.areas(spark, base_dir), h)


def nearest_stop_straight_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest stop in the plane for each usable house, at any distance."""
    return spatial.nearest_neighbour(common.houses_xy(spark, base_dir), common.stops_xy(spark, base_dir))


def radius_join(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """All stop-house pairs within ``max_dist`` metres in the plane."""
    return spatial.radius_join(common.stops_xy(spark, base_dir), common.houses_xy(spark, base_dir), max_dist)


def uncovered_houses(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Usable houses with no stop within ``max_dist``."""
    h = common.houses_xy(spark, base_dir)
    pairs = spatial.radius_join(common.stops_xy(spark, base_dir), h, max_dist)
    return h.select("house_id").join(pairs.select("house_id"), "house_id", "left_anti")


def covered_houses(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Usable houses with at least one stop within ``max_dist``, and how many."""
    pairs = spatial.radius_join(common.stops_xy(spark, base_dir), common.houses_xy(spark, base_dir), max_dist)
    return pairs.groupBy("house_id").agg(F.count(F.lit(1)).alias("n_stops"))


def new_stop_sites(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Street nodes where new stops would bring every house now out of range within reach, most useful first.

    ``n_houses`` counts the houses that each site adds to those chosen before it.
    """
    ex = common.extract(spark, base_dir)
    segments = network.highway_graph(ex)
    ids = segments.select(F.col("a").alias("node_id")).unionByName(segments.select(F.col("b").alias("node_id"))).distinct()
    nodes = cut_lineage(with_albers(ex.nodes.select("node_id", "lon", "lat").join(ids, "node_id")))
    h = common.houses_xy(spark, base_dir)
    open_houses = h.select("house_id", "x", "y").join(uncovered_houses(spark, base_dir, max_dist), "house_id")
    pairs = spatial.radius_join(nodes, open_houses, max_dist, "node_id", "house_id")
    chosen = siting.greedy_cover(pairs.select(F.col("node_id").alias("site"), F.col("house_id").alias("point")))
    return chosen.select(F.col("site").alias("node_id"), F.col("n").alias("n_houses")).join(nodes, "node_id").select("node_id", "lon", "lat", "n_houses")


__all__ = [
    "area_rings",
    "buffer_points",
    "clean_houses",
    "clean_stops",
    "covered_houses",
    "duplicate_houses",
    "nearest_stop_straight_line",
    "new_stop_sites",
    "polygon_join",
    "quantize_coords",
    "radius_join",
    "to_albers",
    "to_utm",
    "to_wgs84",
    "uncovered_houses",
]
