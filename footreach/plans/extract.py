"""Jobs over the map extract: current objects, crop, tag filter, validation, segments, components."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footreach.operators import network, osm
from footreach.operators.spatial import polygon_join
from footreach.plans import common
from footreach.session import cut_lineage, output_root, run_concurrently
from footreach.sources import read_table, schemas, table_path
from footreach.sources.osm_pbf import read_pbf_blocks

DEFAULT_AREA = "lshape_003"

EXTRACT_COLUMNS = ("lon", "lat", "node_ids", "members", "tags", "version")
STORED_EXTRACTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        *schemas.OSM_NODES[1:3],
        schemas.OSM_WAYS["node_ids"],
        schemas.OSM_RELATIONS["members"],
        *schemas.OSM_NODES[3:5],
        T.StructField("edition", T.LongType()),
        T.StructField("area_id", T.StringType()),
    ]
)


def latest_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every node, written as the current-nodes table."""
    nodes, _, _ = common.raw_osm(spark, base_dir)
    return common.written(osm.latest_nodes(nodes), "current_nodes")


def latest_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every way, node order kept, written as the current-ways table."""
    _, ways, _ = common.raw_osm(spark, base_dir)
    return common.written(osm.latest_ways(ways), "current_ways")


def latest_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every relation, members in order."""
    _, _, rels = common.raw_osm(spark, base_dir)
    return osm.latest_relations(rels)


def _area(spark: SparkSession, base_dir: str, area_id: str) -> DataFrame:
    return common.areas(spark, base_dir).where(F.col("area_id") == area_id).select("area_id", "rings")


def crop_osm(spark: SparkSession, base_dir: str, area_id: str = DEFAULT_AREA) -> DataFrame:
    """Objects kept when the current extract is cut to one crop area."""
    ex = common.extract(spark, base_dir)
    return osm.object_list(osm.crop_extract(ex, _area(spark, base_dir, area_id)))


def filter_osm_by_tag(spark: SparkSession, base_dir: str, key: str = "highway") -> DataFrame:
    """Objects kept by the tag filter: ways and relations with ``key`` and what they refer to."""
    return osm.object_list(osm.filter_extract_by_tag(common.extract(spark, base_dir), key))


def cropped_filtered_extract(spark: SparkSession, base_dir: str, area_id: str = DEFAULT_AREA) -> osm.Extract:
    """The current extract cut to one area, then reduced to highway objects and what they refer to."""
    ex = common.extract(spark, base_dir)
    return osm.filter_extract_by_tag(osm.crop_extract(ex, _area(spark, base_dir, area_id)), "highway")


def crop_and_filter_extract(spark: SparkSession, base_dir: str, area_id: str = DEFAULT_AREA) -> DataFrame:
    """The map preparation job: crop to an area, keep highway objects, and publish them as ``street_objects_<area>``.

    A rerun takes the place of the area's earlier output, also when nothing is left of it.
    """
    rows = osm.object_list(cropped_filtered_extract(spark, base_dir, area_id), with_tags=True)
    return common.publish(rows.select("kind", "id", "tags"), f"street_objects_{area_id}")


def import_osm_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a downloaded extract, given as the blocks of its PBF files, into node, way and relation tables.

    The tables are published as ``imported_nodes``, ``imported_ways`` and ``imported_relations``; blocks that
    cannot be read are set aside with a reason. Returns all objects in one table.
    """
    found = cut_lineage(read_pbf_blocks(read_table(spark, table_path(base_dir, "extract_blocks"), schemas.EXTRACT_BLOCKS)))
    common.written(found.where("reason is not null").select("block_id", "reason"), "unreadable_blocks")
    for kind, own in (("node", ["lon", "lat"]), ("way", ["node_ids"]), ("relation", ["members"])):
        rows = found.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), *own, "tags", "version", "ts")
        common.publish(rows, f"imported_{kind}s")
    columns = ("kind", "id", "version", "ts", "lon", "lat", "node_ids", "members", "tags")
    return found.where("kind is not null").select(*columns)


def area_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A complete street extract for every crop area, published as ``area_extracts``, partitioned by area."""
    rows = _extract_rows(common.extract(spark, base_dir), common.areas(spark, base_dir))
    return common.publish(rows, "area_extracts", ("area_id",))


def registers_from_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """House and stop registers made from the map itself, for regions that have none.

    They are published as ``map_houses`` (``house_id``, ``lon``, ``lat``) and ``map_stops`` (``stop_id``, ...), which the
    distance jobs read as ``houses`` and ``stops``. A house's id is twice that of its way, or of its relation plus one.
    """
    ex = common.extract(spark, base_dir)
    houses = osm.buildings(ex).select(F.lit("house").alias("kind"), "*")
    found = cut_lineage(houses.unionByName(osm.transit_stops(ex).select(F.lit("stop").alias("kind"), "*")))
    house_id = F.col("osm_id") * 2 + (F.col("osm_type") == "relation").cast("int")
    common.publish(found.where("kind = 'house'").select(house_id.alias("house_id"), "lon", "lat"), "map_houses")
    common.publish(found.where("kind = 'stop'").select(F.col("osm_id").alias("stop_id"), "lon", "lat"), "map_stops")
    return found


def _extract_rows(ex: osm.Extract, areas: DataFrame) -> DataFrame:
    ids = cut_lineage(osm.area_objects(ex, areas.select("area_id", "rings")))
    return osm.object_rows(ex).join(ids, ["kind", "id"]).select("area_id", "kind", "id", *EXTRACT_COLUMNS)


def store_extracts(rows: DataFrame, areas: DataFrame) -> None:
    """Make ``rows`` the stored extracts of ``areas``, also of those without rows; other areas' files are not touched."""
    folder, edition = f"{output_root(rows.sparkSession)}/stored_extracts", F.lit(time.time_ns()).alias("edition")
    rows.select("*", edition).write.mode("append").partitionBy("edition", "area_id").parquet(f"{folder}/objects")
    # An edition counts once it is listed here, so one that broke off is never read.
    areas.select("area_id", edition).coalesce(1).write.mode("append").parquet(f"{folder}/areas")


def stored_extracts(spark: SparkSession) -> DataFrame:
    """The newest stored extract of every area."""
    folder = f"{output_root(spark)}/stored_extracts"
    newest = spark.read.parquet(f"{folder}/areas").groupBy("area_id").agg(F.max("edition").alias("edition"))
    rows = spark.read.schema(STORED_EXTRACTS).parquet(f"{folder}/objects")
    return rows.join(F.broadcast(newest), ["area_id", "edition"], "left_semi").select("area_id", "kind", "id", *EXTRACT_COLUMNS)


def changed_areas(old: osm.Extract, new: osm.Extract, changed: osm.Extract, areas: DataFrame) -> DataFrame:
    """The areas whose extracts the ``changed`` objects may alter, found through the nodes behind them, old and new."""
    behind = osm.nodes_behind(changed, old).unionByName(osm.nodes_behind(changed, new)).distinct()
    places = old.nodes.select("node_id", "lon", "lat").unionByName(new.nodes.select("node_id", "lon", "lat"))
    near = polygon_join(areas.select("area_id", "rings"), places.join(behind, "node_id", "left_semi").distinct(), "area_id", "node_id")
    return areas.join(near.select("area_id").distinct(), "area_id", "left_semi")


def extract_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two sets of area extracts: lists in order, tags in any order."""
    state = F.struct("lon", "lat", "node_ids", "members", F.array_sort(F.map_entries("tags")).alias("tags"), "version")
    old, new = (t.select("area_id", "kind", "id", state.alias(name)) for t, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = old.join(new, ["area_id", "kind", "id"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("area_id", "kind", "id", change.alias("change"), F.col("old.version").alias("old_version"), F.col("new.version").alias("new_version"))


def refresh_extracts(spark: SparkSession, base_dir: str, since: str = "2026-01-01 00:00:00 UTC") -> DataFrame:
    """Bring the stored area extracts from the map as it was before ``since`` to the present one, and say what changed.

    Only areas that a change can reach are built again and replaced, and of these only those that differ.
    """
    tables, areas = common.raw_osm(spark, base_dir), common.areas(spark, base_dir)
    moment = F.lit(since).cast("timestamp")
    later = F.col("ts").isNull() | (F.col("ts") >= moment)
    # Each of these is read many times, so its newest versions are worked out once.
    states = [osm.current_extract(*(t.where(which) for t in tables)) for which in (~later, F.lit(True), later)]
    made = iter(run_concurrently(*(partial(cut_lineage, t.drop("changeset", "uid", "user", "ts")) for ex in states for t in ex)))
    old, new, changed = (osm.Extract(next(made), next(made), next(made)) for _ in states)
    store_extracts(_extract_rows(old, areas), areas)
    reached = cut_lineage(changed_areas(old, new, changed, areas))
    rebuilt = cut_lineage(_extract_rows(new, reached))
    before = stored_extracts(spark).join(F.broadcast(reached.select("area_id")), "area_id", "left_semi")
    changes = cut_lineage(extract_changes(before, rebuilt))
    differing = reached.join(changes.select("area_id").distinct(), "area_id", "left_semi")
    store_extracts(rebuilt.join(differing.select("area_id"), "area_id", "left_semi"), differing)
    return changes


def missing_way_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """References from current ways to nodes the extract does not contain."""
    nodes, ways, _ = common.raw_osm(spark, base_dir)
    return osm.missing_way_nodes(osm.latest_ways(ways), nodes)


def degenerate_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ways that cannot form a proper line."""
    _, ways, _ = common.raw_osm(spark, base_dir)
    return osm.degenerate_ways(osm.latest_ways(ways))


def way_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight segments of current ways with their haversine length."""
    ex = common.extract(spark, base_dir)
    return osm.way_segments(ex.ways, ex.nodes).select("way_id", F.col("pos").cast("int").alias("pos"), "a", "b", "length_m")


def way_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every current way with its highway class."""
    ex = common.extract(spark, base_dir)
    return osm.way_lengths(ex.ways, ex.nodes)


def highway_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected pieces of the highway street graph."""
    return network.highway_components(common.extract(spark, base_dir))


def component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes, segments and length of each piece of the highway street graph."""
    return network.component_sizes(common.extract(spark, base_dir))
