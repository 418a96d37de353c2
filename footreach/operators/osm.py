"""Map extract operators: current versions, segments, crop, tag filter and validation.

An extract is three DataFrames of current objects (one row per id). The merged
input may repeat an object or hold older versions; ``latest`` reduces it with
a map-side partial aggregate, so repeated rows collapse before the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.geo import haversine_m
from footreach.operators.spatial import polygon_join
from footreach.session import cut_lineage


class Extract(NamedTuple):
    """Current map objects: nodes, ways and relations, one row per id."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame


def latest(df: DataFrame, key: str, version: str = "version") -> DataFrame:
    """One row per ``key``: the row with the highest ``version``, columns unchanged.

    Rows that share key and version are copies, so any of them may win. Every column is an aggregate of
    its own: those that a query does not use are neither read nor shuffled.
    """
    newest = [F.max_by(F.col(f"`{c}`"), F.col(version)).alias(c) for c in df.columns if c != key]
    return df.groupBy(key).agg(*newest).select(*[F.col(f"`{c}`") for c in df.columns])


def latest_nodes(nodes: DataFrame) -> DataFrame:
    return latest(nodes, "node_id")


def latest_ways(ways: DataFrame) -> DataFrame:
    return latest(ways, "way_id")


def latest_relations(relations: DataFrame) -> DataFrame:
    return latest(relations, "relation_id")


def current_extract(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> Extract:
    return Extract(latest_nodes(nodes), latest_ways(ways), latest_relations(relations))


def way_refs(ways: DataFrame) -> DataFrame:
    """(way_id, pos, node_id) for every node reference of every way."""
    return ways.select("way_id", F.posexplode("node_ids").alias("pos", "node_id"))


def way_pairs(ways: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(way_id, pos, a, b) for consecutive node references; ways of one node give none."""
    extra = extra or []
    return ways.where(F.size("node_ids") >= 2).select(
        "way_id",
        *extra,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.size("node_ids") - 2),
                lambda i: F.struct(F.col("node_ids")[i].alias("a"), F.col("node_ids")[i + 1].alias("b")),
            )
        ).alias("pos", "_p"),
    ).select("way_id", *extra, "pos", F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))


def way_segments(ways: DataFrame, nodes: DataFrame, extra: list[str] | None = None, of_nodes: tuple[str, ...] = ()) -> DataFrame:
    """Straight segments between consecutive existing nodes of current ways.

    ``length_m`` is the haversine length between the nodes' current positions,
    0 for a node repeated back to back. Segments with a missing node are
    dropped. Both joins are on node id; the node side's exchange is shared.
    The columns ``of_nodes`` come along for each end, as ``a_<column>`` and ``b_<column>``.
    """
    a, b = (
        nodes.select(F.col("node_id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in ("lon", "lat", *of_nodes))) for end in "ab"
    )
    seg = way_pairs(ways, extra).join(a, "a").join(b, "b")
    length = F.when(F.col("a") == F.col("b"), F.lit(0.0)).otherwise(
        haversine_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat"))
    )
    return seg.select(
        "way_id", "pos", "a", "b", *(extra or []), "a_lon", "a_lat", "b_lon", "b_lat", length.alias("length_m"),
        *(f"{end}_{c}" for end in "ab" for c in of_nodes),
    )


def way_lengths(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per current way with a segment: highway class, segment count and summed length."""
    segs = way_segments(ways.withColumn("highway", F.try_element_at("tags", F.lit("highway"))), nodes, ["highway"])
    return segs.groupBy("way_id").agg(
        F.first("highway").alias("highway"),
        F.count(F.lit(1)).cast("int").alias("n_segments"),
        F.sum("length_m").alias("length_m"),
    )


def missing_way_nodes(ways: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """References from current ways to node ids that no node row carries."""
    ids = all_nodes.select("node_id").distinct()
    return way_refs(ways).join(ids, "node_id", "left_anti").select(
        "way_id", F.col("pos").cast("int").alias("pos"), "node_id"
    )


def degenerate_ways(ways: DataFrame) -> DataFrame:
    """Current ways that cannot form a proper line: fewer than two distinct nodes or a node repeated back to back."""
    ids = F.col("node_ids")
    has_repeat = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(ids) - 1, F.lit(1))),
        lambda i: (F.size(ids) >= 2) & (ids[i] == ids[i - 1]),
    )
    return (
        ways.select(
            "way_id",
            F.size(ids).cast("int").alias("n_refs"),
            F.size(F.array_distinct(ids)).cast("int").alias("n_distinct"),
            has_repeat.alias("has_repeat"),
        ).where((F.col("n_distinct") < 2) | F.col("has_repeat"))
    )


def points_in_area(points: DataFrame, area: DataFrame, id_col: str = "node_id") -> DataFrame:
    """Ids of ``points`` (``id_col``, ``lon``, ``lat``) inside the polygon(s) of ``area``.

    A grid-cell equi-join against the area's cells, then the exact even-odd
    test; no nested-loop join.
    """
    return polygon_join(area.select("area_id", "rings"), points, "area_id", id_col).select(id_col).distinct()


def _member_refs(relations: DataFrame) -> DataFrame:
    return relations.select("relation_id", F.explode("members").alias("m")).select(
        "relation_id", F.col("m.type").alias("type"), F.col("m.ref").alias("ref")
    )


def crop_extract(ex: Extract, area: DataFrame) -> Extract:
    """Cut an extract to one area: inside nodes, ways touching them (whole), and referring relations.

    Every existing node of a kept way is kept even outside the area. Relations
    are kept for node or way members only.
    """
    inside = points_in_area(ex.nodes.select("node_id", "lon", "lat"), area)
    refs = way_refs(ex.ways).select("way_id", "node_id")
    kept_way_ids = refs.join(inside, "node_id", "left_semi").select("way_id").distinct()
    way_node_ids = refs.join(kept_way_ids, "way_id", "left_semi").select("node_id")
    kept_node_ids = inside.unionByName(way_node_ids).distinct()
    kept_nodes = ex.nodes.join(kept_node_ids, "node_id", "left_semi")
    kept_ways = ex.ways.join(kept_way_ids, "way_id", "left_semi")
    mem = _member_refs(ex.relations)
    hits = mem.join(
        kept_node_ids.select(F.lit("node").alias("type"), F.col("node_id").alias("ref"))
        .unionByName(kept_way_ids.select(F.lit("way").alias("type"), F.col("way_id").alias("ref"))),
        ["type", "ref"],
        "left_semi",
    ).select("relation_id").distinct()
    kept_rels = ex.relations.join(hits, "relation_id", "left_semi")
    return Extract(kept_nodes, kept_ways, kept_rels)


def ways_by_tag(ex: Extract, key: str = "highway") -> DataFrame:
    """The ways that ``filter_extract_by_tag`` keeps: those carrying ``key`` and members of relations that carry it."""
    tagged = ex.ways.where(F.map_contains_key("tags", F.lit(key))).select("way_id")
    members = _member_refs(ex.relations.where(F.map_contains_key("tags", F.lit(key)))).where(F.col("type") == "way")
    return ex.ways.join(tagged.unionByName(members.select(F.col("ref").alias("way_id"))).distinct(), "way_id", "left_semi")


def filter_extract_by_tag(ex: Extract, key: str = "highway") -> Extract:
    """Keep ways and relations carrying ``key`` (exact), plus the objects they refer to.

    Nodes listed by kept ways, node and way members of kept relations, and
    nodes of such member ways are kept when they exist in the extract.
    """
    kept_rels = ex.relations.where(F.map_contains_key("tags", F.lit(key)))
    member_nodes = _member_refs(kept_rels).where(F.col("type") == "node").select(F.col("ref").alias("node_id"))
    kept_ways = ways_by_tag(ex, key)
    node_ids = (
        way_refs(kept_ways).select("node_id").unionByName(member_nodes).distinct()
    )
    kept_nodes = ex.nodes.join(node_ids, "node_id", "left_semi")
    return Extract(kept_nodes, kept_ways, kept_rels)


def area_objects(ex: Extract, areas: DataFrame, key: str = "highway") -> DataFrame:
    """(area_id, kind, id) of what ``crop_extract`` and then ``filter_extract_by_tag`` leave for each area.

    All areas are handled in one pass: nodes are matched to areas by a grid join, and every later step
    carries ``area_id`` in its keys. What several steps read is written once, so that no task holds the tables of
    more than a few of them.
    """
    inside = cut_lineage(polygon_join(areas, ex.nodes.select("node_id", "lon", "lat"), "area_id", "node_id"))
    refs = way_refs(ex.ways).select("way_id", "node_id")
    ways = cut_lineage(refs.join(inside, "node_id").select("area_id", "way_id").distinct())
    keyed = ex.relations.where(F.map_contains_key("tags", F.lit(key)))
    members = cut_lineage(_member_refs(keyed))
    # Members of relations with the key that lie in the area: they keep the relation there, and it keeps them.
    way_members = members.where("type = 'way'").withColumnRenamed("ref", "way_id").join(ways, "way_id")
    node_members = members.where("type = 'node'").withColumnRenamed("ref", "node_id")
    beside = refs.join(node_members.select("node_id").distinct(), "node_id", "left_semi").join(ways, "way_id").select("area_id", "node_id")
    node_members = node_members.join(inside.select("area_id", "node_id").unionByName(beside), "node_id")
    found = cut_lineage(
        way_members.select("area_id", "relation_id", "type", F.col("way_id").alias("ref"))
        .unionByName(node_members.select("area_id", "relation_id", "type", F.col("node_id").alias("ref")))
        .distinct()
    )
    with_key = ways.join(ex.ways.where(F.map_contains_key("tags", F.lit(key))).select("way_id"), "way_id", "left_semi")
    kept_ways = cut_lineage(with_key.unionByName(found.where("type = 'way'").select("area_id", F.col("ref").alias("way_id"))).distinct())
    kept_nodes = (
        refs.join(kept_ways, "way_id").select("area_id", "node_id")
        .unionByName(found.where("type = 'node'").select("area_id", F.col("ref").alias("node_id")))
        .distinct()
        .join(ex.nodes.select("node_id"), "node_id", "left_semi")
    )
    return (
        kept_nodes.select("area_id", F.lit("node").alias("kind"), F.col("node_id").alias("id"))
        .unionByName(kept_ways.select("area_id", F.lit("way").alias("kind"), F.col("way_id").alias("id")))
        .unionByName(found.select("area_id", F.lit("relation").alias("kind"), F.col("relation_id").alias("id")).distinct())
    )


def object_rows(ex: Extract) -> DataFrame:
    """Every object with all that a later job needs; columns of another kind are null."""
    columns = ("lon", "lat", "node_ids", "members", "tags", "version")
    made = None
    for kind, table in (("node", ex.nodes), ("way", ex.ways), ("relation", ex.relations)):
        own = [c for c in columns if c in table.columns]
        rows = table.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), *own)
        made = rows if made is None else made.unionByName(rows, allowMissingColumns=True)
    return made.select("kind", "id", *columns)


def object_list(ex: Extract, with_tags: bool = False) -> DataFrame:
    """(kind, id[, tags]) for every object of an extract."""
    extra: list[Column] = [F.col("tags")] if with_tags else []
    return (
        ex.nodes.select(F.lit("node").alias("kind"), F.col("node_id").alias("id"), *extra)
        .unionByName(ex.ways.select(F.lit("way").alias("kind"), F.col("way_id").alias("id"), *extra))
        .unionByName(ex.relations.select(F.lit("relation").alias("kind"), F.col("relation_id").alias("id"), *extra))
    )


def buildings(ex: Extract) -> DataFrame:
    """Every building as (osm_type, osm_id, lon, lat, tags), at the middle of its extent.

    A building is a way with the key ``building``, or a multipolygon relation with it, whose outer ways then
    aren't buildings of their own. ``building=no`` is none. One without any existing node is left out.
    """
    is_building = F.coalesce(F.try_element_at("tags", F.lit("building")) != "no", F.lit(False))
    relations = ex.relations.where(is_building & (F.try_element_at("tags", F.lit("type")) == "multipolygon"))
    outer = (
        relations.select("relation_id", F.explode("members").alias("m"))
        .where("m.type = 'way' and m.role = 'outer'")
        .select("relation_id", F.col("m.ref").alias("way_id"))
        .distinct()
    )
    ways = ex.ways.where(is_building).join(outer.select("way_id"), "way_id", "left_anti")
    own = ways.select(F.lit("way").alias("osm_type"), F.col("way_id").alias("osm_id"), "node_ids")
    parts = ex.ways.select("way_id", "node_ids").join(outer, "way_id").select(F.lit("relation").alias("osm_type"), F.col("relation_id").alias("osm_id"), "node_ids")
    corners = own.unionByName(parts).select("osm_type", "osm_id", F.explode("node_ids").alias("node_id"))
    middle = [((F.min(c) + F.max(c)) / 2).alias(c) for c in ("lon", "lat")]
    extents = corners.join(ex.nodes.select("node_id", "lon", "lat"), "node_id").groupBy("osm_type", "osm_id").agg(*middle)
    tags = ways.select(F.lit("way").alias("osm_type"), F.col("way_id").alias("osm_id"), "tags").unionByName(
        relations.select(F.lit("relation").alias("osm_type"), F.col("relation_id").alias("osm_id"), "tags")
    )
    return extents.join(tags, ["osm_type", "osm_id"]).select("osm_type", "osm_id", "lon", "lat", "tags")


def transit_stops(ex: Extract) -> DataFrame:
    """Bus and tram stops among the nodes, in the columns of ``buildings``."""
    tag = lambda key: F.try_element_at("tags", F.lit(key))
    found = ex.nodes.where((tag("highway") == "bus_stop") | (tag("railway") == "tram_stop"))
    return found.select(F.lit("node").alias("osm_type"), F.col("node_id").alias("osm_id"), "lon", "lat", "tags")


def nodes_behind(changed: Extract, ex: Extract) -> DataFrame:
    """Ids of all nodes through which a change of the objects in ``changed`` can reach an area's extract.

    These are changed nodes, all nodes of ways that changed or list one of them, and what changed relations refer
    to, down to the nodes of their ways.
    """
    refs = way_refs(ex.ways.unionByName(changed.ways, allowMissingColumns=True)).select("way_id", "node_id").distinct()
    members = _member_refs(ex.relations.join(changed.relations.select("relation_id"), "relation_id", "left_semi"))
    nodes = changed.nodes.select("node_id").unionByName(members.where("type = 'node'").select(F.col("ref").alias("node_id"))).distinct()
    ways = (
        changed.ways.select("way_id")
        .unionByName(members.where("type = 'way'").select(F.col("ref").alias("way_id")))
        .unionByName(refs.join(nodes, "node_id", "left_semi").select("way_id"))
        .distinct()
    )
    return nodes.unionByName(refs.join(ways, "way_id", "left_semi").select("node_id")).distinct()
