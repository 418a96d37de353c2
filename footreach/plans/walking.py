"""Walking distance from every building to its nearest transit stop, over the map's walking network.

    min_distance(h) = min over candidate stops s of snap(s) + route(s -> h) + snap(h)
                    = +Infinity when h has no candidate or no candidate has a route

Candidates are chosen by straight-line distance (``max_dist`` only selects,
it does not cap the result): either every stop within ``max_dist``
(``radius``), or per batch of clustered stops the houses near the batch's first
stop (``batch``). The network is the highway part of the extract, profiled for
walking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.functions.geo import DEFAULT_ALBERS, AlbersParams, with_albers
from footreach.functions.tags import tag_in
from footreach.operators import clustering, osm, responses, spatial
from footreach.operators.cleaning import clean_points
from footreach.operators.network import Network, build_network, edges_of, network_components
from footreach.operators.profile import DEFAULT_PROFILE, FootProfile
from footreach.operators.routing import route_distances as route_pairs
from footreach.operators.routing import walked_nodes
from footreach.operators.snapping import snap_points as snap
from footreach.plans import common
from footreach.plans.responses import pair_distances
from footreach.session import cut_lineage, fresh_output_path, run_concurrently


def materialise(net: Network) -> Network:
    """Write the segments once and derive the edges from the written table whenever they are read."""
    segments = cut_lineage(net.segments)
    return Network(segments, edges_of(segments))


def walking_network(ex: osm.Extract, profile: FootProfile = DEFAULT_PROFILE, key: str = "highway") -> Network:
    """The walking network of the objects that carry ``key`` (and what they refer to)."""
    # Only nodes that these ways list get into the network, so the nodes aren't reduced first.
    return materialise(build_network(ex._replace(ways=osm.ways_by_tag(ex, key)), profile))


def line_network(ex: osm.Extract, profile: FootProfile = DEFAULT_PROFILE) -> Network:
    """The walking network of highway objects without segments of no length."""
    segments = build_network(ex._replace(ways=osm.ways_by_tag(ex)), profile).segments.where("length_m > 0")
    return materialise(Network(segments, edges_of(segments)))


def candidate_pairs(
    stops_xy: DataFrame,
    houses_xy: DataFrame,
    rule: str = "radius",
    max_dist: float = 500.0,
    max_cells: int = 100_000,
) -> DataFrame:
    """(stop_id, house_id) candidates under the ``radius`` or ``batch`` rule."""
    if rule == "radius":
        return spatial.radius_join(stops_xy, houses_xy, max_dist).select("stop_id", "house_id")
    if rule == "batch":
        clusters = cut_lineage(clustering.cluster_stops(stops_xy, max_dist))
        near = cut_lineage(clustering.houses_near_cluster(clusters, stops_xy, houses_xy, max_dist))
        batches = clustering.batch_stops(clusters, near, max_cells)
        return clustering.batch_candidates(batches, stops_xy, houses_xy, max_dist).distinct()
    raise ValueError(f"unknown candidate rule {rule!r}")


def routed_pairs(
    houses: DataFrame,
    stops: DataFrame,
    net: Network,
    rule: str = "radius",
    max_dist: float = 500.0,
    profile: FootProfile = DEFAULT_PROFILE,
    albers: AlbersParams = DEFAULT_ALBERS,
    max_cells: int = 100_000,
    with_paths: bool = False,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """(stop_id, house_id, distance[, route_m, ...]) for every candidate pair; distance null when unreachable.

    ``pairs`` (``stop_id``, ``house_id``) names the pairs to route, each of them once; without it, ``rule`` chooses
    them. A pair whose stop or house is missing or has no usable point has null distances.
    """
    h = clean_points(houses).select("house_id", "lon", "lat")
    s = clean_points(stops).select("stop_id", "lon", "lat")
    if pairs is None:
        pairs = candidate_pairs(with_albers(s, p=albers), with_albers(h, p=albers), rule, max_dist, max_cells)
    else:
        pairs = pairs.select("stop_id", "house_id").distinct()
    pairs = cut_lineage(pairs)
    ends = (
        h.join(pairs.select("house_id").distinct(), "house_id", "left_semi")
        .select(F.lit("house").alias("kind"), F.col("house_id").alias("id"), "lon", "lat")
        .unionByName(
            s.join(pairs.select("stop_id").distinct(), "stop_id", "left_semi").select(
                F.lit("stop").alias("kind"), F.col("stop_id").alias("id"), "lon", "lat"
            )
        )
    )
    # Components and snapping depend only on the written network: submit them as concurrent jobs.
    comps, snapped = run_concurrently(
        lambda: cut_lineage(network_components(net)),
        lambda: cut_lineage(snap(net, ends, ["kind", "id"], albers=albers)),
    )
    hs = snapped.where(F.col("kind") == "house").withColumnRenamed("id", "house_id").drop("kind")
    ss = snapped.where(F.col("kind") == "stop").withColumnRenamed("id", "stop_id").drop("kind")
    routes = route_pairs(net, ss, hs, pairs, profile, comps, with_paths=with_paths)
    out = (
        pairs.join(routes, ["stop_id", "house_id"], "left")
        .join(ss.select("stop_id", F.col("snap_m").alias("stop_snap_m")), "stop_id", "left")
        .join(hs.select("house_id", F.col("snap_m").alias("house_snap_m")), "house_id", "left")
    )
    return out.withColumn("distance", F.col("route_m") + F.col("stop_snap_m") + F.col("house_snap_m"))


def walking_distance(
    houses: DataFrame,
    stops: DataFrame,
    net: Network,
    rule: str = "radius",
    max_dist: float = 500.0,
    profile: FootProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Every house row with ``min_distance`` (+Infinity when no candidate stop has a route)."""
    d = cut_lineage(routed_pairs(houses, stops, net, rule, max_dist, profile))
    return responses.attach_min_distance(houses, responses.min_per_house(d))


def walking_distance_compact_of(
    houses: DataFrame, stops: DataFrame, net: Network, max_dist: float = 500.0, profile: FootProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Older output: destination, lon, lat, distance (null when asked but unreachable, +Infinity when never asked), source."""
    d = cut_lineage(routed_pairs(houses, stops, net, "radius", max_dist, profile))
    return responses.compact_distances(d, houses)


def walking_distance_radius(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Least walking distance per house to a stop within ``max_dist`` in a straight line."""
    net = walking_network(common.extract(spark, base_dir))
    return walking_distance(common.houses(spark, base_dir), common.stops(spark, base_dir), net, "radius", max_dist)


def walking_distance_batch(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Least walking distance per house with candidates chosen by stop clusters and batches."""
    net = walking_network(common.extract(spark, base_dir))
    return walking_distance(common.houses(spark, base_dir), common.stops(spark, base_dir), net, "batch", max_dist)


def walking_distance_compact(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    net = walking_network(common.extract(spark, base_dir))
    return walking_distance_compact_of(common.houses(spark, base_dir), common.stops(spark, base_dir), net, max_dist)


def build_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed walking edges of the extract's highway network."""
    net = walking_network(common.extract(spark, base_dir))
    return net.edges.select("src", "dst", "src_node", "dst_node", "way_id", "pos", "forward", "length_mm", "weight_ms", "src_signal")


def snap_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable house and stop attached to its nearest snappable walking segment."""
    net = walking_network(common.extract(spark, base_dir))
    pts = (
        clean_points(common.houses(spark, base_dir))
        .select(F.lit("house").alias("kind"), F.col("house_id").alias("id"), "lon", "lat")
        .unionByName(
            clean_points(common.stops(spark, base_dir)).select(F.lit("stop").alias("kind"), F.col("stop_id").alias("id"), "lon", "lat")
        )
    )
    return snap(net, pts, ["kind", "id"]).select("kind", "id", "way_id", "pos", "fraction", "snap_m")


def route_distances(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Route length from every candidate stop to every candidate house (radius rule), null if none."""
    net = walking_network(common.extract(spark, base_dir))
    d = routed_pairs(common.houses(spark, base_dir), common.stops(spark, base_dir), net, "radius", max_dist)
    return d.select("stop_id", "house_id", "route_m", "duration_s")


def route_paths(spark: SparkSession, base_dir: str, pairs: DataFrame | None = None, max_dist: float = 500.0) -> DataFrame:
    """The routes of the named pairs as node sequences, with length and duration.

    ``pairs`` has ``stop_id`` and ``house_id``; by default, each house is paired with its nearest stop. Pairs
    without a route are left out.
    """
    net = walking_network(common.extract(spark, base_dir))
    houses, stops = common.houses(spark, base_dir), common.stops(spark, base_dir)
    routes = routed_pairs(houses, stops, net, "radius", max_dist, with_paths=True, pairs=pairs).where("distance is not null")
    columns = ["stop_id", "house_id", "via", "route_m", "duration_s", "distance"]
    if pairs is None:
        best = F.min(F.struct("distance", "stop_id", "route_m", "duration_s", "via")).alias("best")
        routes = routes.groupBy("house_id").agg(best).select("house_id", "best.*")
    return walked_nodes(net, cut_lineage(routes.select(columns))).select("stop_id", "house_id", "path", "route_m", "duration_s", "distance")


def area_way_sets(ex: osm.Extract, areas: DataFrame, key: str = "highway") -> DataFrame:
    """(area_id, way_id) of the ways left after cropping to each area and keeping objects with ``key``."""
    return osm.area_objects(ex, areas, key).where("kind = 'way'").select("area_id", F.col("id").alias("way_id"))


def networks_by_area(ex: osm.Extract, areas: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> Network:
    """Segments and edges of every area's cropped, filtered, profiled network, keyed by ``area_id``."""
    ways = cut_lineage(area_way_sets(ex, areas))
    inside = ex.ways.join(ways.select("way_id").distinct(), "way_id", "left_semi")
    full = materialise(build_network(ex._replace(ways=inside), profile))
    return Network(full.segments.join(ways, "way_id"), full.edges.join(ways, "way_id"))


def save_network(net: Network, path: str) -> None:
    """Write an area-keyed network as ``path/segments`` and ``path/edges``, partitioned by area."""
    for name, df in (("segments", net.segments), ("edges", net.edges)):
        df.write.mode("errorifexists").partitionBy("area_id").parquet(f"{path}/{name}")


def load_network(spark: SparkSession, path: str, area_id: str) -> Network:
    """Read one area's network back; the area filter prunes to that area's partition."""
    return Network(
        spark.read.parquet(f"{path}/segments").where(F.col("area_id") == area_id),
        spark.read.parquet(f"{path}/edges").where(F.col("area_id") == area_id),
    )


def stored_networks(spark: SparkSession, base_dir: str, rebuild: bool = False) -> str:
    """The folder with every area's network, as ``save_network`` writes it.

    The folder of an earlier run is used again as long as the map and the areas are the same files, unless
    ``rebuild`` is set.
    """
    name = "networks_" + common.input_version(spark, base_dir, "osm_nodes", "osm_ways", "osm_relations", "areas")
    path = None if rebuild else common.newest_edition(spark, name)
    if path is None:
        path = fresh_output_path(spark, name)
        areas = common.areas(spark, base_dir).select("area_id", "rings")
        save_network(networks_by_area(common.extract(spark, base_dir), areas), path)
        common.add_edition(spark, name, path)
    return path


def prepare_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crop to every area, keep highway objects, profile, and write each area's network.

    Returns, per area, the size of what was written.
    """
    areas = common.areas(spark, base_dir).select("area_id", "rings")
    path = stored_networks(spark, base_dir, rebuild=True)
    segs = spark.read.parquet(f"{path}/segments").groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_segments"), F.sum("length_m").alias("length_m")
    )
    edges = spark.read.parquet(f"{path}/edges").groupBy("area_id").agg(F.count(F.lit(1)).alias("n_edges"))
    return areas.select("area_id").join(segs, "area_id", "left").join(edges, "area_id", "left").select(
        "area_id",
        F.coalesce("n_segments", F.lit(0)).cast("long").alias("n_segments"),
        F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
    )


def save_network_job(spark: SparkSession, base_dir: str, area_id: str = "lshape_003", max_dist: float = 500.0) -> DataFrame:
    """Route one area's houses on its stored network; the first run stores the networks of all areas."""
    net = load_network(spark, stored_networks(spark, base_dir), area_id)
    area = common.areas(spark, base_dir).select("area_id", "rings").where(F.col("area_id") == area_id)
    h = common.houses(spark, base_dir)
    h_in = spatial.polygon_join(area, clean_points(h).select("house_id", "lon", "lat"))
    houses = h.join(h_in.select("house_id"), "house_id", "left_semi")
    return walking_distance(houses, common.stops(spark, base_dir), net, "radius", max_dist).select(
        F.lit(area_id).alias("area_id"), "house_id", "min_distance"
    )


#: Areas whose networks are searched in one pass, and how far apart they are put, in metres.
AREAS_AT_ONCE, APART_M = 1024, 1e8


def distances_by_area(houses: DataFrame, stops: DataFrame, areas: DataFrame, segments: DataFrame, max_dist: float = 500.0) -> DataFrame:
    """(area_id, house_id, min_distance) of every house inside each area, on that area's own network.

    ``segments`` holds all areas' networks, keyed by ``area_id``. All areas are searched in one pass: each
    network gets vertices of its own and is moved far away from the others, so that no point, tile or route of
    one area can meet another's.
    """
    h, s = (clean_points(points).select(f"{kind}_id", "lon", "lat") for kind, points in (("house", houses), ("stop", stops)))
    inside = cut_lineage(spatial.polygon_join(areas, h))
    near = candidate_pairs(with_albers(s), with_albers(h), "radius", max_dist)
    pairs = cut_lineage(inside.join(near, "house_id"))
    # Few enough to number on the driver: one row for each crop area.
    names = sorted(row.area_id for row in areas.select("area_id").collect())
    done = []
    for first in range(0, len(names), AREAS_AT_ONCE):
        some = [(name, i) for i, name in enumerate(names[first : first + AREAS_AT_ONCE])]
        places = F.broadcast(areas.sparkSession.createDataFrame(some, "area_id string, place long"))
        ends = [
            pairs.select("area_id", f"{kind}_id").distinct().join(points, f"{kind}_id").select("area_id", F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), "lon", "lat")
            for kind, points in (("house", h), ("stop", s))
        ]
        shift = F.col("place") * F.lit(APART_M)
        ends = cut_lineage(ends[0].unionByName(ends[1]).join(places, "area_id").select("*", F.monotonically_increasing_id().alias("point"), shift.alias("shift")))
        own = {v: F.col(v) * AREAS_AT_ONCE + F.col("place") for v in ("va", "vb")}
        moved = segments.where("length_m > 0").join(places, "area_id").withColumns(own | {x: F.col(x) + shift for x in ("ax", "bx")})
        net = materialise(Network(moved.drop("area_id", "place"), moved))
        comps, snapped = run_concurrently(lambda net=net: cut_lineage(network_components(net)), lambda net=net, ends=ends: cut_lineage(snap(net, ends, "point")))
        at = {kind: ends.where(F.col("kind") == kind).select("area_id", F.col("id").alias(f"{kind}_id"), F.col("point").alias(f"{kind}_point")) for kind in ("stop", "house")}
        asked = cut_lineage(pairs.join(at["stop"], ["area_id", "stop_id"]).join(at["house"], ["area_id", "house_id"]))
        snaps = {kind: snapped.join(at[kind].select(F.col(f"{kind}_point").alias("point")), "point").withColumnRenamed("point", f"{kind}_id") for kind in at}
        wanted = asked.select(F.col("stop_point").alias("stop_id"), F.col("house_point").alias("house_id"))
        routes = route_pairs(net, snaps["stop"], snaps["house"], wanted, components=comps).select(F.col("stop_id").alias("stop_point"), F.col("house_id").alias("house_point"), "route_m")
        gaps = [snaps[kind].select(F.col(f"{kind}_id").alias(f"{kind}_point"), F.col("snap_m").alias(f"{kind}_m")) for kind in at]
        whole = asked.join(routes, ["stop_point", "house_point"]).join(gaps[0], "stop_point").join(gaps[1], "house_point")
        done.append(whole.select("area_id", "house_id", (F.col("route_m") + F.col("stop_m") + F.col("house_m")).alias("distance")))
    if not done:
        return inside.withColumn("min_distance", F.lit(float("inf")))
    best = reduce(DataFrame.unionByName, done).groupBy("area_id", "house_id").agg(F.min("distance").alias("least"))
    found = inside.join(best, ["area_id", "house_id"], "left")
    return found.select("area_id", "house_id", F.coalesce("least", F.lit(float("inf"))).alias("min_distance"))


def area_walking_distances(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Each crop area's houses with their least walking distance to a stop on the streets of that area alone.

    Networks are built and stored by the first run; later runs on the same map and areas load them.
    """
    segments = spark.read.parquet(f"{stored_networks(spark, base_dir)}/segments")
    segments = segments.withColumn("area_id", F.col("area_id").cast("string"))
    areas = common.areas(spark, base_dir).select("area_id", "rings")
    found = distances_by_area(common.houses(spark, base_dir), common.stops(spark, base_dir), areas, segments, max_dist)
    return common.written(found, "area_walking_distances")


def step_free_profile(signal_wait_ms: int = 20_000) -> FootProfile:
    """Walking with a wheelchair or pram: no steps, no turnstiles, and longer waits at signals."""
    waits = F.when(F.col("has_signal"), F.lit(signal_wait_ms)).otherwise(F.col("penalty_ms"))
    blocked = tag_in("barrier", ["turnstile"])
    return FootProfile(
        way_hook=lambda ways: ways.where(~tag_in("highway", ["steps"])),
        node_hook=lambda nodes: nodes.withColumn("is_barrier", F.coalesce(F.col("is_barrier") | blocked, blocked)),
        turn_hook=lambda turns: turns.withColumn("penalty_ms", waits.cast("int")),
    )


def compared_distances(ex: osm.Extract, houses: DataFrame, stops: DataFrame, profile: FootProfile, max_dist: float = 500.0) -> DataFrame:
    """(house_id, default_m, custom_m): each house's least walking distance under the standard and a custom profile."""
    least = []
    for rules in (DEFAULT_PROFILE, profile):
        made = walking_distance(houses.select("house_id", "lon", "lat"), stops, line_network(ex, rules), "radius", max_dist, rules)
        least.append(cut_lineage(made.select("house_id", "min_distance")))
    return least[0].withColumnRenamed("min_distance", "default_m").join(least[1].withColumnRenamed("min_distance", "custom_m"), "house_id")


def step_free_access(spark: SparkSession, base_dir: str, profile: FootProfile | None = None, max_dist: float = 500.0) -> DataFrame:
    """Each house's walking distance to a stop beside that without steps, or by another profile of the caller's."""
    ex = common.extract(spark, base_dir)
    found = compared_distances(ex, common.houses(spark, base_dir), common.stops(spark, base_dir), profile or step_free_profile(), max_dist)
    return found.select("house_id", "default_m", F.col("custom_m").alias("step_free_m"))


def houses_on_islands(houses: DataFrame, stops: DataFrame, net: Network) -> DataFrame:
    """(house_id, way_id, n_segments) of houses attached to a piece of the network that has no stop.

    ``n_segments`` is the size of that piece. Houses without a usable point, or with no street to be
    attached to, are left out.
    """
    ends = [
        clean_points(points).select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), "lon", "lat")
        for kind, points in (("house", houses), ("stop", stops))
    ]
    pieces, snapped = run_concurrently(
        lambda: cut_lineage(network_components(net)),
        lambda: cut_lineage(snap(net, ends[0].unionByName(ends[1]), ["kind", "id"])),
    )
    piece_of = pieces.select(F.col("vertex").alias("va"), "component_id")
    attached = snapped.select("kind", "id", "way_id", "va").join(piece_of, "va")
    served = attached.where("kind = 'stop'").select("component_id").distinct()
    sizes = net.segments.select("va").join(piece_of, "va").groupBy("component_id").agg(F.count(F.lit(1)).alias("n_segments"))
    cut_off = attached.where("kind = 'house'").join(served, "component_id", "left_anti")
    return cut_off.join(sizes, "component_id").select(F.col("id").alias("house_id"), "way_id", "n_segments")


def unreachable_islands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Houses whose nearest street belongs to a piece of the walking network that no stop is attached to."""
    net = line_network(common.extract(spark, base_dir))
    return houses_on_islands(common.houses(spark, base_dir), common.stops(spark, base_dir), net)


def routes_beside_answers(spark: SparkSession, base_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Route the named stop-house pairs and set the result beside the least stored answer for each.

    ``pairs`` has ``stop_id`` and ``house_id``; by default, every pair of the stored answers is routed.
    """
    answers = cut_lineage(responses.least_per_pair(pair_distances(spark, base_dir)))
    net = line_network(common.extract(spark, base_dir))
    routed = routed_pairs(common.houses(spark, base_dir), common.stops(spark, base_dir), net, pairs=answers if pairs is None else pairs)
    stored = answers.withColumnRenamed("distance", "stored_m")
    return routed.join(stored, ["stop_id", "house_id"], "left").select("stop_id", "house_id", "duration_s", "route_m", "distance", "stored_m")


def walking_catchment(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """Per stop: the houses for which it is the walking-nearest candidate stop, their count and mean walk.

    Ties between stops go to the smaller stop id; stops that serve no house
    get 0 and a null mean.
    """
    net = walking_network(common.extract(spark, base_dir))
    stops = common.stops(spark, base_dir)
    d = cut_lineage(routed_pairs(common.houses(spark, base_dir), stops, net, "radius", max_dist))
    return responses.stop_catchment(responses.nearest_stop_per_house(d), stops)


def walk_time_bands(
    spark: SparkSession, base_dir: str, max_dist: float = 500.0, profile: FootProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Per crop area: houses by walking time to their quickest candidate stop, in 5-minute bands.

    Time is the route's cost (travel time plus signal waits) plus both snap
    gaps walked at the profile's walking speed. A house inside several areas
    counts in each; ``n_none`` counts houses with no candidate stop or no route.
    """
    net = walking_network(common.extract(spark, base_dir), profile)
    houses = common.houses(spark, base_dir)
    d = cut_lineage(routed_pairs(houses, common.stops(spark, base_dir), net, "radius", max_dist, profile))
    per_m = 3.6 / profile.walking_speed
    t = F.col("duration_s") + (F.col("stop_snap_m") + F.col("house_snap_m")) * F.lit(per_m)
    best = d.where(F.col("duration_s").isNotNull()).groupBy("house_id").agg(F.min(t).alias("_s"))
    areas = common.areas(spark, base_dir).select("area_id", "rings")
    inside = spatial.polygon_join(areas, clean_points(houses).select("house_id", "lon", "lat"))
    minutes = F.col("_s") / F.lit(60.0)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    stats = inside.join(best, "house_id", "left").groupBy("area_id").agg(
        count_if(minutes < 5).alias("n_0_5"),
        count_if((minutes >= 5) & (minutes < 10)).alias("n_5_10"),
        count_if((minutes >= 10) & (minutes < 15)).alias("n_10_15"),
        count_if(minutes >= 15).alias("n_15_plus"),
        count_if(F.col("_s").isNull()).alias("n_none"),
    )
    cols = ["n_0_5", "n_5_10", "n_10_15", "n_15_plus", "n_none"]
    return areas.select("area_id").join(stats, "area_id", "left").select(
        "area_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )
