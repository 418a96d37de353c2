"""The jobs over a whole folder of tables: stored networks, routes, distances and custom profiles."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from footreach.operators import osm
from footreach.operators.network import build_network
from footreach.operators.profile import FootProfile
from footreach.plans import common, extract, profile, walking
from tests.test_routing_cases import Map, line_way


def test_networks_are_stored_once(spark, data_dir, monkeypatch):
    base = str(data_dir / "sf0.001")
    sizes = {r.area_id: r for r in walking.prepare_network(spark, base).collect()}
    assert sizes.keys() == {r.area_id for r in common.areas(spark, base).collect()}
    path = walking.stored_networks(spark, base)
    for area in list(sizes)[:3]:
        net = walking.load_network(spark, path, area)
        assert (net.segments.count(), net.edges.count()) == (sizes[area].n_segments, sizes[area].n_edges)
    monkeypatch.setattr(walking, "networks_by_area", None)  # a second build would fail
    assert walking.stored_networks(spark, base) == path
    assert all(r.min_distance > 0 for r in walking.save_network_job(spark, base).collect())


def test_distances_add_up_from_routes_and_snaps(spark, data_dir):
    base = str(data_dir / "sf0.001")
    gap = {(r.kind, r.id): r.snap_m for r in walking.snap_points(spark, base).collect()}
    best = {}
    for r in walking.route_distances(spark, base).where("route_m is not null").collect():
        total = r.route_m + gap["stop", r.stop_id] + gap["house", r.house_id]
        best[r.house_id] = min(total, best.get(r.house_id, math.inf))
    compact = walking.walking_distance_compact(spark, base)
    found = {r.destination: r.distance for r in compact.collect() if r.distance is not None and r.distance < math.inf}
    assert best and found.keys() == best.keys()
    assert all(abs(found[h] - d) < 1e-6 for h, d in best.items())
    batch = walking.walking_distance_batch(spark, base)
    assert batch.count() == common.houses(spark, base).count()
    assert batch.where("min_distance < double('inf')").count() > 0


def test_node_and_turn_rules_of_a_profile_count(spark, data_dir):
    base = str(data_dir / "sf0.001")
    plain = profile.apply_profile(spark, base, FootProfile()).agg(F.sum("n_barred"), F.sum("turn_penalty_ms")).first()
    changed = FootProfile(
        node_hook=lambda nodes: nodes.withColumn("is_barrier", F.lit(False)),
        turn_hook=lambda turns: turns.withColumn("penalty_ms", F.lit(0)),
    )
    assert plain[0] > 0 and plain[1] > 0
    assert profile.apply_profile(spark, base, changed).agg(F.sum("n_barred"), F.sum("turn_penalty_ms")).first() == (0, 0)


def test_rerun_replaces_an_areas_extract(spark, data_dir):
    made = extract.crop_and_filter_extract(spark, str(data_dir / "sf0.001"))
    again = extract.crop_and_filter_extract(spark, str(data_dir / "sf0.001"))
    newest = common.published(spark, f"street_objects_{extract.DEFAULT_AREA}", made.schema)
    assert newest.count() == again.count() == made.count() > 0
    assert newest.inputFiles() == again.inputFiles() != made.inputFiles()


def test_network_needs_no_reduced_nodes_and_one_table(spark):
    """A ferry without the key belongs to the network through its relation; edges are read from the segments' files."""
    m = Map()
    line_way(m, 0, 300, 50)
    m.way([(300, 0), (900, 0)], {"route": "ferry"})
    m.way([(300, 0), (300, 900)], {"route": "ferry"})
    ex = m.extract(spark)
    members = [{"type": "way", "ref": m.ways[-1][0], "role": ""}]
    relation = (7, members, {"highway": "footway"}, *ex.ways.drop("way_id", "node_ids", "tags").first())
    ex = ex._replace(relations=spark.createDataFrame([relation], ex.relations.schema))
    net, reduced = walking.walking_network(ex), osm.filter_extract_by_tag(ex)
    assert sorted(net.segments.collect()) == sorted(build_network(reduced).segments.collect())
    assert {r.way_id for r in osm.ways_by_tag(ex).collect()} == {r.way_id for r in reduced.ways.collect()} == {m.ways[0][0], m.ways[2][0]}
    assert net.edges.inputFiles() == net.segments.inputFiles()
