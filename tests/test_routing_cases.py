"""Hand-worked walking-distance cases on tiny made-up maps.

Coordinates are given in metres east and north of 83E 55N and converted to
degrees on the five-decimal grid the router inputs are rounded to, so expected
values hold to well under a metre.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from footreach.operators.osm import Extract
from footreach.operators.profile import FootProfile
from footreach.plans.registers import polygon_join
from footreach.plans.walking import (
    build_network,
    materialise,
    walk_time_bands,
    walking_catchment,
    walking_distance,
    walking_distance_compact_of,
    walking_distance_radius,
    routed_pairs,
)
from footreach.sources import schemas

M_PER_DEG = 6371008.8 * math.pi / 180
LON0, LAT0 = 83.0, 55.0
TS = dt.datetime(2024, 1, 1)


def deg(x: float, y: float) -> tuple[float, float]:
    lat = round(LAT0 + y / M_PER_DEG, 5)
    lon = round(LON0 + x / (M_PER_DEG * math.cos(math.radians(LAT0))), 5)
    return lon, lat


class Map:
    """A made-up extract: nodes are created for every distinct coordinate used by a way."""

    def __init__(self):
        self.nodes: dict[tuple[float, float], int] = {}
        self.node_tags: dict[int, dict] = {}
        self.ways: list[tuple[int, list[int], dict]] = []

    def node(self, x, y, tags=None) -> int:
        key = (x, y)
        if key not in self.nodes:
            self.nodes[key] = 1000 + len(self.nodes)
        nid = self.nodes[key]
        if tags:
            self.node_tags[nid] = tags
        return nid

    def way(self, pts, tags=None):
        ids = [self.node(x, y) for x, y in pts]
        self.ways.append((500 + len(self.ways), ids, tags or {"highway": "footway"}))

    def extract(self, spark) -> Extract:
        nodes = [
            (nid, *deg(x, y), self.node_tags.get(nid, {}), 1, 1, 1, "u", TS) for (x, y), nid in self.nodes.items()
        ]
        ways = [(wid, ids, tags, 1, 1, 1, "u", TS) for wid, ids, tags in self.ways]
        return Extract(
            spark.createDataFrame(nodes, schemas.OSM_NODES),
            spark.createDataFrame(ways, schemas.OSM_WAYS),
            spark.createDataFrame([], schemas.OSM_RELATIONS),
        )


def points(spark, id_col, pts):
    return spark.createDataFrame([(i, *deg(x, y)) for i, (x, y) in enumerate(pts, start=1)], f"{id_col} long, lon double, lat double")


def run(spark, m: Map, stops, houses, rule="radius", max_dist=500.0, profile=None):
    net = materialise(build_network(m.extract(spark), profile or FootProfile()))
    out = walking_distance(points(spark, "house_id", houses), points(spark, "stop_id", stops), net, rule, max_dist, profile or FootProfile())
    return [r["min_distance"] for r in out.orderBy("house_id").collect()]


def approx(values, expected, tol=0.8):
    assert len(values) == len(expected), (values, expected)
    for v, e in zip(values, expected):
        if math.isinf(e):
            assert math.isinf(v), (values, expected)
        else:
            assert abs(v - e) <= tol, (values, expected)


def line_way(m, x0, x1, step, y=0.0, tags=None):
    n = int(round((x1 - x0) / step))
    m.way([(x0 + i * step, y) for i in range(n + 1)], tags)


def test_both_snaps_count_and_batch_rule_misses(spark):
    m = Map()
    line_way(m, 0, 1500, 300)
    stops = [(0, 10), (300, 10), (1500, -20)]
    houses = [(100, 30), (700, 20), (1400, 40), (900, 800)]
    approx(run(spark, m, stops, houses), [140, 430, 160, math.inf])
    approx(run(spark, m, stops, houses, rule="batch"), [140, math.inf, 160, math.inf])


def test_batch_rule_skips_cluster_without_close_house(spark):
    m = Map()
    m.way([(0, 0), (450, 0)])
    approx(run(spark, m, [(0, 0)], [(450, 0)]), [450])
    approx(run(spark, m, [(0, 0)], [(450, 0)], rule="batch"), [math.inf])


def test_fastest_route_beats_shortest(spark):
    m = Map()
    m.way([(0, 0), (100, 0)], {"highway": "steps"})
    m.way([(0, 0), (0, 30), (100, 30), (100, 0)])
    approx(run(spark, m, [(0, 0)], [(100, 0)]), [160])


def test_max_dist_selects_but_does_not_cap(spark):
    m = Map()
    m.way([(0, 0), (0, 400), (100, 400), (100, 0)])
    approx(run(spark, m, [(0, 0)], [(100, 0)]), [900])


def test_only_candidates_count(spark):
    m = Map()
    m.way([(0, 0), (0, 400), (100, 400), (100, 0)])
    m.way([(100, 0), (700, 0)])
    approx(run(spark, m, [(0, 0), (700, 0)], [(100, 0)]), [900])
    approx(run(spark, m, [(0, 0), (700, 0)], [(100, 0)], max_dist=1000.0), [600])


def test_island_is_unreachable(spark):
    m = Map()
    m.way([(0, 0), (100, 0)])
    m.way([(0, 200), (100, 200)])
    approx(run(spark, m, [(0, 0)], [(50, 210)]), [math.inf])
    net = materialise(build_network(m.extract(spark)))
    compact = walking_distance_compact_of(points(spark, "house_id", [(50, 210)]), points(spark, "stop_id", [(0, 0)]), net)
    assert compact.collect()[0]["distance"] is None


@pytest.mark.parametrize(
    "tags,expected",
    [({"oneway:foot": "yes"}, 60.0), ({"oneway:foot": "-1"}, math.inf), ({"oneway": "-1"}, 60.0)],
)
def test_direction_on_one_segment(spark, tags, expected):
    m = Map()
    m.way([(0, 0), (100, 0)], {"highway": "footway", **tags})
    approx(run(spark, m, [(20, 0)], [(80, 0)]), [expected])


@pytest.mark.parametrize("barrier,expected", [("fence", math.inf), ("gate", 200.0)])
def test_barriers(spark, barrier, expected):
    m = Map()
    m.node(100, 0, {"barrier": barrier})
    m.way([(0, 0), (100, 0), (200, 0)])
    approx(run(spark, m, [(0, 0)], [(200, 0)]), [expected])


@pytest.mark.parametrize("signal,expected", [(True, 102.2), (False, 100.0)])
def test_signal_penalty(spark, signal, expected):
    m = Map()
    if signal:
        m.node(50, 0, {"highway": "traffic_signals"})
    m.way([(0, 0), (50, 0), (100, 0)])
    m.way([(0, 0), (0, 1), (100, 1), (100, 0)])
    approx(run(spark, m, [(0, 0)], [(100, 0)]), [expected], tol=0.3)


@pytest.mark.parametrize("rates,expected", [(False, 100.0), (True, 160.0)])
def test_comfort_rates(spark, rates, expected):
    m = Map()
    m.way([(0, 0), (100, 0)], {"highway": "primary"})
    m.way([(0, 0), (0, 30), (100, 30), (100, 0)])
    approx(run(spark, m, [(0, 0)], [(100, 0)], profile=FootProfile(use_comfort_rates=rates)), [expected])


def test_no_stops_gives_infinity_everywhere(spark):
    m = Map()
    m.way([(0, 0), (100, 0)])
    out = run(spark, m, [], [(10, 0), (90, 0)])
    approx(out, [math.inf, math.inf])


def test_every_house_row_is_kept(spark):
    m = Map()
    m.way([(0, 0), (100, 0)])
    houses = points(spark, "house_id", [(10, 0), (90, 0)]).unionByName(
        spark.createDataFrame([(99, None, None)], "house_id long, lon double, lat double")
    )
    net = materialise(build_network(m.extract(spark)))
    out = walking_distance(houses, points(spark, "stop_id", [(0, 0)]), net)
    got = {r["house_id"]: r["min_distance"] for r in out.collect()}
    assert set(got) == {1, 2, 99} and math.isinf(got[99]) and abs(got[1] - 10) < 0.8
    assert out.where(F.col("min_distance").isNull()).count() == 0


def test_walking_catchment_accounts_for_every_reached_house(spark, data_dir):
    base = str(data_dir / "sf0.001")
    catch = walking_catchment(spark, base).collect()
    result = walking_distance_radius(spark, base).collect()
    reached = [r["min_distance"] for r in result if not math.isinf(r["min_distance"])]
    assert sum(r["n_houses"] for r in catch) == len(reached)
    total = sum(r["n_houses"] * r["mean_distance"] for r in catch if r["n_houses"])
    assert abs(total - sum(reached)) < 1e-6 * max(1.0, sum(reached))


def test_zero_length_segment_and_repeated_node(spark):
    m = Map()
    a, b = m.node(0, 0), m.node(100, 0)
    twin = 5000  # a second node at (100, 0), joined to b by a zero-length segment
    m.nodes[(100.0, 0.0001)] = twin
    c = m.node(200, 0)
    m.ways.append((900, [a, b, b, twin, c], {"highway": "footway"}))
    out = run(spark, m, [(0, 0)], [(200, 0)])
    approx(out, [200.0])


def test_way_with_missing_node_is_cut_there(spark):
    m = Map()
    m.way([(0, 0), (0, 50)])
    a, b, c = m.node(0, 0), m.node(100, 0), m.node(200, 0)
    m.ways.append((901, [a, 424242, b, c], {"highway": "footway"}))  # 424242 is not in the extract
    approx(run(spark, m, [(0, 0)], [(200, 0)]), [math.inf])
    approx(run(spark, m, [(100, 0)], [(200, 0)]), [100.0])


def test_walk_time_bands_count_every_house_inside_each_area(spark, data_dir):
    base = str(data_dir / "sf0.001")
    bands = {r["area_id"]: r for r in walk_time_bands(spark, base).collect()}
    inside = polygon_join(spark, base).groupBy("area_id").count().collect()
    per_area = {r["area_id"]: r["count"] for r in inside}
    for area, r in bands.items():
        total = r["n_0_5"] + r["n_5_10"] + r["n_10_15"] + r["n_15_plus"] + r["n_none"]
        assert total == per_area.get(area, 0)


def test_named_pairs_are_routed_once_at_any_distance(spark):
    m = Map()
    line_way(m, 0, 3_000, 300)
    net = materialise(build_network(m.extract(spark)))
    houses, stops = points(spark, "house_id", [(2_700, 10), (300, 0)]), points(spark, "stop_id", [(0, 0)])
    named = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 99), (98, 1)], "stop_id long, house_id long")
    found = {(r.stop_id, r.house_id): r.distance for r in routed_pairs(houses, stops, net, pairs=named).collect()}
    assert set(found) == {(1, 1), (1, 2), (1, 99), (98, 1)}
    approx([found[1, 1], found[1, 2]], [2_710, 300], 2)
    assert found[1, 99] is None and found[98, 1] is None
