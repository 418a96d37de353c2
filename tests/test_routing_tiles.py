"""Routes found tile by tile against a plain search over the whole network."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footreach.operators import routing
from footreach.operators.network import build_network, network_components
from footreach.operators.profile import FootProfile
from footreach.operators.snapping import snap_points
from footreach.operators.spatial import radius_join
from footreach.plans import common, walking
from footreach.session import cut_lineage
from tests.test_routing_cases import Map, line_way, points

WAIT_MS = 2000


def whole_search(edges: list, stop, house) -> tuple[float, float]:
    """(cost, length) of the fastest walk, from every edge of the network."""

    def part(share: float, whole: int) -> int:
        return math.floor(share * whole + 0.5)

    f, g = stop.fraction, house.fraction
    options = []
    if (stop.way_id, stop.pos) == (house.way_id, house.pos) and (f == g or (g > f and stop.fwd) or (g < f and stop.bwd)):
        options.append((part(abs(g - f), house.weight_ms), part(abs(g - f), house.length_mm)))
    starts = [(0, 0, stop.va)] if f == 0 else [(part(f, stop.weight_ms), part(f, stop.length_mm), stop.va)] if stop.bwd else []
    starts += [(0, 0, stop.vb)] if f == 1 else [(part(1 - f, stop.weight_ms), part(1 - f, stop.length_mm), stop.vb)] if stop.fwd else []
    best = {}
    heap = sorted(starts)
    while heap:
        weight, length, vertex = heapq.heappop(heap)
        if vertex in best:
            continue
        best[vertex] = weight, length
        for other, more, further, signal in edges[vertex]:
            heapq.heappush(heap, (weight + more + (WAIT_MS if signal and length else 0), length + further, other))
    for vertex, share, open_, signal in ((house.va, g, house.fwd, house.a_signal), (house.vb, 1 - g, house.bwd, house.b_signal)):
        if vertex in best and (share == 0 or open_):
            weight, length = best[vertex]
            wait = WAIT_MS if signal and length and share else 0
            options.append((weight + wait + part(share, house.weight_ms), length + part(share, house.length_mm)))
    return min(options, default=(math.inf, math.inf))


@pytest.mark.parametrize("tile, hook", [(500.0, None), (700.0, lambda turns: turns)])
def test_tiles_equal_the_whole_network(spark, data_dir, monkeypatch, tile, hook):
    """Small tiles force many rounds; a turn hook that changes nothing sends the search over turns."""
    monkeypatch.setattr(routing, "TILE_M", tile)
    monkeypatch.setattr(routing, "crossing_waits", lambda net, profile: None)
    base = str(data_dir / "sf0.001")
    net = walking.walking_network(common.extract(spark, base))
    houses, stops = common.houses_xy(spark, base), common.stops_xy(spark, base)
    pairs = radius_join(stops, houses, 900.0).select("stop_id", "house_id").distinct()
    hs = cut_lineage(snap_points(net, houses.select("house_id", "lon", "lat"), "house_id"))
    ss = cut_lineage(snap_points(net, stops.select("stop_id", "lon", "lat"), "stop_id"))
    pieces = cut_lineage(network_components(net))
    found = routing.route_distances(net, ss, hs, pairs, FootProfile(turn_hook=hook), pieces).collect()
    edges = defaultdict(list)
    for e in net.edges.collect():
        edges[e.src].append((e.dst, e.weight_ms, e.length_mm, e.src_signal))
    at_stop, at_house = {r.stop_id: r for r in ss.collect()}, {r.house_id: r for r in hs.collect()}
    assert len(found) == pairs.count() > 100
    for r in found:
        weight, length = whole_search(edges, at_stop[r.stop_id], at_house[r.house_id])
        assert (math.inf if r.duration_s is None else r.duration_s) == pytest.approx(weight / 1000), r
        assert (math.inf if r.route_m is None else r.route_m) == pytest.approx(length / 1000, abs=0.002), r


def test_detours_and_distant_pairs(spark, monkeypatch):
    """A way round through tiles far from both ends, a pair far apart, and a house that only a way out leads from."""
    monkeypatch.setattr(routing, "TILE_M", 400.0)
    monkeypatch.setattr(routing, "PATIENCE", 3)
    m = Map()
    m.way([(0, 0), (0, 3000), (100, 3000), (100, 0)])
    line_way(m, 100, 8100, 200)
    m.way([(300, 0), (300, 60)], {"highway": "footway", "oneway:foot": "-1"})
    net = walking.materialise(build_network(m.extract(spark)))
    houses, stops = points(spark, "house_id", [(100, 0), (8100, 0), (300, 50)]), points(spark, "stop_id", [(0, 0)])
    named = houses.select(F.lit(1).cast("long").alias("stop_id"), "house_id")
    routed = walking.routed_pairs(houses, stops, net, pairs=named, with_paths=True)
    lengths = [r.route_m for r in routed.orderBy("house_id").collect()]
    assert lengths[:2] == pytest.approx([6100, 14100], rel=0.001) and lengths[2] is None


def test_walks_near_their_stop_take_one_pass(spark, monkeypatch):
    """Routes within the streets round a stop, and houses that nothing leads to, are settled without going from tile to tile."""
    monkeypatch.setattr(routing, "TILE_M", 400.0)
    searched = []
    go_on = routing._Search.go_on
    monkeypatch.setattr(routing._Search, "go_on", lambda self: searched.append(1) or go_on(self))
    m = Map()
    line_way(m, -2000, 2000, 100)
    m.way([(300, 0), (300, 60)], {"highway": "footway", "oneway:foot": "-1"})
    net = walking.materialise(build_network(m.extract(spark)))
    houses, stops = points(spark, "house_id", [(250, 0), (-350, 0), (300, 50), (1900, 0)]), points(spark, "stop_id", [(-10, 0)])
    named = houses.select(F.lit(1).cast("long").alias("stop_id"), "house_id")
    near = walking.routed_pairs(houses, stops, net, pairs=named.where("house_id < 4")).orderBy("house_id").collect()
    assert [r.route_m for r in near[:2]] == pytest.approx([260, 340], abs=1) and near[2].route_m is None
    assert not searched
    far = walking.routed_pairs(houses, stops, net, pairs=named).where("house_id = 4").collect()
    assert far[0].route_m == pytest.approx(1910, abs=1) and searched


def test_paths_follow_their_edges(spark, data_dir, monkeypatch):
    monkeypatch.setattr(routing, "TILE_M", 300.0)
    base = str(data_dir / "sf0.001")
    net = walking.walking_network(common.extract(spark, base))
    length = {(e.src_node, e.dst_node): e.length_mm for e in net.edges.orderBy(F.desc("length_mm")).collect()}
    reach = {(r.kind, r.id): r for r in walking.snap_points(spark, base).collect()}
    segments = {(s.way_id, s.pos): s for s in net.segments.collect()}
    routes = walking.route_paths(spark, base).collect()
    assert len(routes) > 20 and max(len(r.path) for r in routes) > 10
    for r in routes:
        ends = 0
        for kind, id_, node in (("stop", r.stop_id, r.path and r.path[0]), ("house", r.house_id, r.path and r.path[-1])):
            at = reach[kind, id_]
            segment = segments[at.way_id, at.pos]
            share = at.fraction if node == segment.a else 1 - at.fraction
            ends += share * segment.length_mm if r.path and node in (segment.a, segment.b) else 0
        if r.path:
            walked = sum(length[pair] for pair in zip(r.path, r.path[1:]))
            assert abs(walked + ends - 1000 * r.route_m) < 5, r
    some = spark.createDataFrame([(routes[0].stop_id, routes[0].house_id)], "stop_id long, house_id long")
    assert [r.path for r in walking.route_paths(spark, base, some).collect()] == [routes[0].path]


def test_only_streets_that_a_search_enters_are_unpacked():
    """A block's streets stay in arrays, so that a short walk doesn't cost more in a larger block."""
    size = 100_000
    line = np.arange(size, dtype=np.int64)
    arcs = {"src": line, "dst": line + 1, "weight": np.full(size, 7), "length": np.full(size, 5), "tile": line // 1000, "dst_tile": (line + 1) // 1000}
    streets = routing.Neighbourhood(arcs, lambda tile: tile < 90)
    assert list(streets.search([(10, -2, 0)], [(1, 13, 1, 1), (2, 14, 0, 0)])) == [(1, 13, 20, 16, [10, 11, 12, 13]), (2, 14, 26, 20, [10, 11, 12, 13, 14])]
    assert len(streets._leading) < 10
    assert list(streets.search([(89_990, 0, 0)], [(1, 90_005, 0, 0), (2, 89_995, 0, 0)], False)) == [(1, None, None, None, None), (2, 89_995, 35, 25, None)]


def test_waits_at_crossings_need_no_search_over_turns(spark, monkeypatch):
    """Prices that don't depend on the direction give the same routes on the streets as over turns."""
    m = Map()
    for i in range(5):
        line_way(m, 0, 400, 100) if not i else m.way([(100 * x, 100 * i) for x in range(5)])
        m.way([(100 * i, 100 * y) for y in range(5)])
    net = walking.materialise(build_network(m.extract(spark)))
    slow = lambda turns: turns.withColumn("penalty_ms", F.when(F.col("via") % 3 == 0, 45_000).otherwise(F.col("penalty_ms")))
    straight = lambda turns: turns.withColumn("penalty_ms", F.when(F.col("from_edge.way_id") != F.col("to_edge.way_id"), 9_000).otherwise(0))
    houses, stops = points(spark, "house_id", [(130, 210), (400, 290), (300, 400), (20, 100)]), points(spark, "stop_id", [(0, 30), (200, 200)])
    named = houses.select("house_id").crossJoin(stops.select("stop_id"))
    assert routing.crossing_waits(net, FootProfile(turn_hook=straight)) is None
    assert routing.crossing_waits(net, FootProfile(turn_hook=lambda turns: slow(turns).where("to_edge.pos != 2"))) is None

    def routes() -> list:
        made = walking.routed_pairs(houses, stops, net, pairs=named, profile=FootProfile(turn_hook=slow))
        return [(r.duration_s, r.route_m) for r in made.orderBy("stop_id", "house_id").collect()]

    with monkeypatch.context() as patch:
        patch.setattr(routing, "turn_graph", None)
        on_streets = routes()
    monkeypatch.setattr(routing, "crossing_waits", lambda net, profile: None)
    assert on_streets == routes() and any(seconds and seconds > 300 for seconds, _ in on_streets)


def test_stops_searched_side_by_side_match_searches_one_by_one(monkeypatch):
    """Costs, lengths and ways of many stops at once are those of a plain search for each, also in several groups."""
    rng = np.random.default_rng(5)
    size = 300
    src, dst = (np.concatenate(ends) for ends in zip((np.arange(size - 1), np.arange(1, size)), rng.integers(0, size, (2, 500))))
    arcs = {"src": src, "dst": dst, "weight": rng.integers(0, 90_000, len(src)), "length": rng.integers(1, 900, len(src)), "tile": src // 100, "dst_tile": dst // 100}
    leading = {}
    for a, b, weight, length in zip(*(arcs[c].tolist() for c in ("src", "dst", "weight", "length"))):
        leading.setdefault(a, []).append((b, weight, length, None))
    starts = {"source": np.arange(40), "vertex": rng.integers(0, size, 40), "weight": rng.integers(-5, 50, 40), "length": np.arange(40)}
    ends = {"source": np.repeat(np.arange(40), 6), "target": np.tile(np.arange(3), 80), "vertex": rng.integers(0, size, 240), "weight": np.arange(240), "length": np.arange(240)}
    best = {}
    for source, vertex, weight, length in zip(*(column.tolist() for column in starts.values())):
        asked = [row[1:] for row in zip(*(column.tolist() for column in ends.values())) if row[0] == source]
        for target, _, weight, length, _ in routing._search(leading, [(vertex, weight, length, None)], asked, float("inf"))[0]:
            best[source, target] = min(best.get((source, target), (weight, length)), (weight, length))

    def found(inside) -> dict:
        made = {}
        for *columns, _ in routing.Neighbourhood(arcs, inside).search_all(starts, ends):
            made |= {(source, target): (weight, length) if vertex >= 0 else None for source, target, vertex, weight, length in zip(*(c.tolist() for c in columns))}
        return made

    assert found(lambda tile: True) == best
    monkeypatch.setattr(routing, "LABELS_AT_ONCE", 7 * size)
    assert found(lambda tile: True) == best
    near = found(lambda tile: tile < 2)
    assert all(way is None or way == best[pair] for pair, way in near.items()) and {None} < set(near.values())
    assert all(pair in near for pair in best)
