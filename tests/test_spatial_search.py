"""Nearest items and polygon membership on points made up for the test, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from footreach.operators import components, snapping
from footreach.operators.nearest import nearest_candidates
from footreach.operators.spatial import nearest_neighbour, polygon_cells, polygon_join


def _table(spark, name, xy):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(xy)], f"{name} long, x double, y double")


def test_nearest_at_any_distance_joins_few_pairs(spark):
    rng = np.random.default_rng(5)
    towns = rng.uniform(-400_000, 400_000, (12, 2))
    targets = (towns[:, None] + rng.normal(0, 2_000, (12, 100, 2))).reshape(-1, 2)
    points = rng.uniform(-500_000, 500_000, (400, 2))
    found = {r.house_id: r.stop_id for r in nearest_neighbour(_table(spark, "house_id", points), _table(spark, "stop_id", targets)).collect()}
    gaps = np.hypot(*(points[:, None] - targets[None]).transpose(2, 0, 1))
    assert found == dict(enumerate(gaps.argmin(axis=1).tolist()))

    extent = _table(spark, "stop_id", targets).selectExpr("stop_id", "x x0", "y y0", "x x1", "y y1")
    pairs = nearest_candidates(_table(spark, "house_id", points).selectExpr("house_id", "x px", "y py"), extent, ["house_id"], 500.0)
    assert len(points) <= pairs.count() < 12 * len(points)


def test_no_targets_and_ties(spark):
    points = _table(spark, "house_id", [(0, 0), (9_000, 0)])
    assert [(r.stop_id, r.dist_m) for r in nearest_neighbour(points, _table(spark, "stop_id", [])).collect()] == [(None, None)] * 2
    tied = _table(spark, "stop_id", [(9_000, 5_000), (9_000, -5_000), (9_000, 5_000)])
    assert {r.stop_id for r in nearest_neighbour(points, tied).collect()} == {0}


def test_large_and_small_polygons(spark):
    angle = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    radius = 6 + np.cos(7 * angle)
    country = [(float(80 + r * np.cos(a)), float(50 + r * np.sin(a))) for r, a in zip(radius, angle)]
    lake = [(79.0, 49.0), (81.0, 49.0), (81.0, 51.0), (79.0, 51.0)]
    square = [(80.0, 50.0), (80.02, 50.0), (80.02, 50.02), (80.0, 50.02)]
    areas = spark.createDataFrame(
        [("country", [country, lake]), ("square", [square]), ("nothing", None)], "area_id string, rings array<array<struct<lon:double,lat:double>>>"
    )
    rng = np.random.default_rng(6)
    xy = np.concatenate([rng.uniform((72, 42), (88, 58), (3000, 2)), rng.uniform((79.99, 49.99), (80.03, 50.03), (500, 2)), [(80.0, 50.0), (80.02, 50.01)]])
    points = _table(spark, "house_id", xy).selectExpr("house_id", "x lon", "y lat")

    def inside(ring, x, y):
        held = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                held = not held
        return held

    expected = {("country", i) for i, (x, y) in enumerate(xy) if inside(country, x, y) != inside(lake, x, y)}
    expected |= {("square", i) for i, (x, y) in enumerate(xy) if inside(square, x, y)} | {("square", len(xy) - 2), ("square", len(xy) - 1)}
    assert {tuple(r) for r in polygon_join(areas, points).collect()} == expected
    cells = polygon_cells(areas, "area_id", 0.01)
    inner = cells.where(F.col("_edges").isNull()).count()
    assert 5000 > inner > cells.count() - inner


def test_points_meet_their_segments_in_one_task(spark, monkeypatch):
    """Each point is searched once among the segments near its tile, also where a tile is dealt to several tasks."""
    monkeypatch.setattr(snapping, "POINTS_PER_TASK", 50)
    monkeypatch.setattr(snapping, "PAIRS_AT_ONCE", 300)
    rng = np.random.default_rng(8)
    start = rng.uniform(-3_000, 3_000, (600, 2))
    end = start + rng.normal(0, 150, (600, 2))
    end[:5] += 2_500
    # Copies of a segment under later ids: the smallest id wins.
    start, end = np.concatenate([start, start[:50]]), np.concatenate([end, end[:50]])
    carried = {c: 0 for c in snapping._CARRIED} | {"fwd": True, "bwd": True}
    rows = [(i, *map(float, (*a, *b))) for i, (a, b) in enumerate(zip(start, end))]
    segs = spark.createDataFrame(rows, "way_id long, ax double, ay double, bx double, by double")
    segs = segs.withColumns({c: F.lit(v) for c, v in carried.items() if c not in segs.columns})
    xy = np.concatenate([rng.uniform(-3_500, 3_500, (400, 2)), [(90_000.0, 5.0)]])
    points = _table(spark, "house_id", xy).selectExpr("house_id", "0D plon", "0D plat", "x px", "y py")
    found = {r.house_id: r for r in snapping._within(points, segs, ["house_id"], 100.0).collect()}

    v = end - start
    share = np.clip(((xy[:, None] - start) * v).sum(axis=2) / (v * v).sum(axis=1), 0, 1)
    gaps = np.hypot(*(xy[:, None] - start - share[..., None] * v).transpose(2, 0, 1))
    nearest = np.floor(gaps * 1000 + 0.5).argmin(axis=1)
    assert len(found) == len(xy)
    near = [i for i in range(len(xy)) if gaps[i, nearest[i]] <= 100]
    assert 100 < len(near) < len(xy) and {i: r.way_id for i, r in found.items() if r.way_id is not None} == {i: nearest[i] for i in near}
    assert all(abs(found[i].plane_m - gaps[i, nearest[i]]) < 1e-6 for i in near)


def test_only_edges_between_regions_are_joined_in_rounds(spark, monkeypatch):
    """A street grid of many regions: pieces within a region never reach the rounds over the whole graph."""
    side, joined = 60, []
    rng = np.random.default_rng(9)
    edges = [(x * side + y, x * side + y + step) for x in range(side - 1) for y in range(side - 1) for step in (1, side) if rng.random() < 0.6]
    stars = components.component_stars
    monkeypatch.setattr(components, "component_stars", lambda e, *ends: joined.append(e.count()) or stars(e, *ends))
    graph = spark.createDataFrame(edges, "a long, b long")
    region = [F.struct(F.floor(F.col(v) / (20 * side)), F.floor(F.col(v) % side / 20)) for v in "ab"]
    found = {r.node: r.component_id for r in components.placed_components(graph, ("a", region[0]), ("b", region[1]), "node").collect()}
    nodes, low = components.local_components(*np.array(edges).T)
    assert found == dict(zip(nodes.tolist(), low.tolist()))
    assert 0 < joined[0] < len(edges) / 10


def test_segments_bring_columns_of_their_nodes_along(spark):
    """What is known of the nodes comes with the segments' positions, without another join for each end."""
    from footreach.operators.osm import way_segments

    nodes = spark.createDataFrame([(1, 8.0, 50.0, True), (2, 8.1, 50.0, None)], "node_id long, lon double, lat double, signal boolean")
    ways = spark.createDataFrame([(7, [1, 2, 1])], "way_id long, node_ids array<long>")
    made = way_segments(ways, nodes, of_nodes=("signal",)).orderBy("pos").select("a", "b", "a_signal", "b_signal").collect()
    assert [tuple(row) for row in made] == [(1, 2, True, None), (2, 1, None, True)]
