"""Operators against brute force, round trips and small made-up tables with odd rows."""

from __future__ import annotations

import json
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from footreach.functions.geo import albers_lonlat, albers_xy, round_half_away
from footreach.operators.clustering import rank_within
from footreach.operators.components import connected_components
from footreach.operators.responses import validate_responses
from footreach.plans import common
from footreach.plans.walking import load_network, networks_by_area, save_network, walking_network
from footreach.operators.snapping import snap_points
from footreach.sources import read_table, write_lines_geojson
from footreach.sources import schemas


def test_projection_known_values(spark):
    rows = [(105.0, 0.0, 18500000.000, 0.000), (105.0, 52.0, 18500000.000, 5207909.784),
            (83.0, 55.0, 17121823.870, 5767614.683), (-175.0, 66.0, 21364995.449, 8685119.772)]
    df = spark.createDataFrame(rows, "lon double, lat double, ex double, ey double")
    x, y = albers_xy(F.col("lon"), F.col("lat"))
    back_lon, back_lat = albers_lonlat(x, y)
    for r in df.select("*", x.alias("x"), y.alias("y"), back_lon.alias("bl"), back_lat.alias("bt")).collect():
        assert abs(r["x"] - r["ex"]) < 0.01 and abs(r["y"] - r["ey"]) < 0.01
        assert abs(r["bt"] - r["lat"]) < 1e-7
        assert abs(((r["bl"] - r["lon"] + 180) % 360) - 180) < 1e-7


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(80.024805,), (-80.024805,), (80.0248049,), (0.000015,)], "v double")
    got = [r[0] for r in df.select(round_half_away(F.col("v"))).collect()]
    assert got == [80.02481, -80.02481, 80.0248, 0.00002]


def test_components_against_union_find(spark):
    rng = np.random.default_rng(7)
    n = 300
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(260, 2))]
    edges += [(5, 5), (7, 8), (8, 7)]  # a self-loop and a repeated edge in both directions
    parent = list(range(n))

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for v in range(n):
        expected.setdefault(find(v), []).append(v)
    want = {v: min(group) for group in expected.values() for v in group}
    verts = spark.createDataFrame([(v,) for v in range(n)], "node_id long")
    e = spark.createDataFrame(edges, "a long, b long")
    got = {r["node_id"]: r["component_id"] for r in connected_components(verts, e).collect()}
    assert got == want


def test_rank_within_matches_row_number(spark):
    rows = [(g, i) for g in range(3) for i in ([5, 1, 9000, 4097, 4096, 12] if g else [3])]
    df = spark.createDataFrame(rows, "g long, id long")
    got = {(r["g"], r["id"]): r["rank"] for r in rank_within(df, "g", "id", bucket=4096).collect()}
    for g in range(3):
        ids = sorted(i for gg, i in rows if gg == g)
        for k, i in enumerate(ids, start=1):
            assert got[(g, i)] == k


def test_snap_points_against_brute_force(spark, data_dir):
    base = str(data_dir / "sf0.001")
    net = walking_network(common.extract(spark, base))
    pts = common.houses_xy(spark, base).select("house_id", "lon", "lat")
    got = {r["house_id"]: r for r in snap_points(net, pts, "house_id").collect()}
    segs = net.segments.where("snappable").select("way_id", "pos", "ax", "ay", "bx", "by").toPandas()
    q = pts.select("house_id", round_half_away(F.col("lon")).alias("lon"), round_half_away(F.col("lat")).alias("lat"))
    px, py = albers_xy(F.col("lon"), F.col("lat"))
    for r in q.select("house_id", px.alias("x"), py.alias("y")).collect():
        vx, vy = segs.bx - segs.ax, segs.by - segs.ay
        l2 = vx * vx + vy * vy
        t = np.where(l2 > 0, np.clip(((r["x"] - segs.ax) * vx + (r["y"] - segs.ay) * vy) / np.where(l2 > 0, l2, 1), 0, 1), 0)
        d = np.hypot(r["x"] - (segs.ax + t * vx), r["y"] - (segs.ay + t * vy))
        dmm = np.floor(d * 1000 + 0.5)
        order = np.lexsort((segs.pos, segs.way_id, dmm))
        best = segs.iloc[order[0]]
        g = got[r["house_id"]]
        assert (g["way_id"], g["pos"]) == (best.way_id, best.pos)
        assert g["snap_m"] >= 0 and math.isfinite(g["snap_m"])


def test_network_round_trip_by_area(spark, data_dir):
    base = str(data_dir / "sf0.001")
    areas = common.areas(spark, base).select("area_id", "rings")
    net = networks_by_area(common.extract(spark, base), areas)
    path = tempfile.mkdtemp(prefix="footreach-net-") + "/net"
    save_network(net, path)
    for area in ["lshape_003", "holed_003"]:
        back = load_network(spark, path, area)
        cols = ["way_id", "pos", "va", "vb", "length_mm", "weight_ms"]
        want = sorted(tuple(r) for r in net.segments.where(F.col("area_id") == area).select(*cols).collect())
        assert sorted(tuple(r) for r in back.segments.select(*cols).collect()) == want
        assert back.edges.count() == net.edges.where(F.col("area_id") == area).count()


def test_geojson_lines_round_trip(spark):
    df = spark.createDataFrame(
        [(1, 2, 10.5, [(83.0, 55.0), (83.001, 55.001)]), (3, 4, None, None)],
        "stop_id long, house_id long, distance double, line array<struct<lon:double,lat:double>>",
    )
    path = tempfile.mkdtemp(prefix="footreach-geojson-") + "/lines"
    write_lines_geojson(df, path)
    feats = [json.loads(r[0]) for r in spark.read.text(path).collect()]
    assert len(feats) == 1
    assert feats[0]["geometry"]["coordinates"] == [[83.0, 55.0], [83.001, 55.001]]
    assert feats[0]["properties"] == {"stop_id": 1, "house_id": 2, "distance": 10.5}


def test_reader_fixes_required_types_and_rejects_missing(spark):
    # Made-up register rows with a mistyped id and coordinate column.
    path = tempfile.mkdtemp(prefix="footreach-read-") + "/houses"
    spark.createDataFrame([(1, "80.1", 53.5, "x")], "house_id int, lon string, lat double, note string").write.parquet(path)
    df = read_table(spark, path, schemas.HOUSES)
    assert df.columns == ["house_id", "lon", "lat", "note"]
    assert dict(df.dtypes)["house_id"] == "bigint" and dict(df.dtypes)["lon"] == "double"
    bad = tempfile.mkdtemp(prefix="footreach-read-") + "/stops"
    spark.createDataFrame([(1, 80.1)], "stop_id long, lon double").write.parquet(bad)
    with pytest.raises(ValueError):
        read_table(spark, bad, schemas.STOPS)


def test_response_reasons_on_made_up_rows(spark):
    # Made-up log rows: one per failure kind, plus a good one and a repeat of it.
    good = '{"code":"Ok","distances":[[1.5,null]],"sources":[{"distance":1}],"destinations":[{"distance":2},{"distance":3}]}'
    rows = [
        (1, 1, 1, None, [10], [20, 21], None),
        (2, 1, 2, 502, [10], [20, 21], "<html>Bad Gateway</html>"),
        (3, 1, 3, 200, [10], [20, 21], '{"code":"Ok","distances":[[1.5'),
        (4, 1, 4, 200, [10], [20, 21], '{"code":"NoTable"}'),
        (5, 1, 5, 200, [10], [20, 21], '{"code":"Ok","distances":[[1.5]],"sources":[{"distance":1}],"destinations":[{"distance":2},{"distance":3}]}'),
        (6, 1, 6, 200, [10], [20, 21], good),
        (6, 1, 6, 200, [10], [20, 21], good),
    ]
    df = spark.createDataFrame(
        [(r, b, a, None, None, s, st, h, body) for r, b, a, s, st, h, body in rows], schemas.ROUTER_RESPONSES
    )
    got = {r["request_id"]: r["reason"] for r in validate_responses(df).collect()}
    assert got == {1: "no_response", 2: "http_error", 3: "bad_json", 4: "bad_code", 5: "bad_shape", 6: None}


def test_search_proves_unreachable_pocket_and_defers_the_rest():
    import pandas as pd

    from footreach.operators.routing import search_stop

    # Made-up neighbourhood: a two-way street 1-2 leaving the radius at 3, a one-way
    # pocket 4->5 nothing enters, and vertex 6 entered only from outside.
    edges = pd.DataFrame(
        [
            (1, 2, 72000, 100000, False, True, True),
            (2, 1, 72000, 100000, False, True, True),
            (2, 3, 72000, 100000, False, True, False),
            (3, 2, 72000, 100000, False, False, True),
            (4, 5, 7200, 10000, False, True, True),
            (3, 6, 7200, 10000, False, False, True),
            (6, 7, 7200, 10000, False, True, True),
        ],
        columns=["src", "dst", "weight_ms", "length_mm", "src_signal", "src_in", "dst_in"],
    )
    base = dict(
        stop_id=1, s_way_id=1, s_pos=0, s_va=1, s_vb=2, s_fraction=0.5, s_length_mm=100000, s_weight_ms=72000,
        s_fwd=True, s_bwd=True, s_a_in=True, s_b_in=True, h_pos=0, h_fraction=0.5, h_length_mm=10000,
        h_weight_ms=7200, h_fwd=True, h_bwd=False, h_a_signal=False, h_b_signal=False, h_a_in=True, h_b_in=True,
    )
    targets = pd.DataFrame(
        [
            {**base, "house_id": 10, "h_way_id": 2, "h_va": 4, "h_vb": 5},
            {**base, "house_id": 11, "h_way_id": 3, "h_va": 6, "h_vb": 7},
            {**base, "house_id": 12, "h_way_id": 1, "h_va": 1, "h_vb": 2, "h_fraction": 0.75, "h_length_mm": 100000, "h_weight_ms": 72000},
        ]
    )
    out = search_stop(edges, targets, 2000, False).set_index("house_id")
    assert out.loc[10, "resolved"] and pd.isna(out.loc[10, "weight_ms"])
    assert not out.loc[11, "resolved"]
    assert out.loc[12, "resolved"] and out.loc[12, "length_mm"] == 25000


def test_approximate_summaries_within_their_error_bounds(spark, data_dir):
    from footreach.plans import responses as jobs

    base = str(data_dir / "sf0.01")
    exact = sorted(
        r["min_distance"]
        for r in jobs.distance_from_responses(spark, base).collect()
        if not math.isinf(r["min_distance"])
    )
    q = jobs.approx_distance_quantiles(spark, base).collect()[0]
    n = len(exact)
    assert q["n"] == n
    for p, v in ((0.5, q["q50"]), (0.9, q["q90"]), (0.99, q["q99"])):
        lo = sum(1 for x in exact if x < v)
        hi = sum(1 for x in exact if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    pairs = jobs.pair_distances(spark, base)
    houses = pairs.where(F.col("distance").isNotNull()).select("house_id").distinct().count()
    stops = pairs.select("stop_id").distinct().count()
    est = jobs.approx_reach_counts(spark, base).collect()[0]
    assert abs(est["houses_reached"] - houses) <= 0.05 * houses
    assert abs(est["stops_used"] - stops) <= 0.05 * stops


def test_route_paths_follow_edges(spark, data_dir):
    from footreach.plans.walking import build_edges, route_paths

    base = str(data_dir / "sf0.001")
    edges = {(r["src_node"], r["dst_node"]) for r in build_edges(spark, base).collect()}
    paths = route_paths(spark, base).collect()
    assert paths
    for r in paths:
        p = r["path"] or []
        assert all((a, b) in edges for a, b in zip(p, p[1:]))
        assert r["route_m"] >= 0 and r["distance"] >= r["route_m"]


def test_areas_geojson_round_trip(spark, data_dir):
    from footreach.sources import read_areas, read_areas_geojson

    areas = read_areas(spark, str(data_dir / "sf0.001" / "areas.parquet")).collect()
    features = []
    for r in areas:
        rings = [[[p["lon"], p["lat"]] for p in ring] for ring in r["rings"]]
        geometry = {"type": "Polygon", "coordinates": rings}
        if len(rings) == 2 and r["area_id"].startswith("two_parts"):
            geometry = {"type": "MultiPolygon", "coordinates": [[rings[0]], [rings[1]]]}
        features.append({"type": "Feature", "properties": {"area_id": r["area_id"], "name": r["name"]}, "geometry": geometry})
    path = tempfile.mkdtemp(prefix="footreach-geojson-") + "/areas.geojson"
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=1)
    back = {r["area_id"]: r for r in read_areas_geojson(spark, path).collect()}
    assert set(back) == {r["area_id"] for r in areas}
    for r in areas:
        got = [[(p["lon"], p["lat"]) for p in ring] for ring in back[r["area_id"]]["rings"]]
        want = [[(p["lon"], p["lat"]) for p in ring] for ring in r["rings"]]
        assert got == want and back[r["area_id"]]["name"] == r["name"]


def test_normalize_crs_round_trips_and_refuses_unknown(spark):
    from footreach.functions import normalize_crs

    pts = spark.createDataFrame([(1, 83.0, 55.0), (2, 80.1234567, 53.5)], "id long, lon double, lat double")
    xy = normalize_crs(pts)
    back = normalize_crs(xy.select("id", "x", "y"), "albers").collect()
    want = {r["id"]: r for r in pts.collect()}
    for r in back:
        assert abs(r["lon"] - want[r["id"]]["lon"]) < 1e-7 and abs(r["lat"] - want[r["id"]]["lat"]) < 1e-7
    planar = normalize_crs(spark.createDataFrame([(1, 10.0, 20.0)], "id long, x double, y double"), "planar").collect()[0]
    assert (planar["x"], planar["y"], planar["lon"]) == (10.0, 20.0, None)
    with pytest.raises(ValueError):
        normalize_crs(pts, "EPSG:3857")


def test_merge_partials_equals_overall_minimum(spark, data_dir):
    from footreach.operators.responses import merge_partials, min_per_house
    from footreach.plans import responses as jobs

    pairs = jobs.pair_distances(spark, str(data_dir / "sf0.01"))
    parts = [min_per_house(pairs.where(F.col("batch_id") % 3 == k)) for k in range(3)]
    merged = {r["house_id"]: r["distance"] for r in merge_partials(*parts).collect()}
    whole = {r["house_id"]: r["distance"] for r in min_per_house(pairs).collect()}
    assert merged == whole


def test_networks_by_area_match_one_area_at_a_time(spark, data_dir):
    from footreach.operators.network import build_network
    from footreach.plans.extract import cropped_filtered_extract

    base = str(data_dir / "sf0.01")
    areas = common.areas(spark, base).select("area_id", "rings")
    together = networks_by_area(common.extract(spark, base), areas)
    cols = ["way_id", "pos", "va", "vb", "length_mm", "fwd", "bwd"]
    for area in ["lshape_003", "holed_008", "two_parts", "open_ring"]:
        alone = build_network(cropped_filtered_extract(spark, base, area))
        want = sorted(tuple(r) for r in alone.segments.select(*cols).collect())
        got = sorted(tuple(r) for r in together.segments.where(F.col("area_id") == area).select(*cols).collect())
        assert got == want, area


def test_turn_penalties_pair_every_in_edge_with_every_out_edge(spark, data_dir):
    from collections import Counter

    from footreach.operators.network import turn_penalties

    base = str(data_dir / "sf0.001")
    net = walking_network(common.extract(spark, base))
    edges = net.edges.select("src", "dst", "way_id", "pos", "forward", "src_signal").collect()
    indeg = Counter(e["dst"] for e in edges)
    outdeg = Counter(e["src"] for e in edges)
    signal = {e["src"] for e in edges if e["src_signal"]}
    turns = turn_penalties(net).collect()
    assert len(turns) == sum(indeg[v] * outdeg[v] for v in indeg)
    for t in turns:
        f, g = t["from_edge"], t["to_edge"]
        u_turn = (f["way_id"], f["pos"]) == (g["way_id"], g["pos"]) and f["forward"] != g["forward"]
        assert t["is_u_turn"] == u_turn
        assert t["penalty_ms"] == (2000 if (t["via"] in signal or u_turn) else 0)


def test_apply_profile_swaps_rules_as_a_unit(spark, data_dir):
    from footreach.operators.profile import FootProfile
    from footreach.plans.profile import apply_profile

    base = str(data_dir / "sf0.01")
    ways = {r["way_id"]: r["tags"] for r in common.extract(spark, base).ways.select("way_id", "tags").collect()}
    default = {r["way_id"]: r for r in apply_profile(spark, base, FootProfile()).collect()}
    variant = {r["way_id"]: r for r in apply_profile(spark, base).collect()}
    cycleways = {w for w, t in ways.items() if t.get("highway") == "cycleway" and not any(k in t for k in ("foot", "access"))}
    assert cycleways and cycleways.isdisjoint(default) and cycleways <= set(variant)
    for w in cycleways:
        assert variant[w]["rated"] and variant[w]["weight_per_m"] == 2.0
    for w, r in default.items():
        assert not r["rated"] and abs(r["weight_per_m"] - 3.6 / r["speed_kmh"]) < 1e-12
