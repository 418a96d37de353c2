"""Jobs for planning stops and paths: new stop sites, step-free access and distances within crop areas."""

from __future__ import annotations

import math
import random

import pytest

from footreach.operators.siting import greedy_cover
from footreach.plans import common, walking
from footreach.plans.registers import new_stop_sites, uncovered_houses
from tests.test_routing_cases import Map, line_way, points


@pytest.mark.parametrize("seed", [1, 2])
def test_sites_equal_a_plain_greedy_choice(spark, seed):
    rng = random.Random(seed)
    pairs = {(site, rng.randint(site // 3, site // 3 + 9)) for site in range(60) for _ in range(rng.randint(1, 9))}
    found = greedy_cover(spark.createDataFrame([*pairs, *list(pairs)[:9]], "site long, point long")).collect()
    served, expected = set(), {}
    while served != {point for _, point in pairs}:
        gains = {site: {p for s, p in pairs if s == site} - served for site, _ in pairs}
        best = min(gains, key=lambda site: (-len(gains[site]), site))
        expected[best] = len(gains[best])
        served |= gains[best]
    assert {r.site: r.n for r in found} == expected
    assert greedy_cover(spark.createDataFrame([], "site long, point long")).count() == 0


def test_new_sites_reach_uncovered_houses(spark, data_dir):
    base = str(data_dir / "sf0.001")
    sites = new_stop_sites(spark, base, 150.0).collect()
    assert 0 < sum(r.n_houses for r in sites) <= uncovered_houses(spark, base, 150.0).count() and min(r.n_houses for r in sites) >= 1


def test_step_free_profile_changes_routes(spark):
    """Steps, a turnstile and a signal on the way each cost or close it; the default walk is unchanged."""
    m = Map()
    m.way([(0, 0), (100, 0)], {"highway": "steps"})
    m.way([(0, 0), (0, 150), (100, 150), (100, 0)])
    m.node(300, 0, {"barrier": "turnstile", "access": "yes"})
    m.way([(100, 0), (300, 0), (400, 0)])
    m.node(0, -50, {"highway": "traffic_signals"})
    m.way([(0, 0), (0, -50), (0, -100)])
    m.way([(0, 0), (10, 0.5), (10, -100), (0, -100)])
    houses, stops = points(spark, "house_id", [(100, 0), (400, 0), (0, -100)]), points(spark, "stop_id", [(0, 0)])
    found = walking.compared_distances(m.extract(spark), houses, stops, walking.step_free_profile()).orderBy("house_id").collect()
    assert [r.default_m for r in found] == pytest.approx([100, 400, 100], abs=1)
    assert [r.custom_m for r in found] == pytest.approx([400, math.inf, 120.5], abs=1)


def test_areas_are_searched_apart(spark, data_dir):
    """One pass over all areas gives each the distances that a run on its own network gives."""
    base = str(data_dir / "sf0.001")
    found = {(r.area_id, r.house_id): r.min_distance for r in walking.area_walking_distances(spark, base).collect()}
    assert found and any(d < math.inf for d in found.values())
    sizes: dict[str, int] = {}
    for (area, _), d in found.items():
        sizes[area] = sizes.get(area, 0) + (d < math.inf)
    area = max(sizes, key=lambda name: (sizes[name], name))
    alone = {r.house_id: r.min_distance for r in walking.save_network_job(spark, base, area).collect()}
    assert {h: d for (a, h), d in found.items() if a == area} == pytest.approx(alone)
