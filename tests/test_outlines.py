"""Dissolved cluster outlines against strips of the union, measured polygon by polygon."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from footreach.operators.outlines import cluster_outlines

DIST, CORNERS = 100.0, 16
RING = [(DIST * math.cos(2 * math.pi * k / CORNERS), DIST * math.sin(2 * math.pi * k / CORNERS)) for k in range(CORNERS + 1)]
SIDE = (RING[1][0] - RING[0][0], RING[1][1] - RING[0][1])


def spans(ring, x):
    """Heights at which the vertical line at ``x`` crosses a ring."""
    return sorted(a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]) for a, b in zip(ring, ring[1:]) if (a[0] <= x) != (b[0] <= x))


def merged(stops, x):
    """Where the vertical line at ``x`` runs inside some stop's polygon."""
    out = []
    for low, high in sorted(tuple(s) for px, py in stops if len(s := spans([(px + a, py + b) for a, b in RING], x)) == 2):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return [v for span in out for v in span if span[1] - span[0] > 1e-6]


def spread(seed, n, size):
    rng = random.Random(seed)
    return [(rng.uniform(0, size), rng.uniform(0, size)) for _ in range(n)]


CASES = {
    "one": [(5.0, 7.0)],
    "same place twice": [(5.0, 7.0), (5.0, 7.0)],
    "shared sides": [(0.0, 0.0), (0.4 * SIDE[0], 0.4 * SIDE[1]), (50.0, 0.0), (100.0, 0.0), (0.0, 50.0)],
    "hole": [(180 * math.cos(k * math.pi / 4), 180 * math.sin(k * math.pi / 4)) for k in range(8)],
    "dense": spread(1, 60, 400.0),
    "loose": spread(2, 40, 1500.0),
}


@pytest.fixture(scope="module")
def outlines(spark):
    rows = [(100 * c + i, 100 * c, 10_000.0 * c + x, y) for c, stops in enumerate(CASES.values()) for i, (x, y) in enumerate(stops)]
    stops = spark.createDataFrame(rows, "stop_id bigint, cluster_id bigint, x double, y double")
    found = cluster_outlines(stops.select("stop_id", "cluster_id"), stops.drop("cluster_id"), DIST).collect()
    assert len(found) == len(CASES)
    return {r.cluster_id // 100: r for r in found}


@pytest.mark.parametrize("case", CASES)
def test_outline_is_the_union(outlines, case):
    number, stops = list(CASES).index(case), CASES[case]
    row = outlines[number]
    rings = [[(p.x - 10_000.0 * number, p.y) for p in ring] for ring in row.rings]
    assert all(ring[0] == ring[-1] for ring in rings)
    xs = np.arange(min(x for x, _ in stops) - DIST, max(x for x, _ in stops) + DIST, 0.5) + 0.2513
    area = 0.0
    for x in xs:
        want, got = merged(stops, x), sorted(v for ring in rings for v in spans(ring, x))
        assert np.allclose(got, want, atol=1e-5) if len(got) == len(want) else False
        area += 0.5 * (sum(want[1::2]) - sum(want[::2]))
    assert row.area_m2 == pytest.approx(area, rel=2e-3)
    assert row.perimeter_m == pytest.approx(sum(math.dist(a, b) for ring in rings for a, b in zip(ring, ring[1:])), abs=1e-3)


def test_single_stop_and_hole(outlines):
    assert len(outlines[0].rings) == 1 and len(outlines[0].rings[0]) == CORNERS + 1
    assert outlines[1].area_m2 == pytest.approx(outlines[0].area_m2)
    assert len(outlines[3].rings) == 2
