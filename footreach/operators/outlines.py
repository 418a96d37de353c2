"""The dissolved outline of stop clusters: the boundary of the union of equal polygons round their stops.

Every side of a stop's polygon is cut where polygons of nearby stops cover it. What is left over all stops is
the boundary of the union, so each stop needs only its neighbours. Holes need no care of their own: their sides
run clockwise, which takes their area off. Only the finished boundary of a cluster meets in one place, since it
makes up that cluster's row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.operators.spatial import self_radius_pairs

#: Metres below which two places are one.
SAME_PLACE = 1e-6

OUTLINES = "cluster_id bigint, area_m2 double, perimeter_m double, rings array<array<struct<x:double,y:double>>>"


def open_sides(x: float, y: float, near: np.ndarray, dist: float, corners: int) -> np.ndarray:
    """Rows (x0, y0, x1, y1): parts of the sides of the polygon at (x, y) that no polygon at ``near`` covers.

    Where two polygons have a side in common, the one further left, then further down, keeps it; where they only
    touch from outside, neither does.
    """
    turn = 2 * math.pi / corners
    angles = np.arange(corners) * turn
    ring = np.stack([x + dist * np.cos(angles), y + dist * np.sin(angles)], axis=1)
    start, step = ring, np.roll(ring, -1, axis=0) - ring
    if not len(near):
        return np.hstack([start, np.roll(ring, -1, axis=0)])
    normals = np.stack([np.cos(angles + turn / 2), np.sin(angles + turn / 2)], axis=1)
    # How far each side's start lies outside each side of each neighbour, and how that changes along the side.
    outside = np.einsum("snk,jk->snj", start[:, None, :] - near[None, :, :], normals) - dist * math.cos(turn / 2)
    change = np.broadcast_to((step @ normals.T)[:, None, :], outside.shape)
    level = np.abs(change) < SAME_PLACE
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = -outside / change
    low = np.where(~level & (change < 0), cross, 0.0).max(axis=2).clip(0, 1)
    high = np.where(~level & (change > 0), cross, 1.0).min(axis=2).clip(0, 1)
    first = (near[:, 0] < x) | ((near[:, 0] == x) & (near[:, 1] < y))
    own = np.eye(corners, dtype=bool)[:, None, :]
    limit = np.where(own & ~first[None, :, None], -SAME_PLACE, SAME_PLACE)
    covered = (~level | (outside <= limit)).all(axis=2) & (high > low)
    parts = []
    for side in range(corners):
        reached = 0.0
        for a, b in [*sorted(zip(low[side][covered[side]], high[side][covered[side]])), (1.0, 1.0)]:
            if (a - reached) * np.hypot(*step[side]) > SAME_PLACE:
                parts.append(np.concatenate([start[side] + reached * step[side], start[side] + a * step[side]]))
            reached = max(reached, b)
    return np.array(parts).reshape(-1, 4)


def _places(values: np.ndarray) -> np.ndarray:
    """Numbers for coordinates, equal for those that are the same but for rounding."""
    order = np.argsort(values)
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) > 2 * SAME_PLACE)
    return numbers


def join_rings(sides: np.ndarray) -> list[np.ndarray]:
    """Closed rings from sides that each begin where another one ends."""
    n = len(sides)
    places = list(zip(_places(np.concatenate([sides[:, 0], sides[:, 2]])).tolist(), _places(np.concatenate([sides[:, 1], sides[:, 3]])).tolist()))
    leaving: dict[tuple[int, int], list[int]] = {}
    for i in range(n):
        leaving.setdefault(places[i], []).append(i)
    rings, used = [], np.zeros(n, bool)
    for i in range(n):
        if used[i]:
            continue
        ring, at = [], i
        while at is not None:
            used[at] = True
            ring.append(at)
            leaving[places[at]].remove(at)
            onward = leaving.get(places[n + at]) if places[n + at] != places[i] else None
            at = onward[-1] if onward else None
        points = sides[ring, :2]
        rings.append(np.vstack([points, points[:1]]))
    return rings


def _outline(sides: pa.Table) -> pa.Table:
    found = np.stack([sides[c].to_numpy() for c in ("x0", "y0", "x1", "y1")], axis=1)
    x0, y0, x1, y1 = (found - np.tile(found[0, :2], 2)).T
    rings = join_rings(found)
    corners = np.concatenate(rings)
    points = pa.StructArray.from_arrays([pa.array(corners[:, k]) for k in (0, 1)], ["x", "y"])
    lines = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rings)]), pa.int32()), points)
    columns = [
        sides["cluster_id"].combine_chunks()[:1],
        pa.array([float((x0 * y1 - x1 * y0).sum() / 2)]),
        pa.array([float(np.hypot(x1 - x0, y1 - y0).sum())]),
        pa.ListArray.from_arrays(pa.array([0, len(rings)], pa.int32()), lines),
    ]
    return pa.table(columns, names=["cluster_id", "area_m2", "perimeter_m", "rings"])


def cluster_outlines(clusters: DataFrame, stops_xy: DataFrame, dist: float, resolution: int = 4) -> DataFrame:
    """Per cluster the union of its stops' polygons, which have ``4 * resolution`` corners at ``dist``.

    ``clusters`` has (stop_id, cluster_id). ``rings`` are closed; a point is in the union when it is inside them
    by the even-odd rule. Stops at the same place count once.
    """
    places = stops_xy.groupBy("x", "y").agg(F.min("stop_id").alias("stop_id"))
    pairs = self_radius_pairs(places, 2 * dist).select("a", "b")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    other = places.select(F.col("stop_id").alias("b"), F.struct("x", "y").alias("place"))
    near = both.join(other, "b").groupBy(F.col("a").alias("stop_id")).agg(F.collect_list("place").alias("near"))

    @F.udf("array<struct<x0:double,y0:double,x1:double,y1:double>>", useArrow=True)
    def sides(x, y, near):
        others = np.array([(p["x"], p["y"]) for p in near or []], float).reshape(-1, 2)
        return [tuple(map(float, s)) for s in open_sides(x, y, others, dist, 4 * resolution)]

    left = places.join(near, "stop_id", "left").join(clusters, "stop_id").select("cluster_id", F.explode(sides("x", "y", "near")).alias("s"))
    return left.select("cluster_id", "s.*").groupBy("cluster_id").applyInArrow(_outline, OUTLINES)
