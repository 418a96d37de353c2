"""Attach points to the nearest snappable walking segment.

Points are rounded to five decimals (as they would be sent to a router) and
projected to the plane. The plane is cut into square tiles: a task takes a
tile's points, with all segments that come near the tile, and returns one
segment for each point. Ties break on (distance in mm, way_id, pos). The gap
``snap_m`` is measured by haversine from the rounded point to the snapped
position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.geo import DEFAULT_ALBERS, AlbersParams, albers_xy, haversine_m, round_half_away
from footreach.operators.nearest import nearest_candidates
from footreach.operators.network import Network
from footreach.session import cut_lineage

# Segment columns a snapped point carries, for routing from or to it.
SNAP_SEGMENT_COLS = [
    "way_id", "pos", "va", "vb", "length_mm", "weight_ms", "fwd", "bwd", "a_signal", "b_signal",
    "ax", "ay", "bx", "by",
]

#: Search radii along the side of a tile.
TILE_RADII = 20

#: Points of a tile that one task takes; a tile with more is searched in several tasks.
POINTS_PER_TASK = 200_000

#: Pairs of a point and a segment that a task compares at once.
PAIRS_AT_ONCE = 1_000_000

_POINT_COLS = ["plon", "plat", "px", "py"]
_CARRIED = [*SNAP_SEGMENT_COLS, "a_lon", "a_lat", "b_lon", "b_lat"]
_KEEP = [*_POINT_COLS, "plane_m", "fraction", *_CARRIED]


def _best_of(found: DataFrame, keys: list[str]) -> DataFrame:
    """Per point, the closest of the segments ``found`` for it; ties on (distance in mm, way_id, pos)."""
    best = found.groupBy(*keys).agg(
        F.min(F.struct("_dmm", "way_id", "pos", *[c for c in _KEEP if c not in ("way_id", "pos")])).alias("_b")
    )
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in _KEEP])


def _nearest(cand: DataFrame, keys: list[str]) -> DataFrame:
    """Per point, the closest candidate segment."""
    vx, vy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    l2 = vx * vx + vy * vy
    t = F.when(
        l2 > 0,
        F.least(F.greatest(((F.col("px") - F.col("ax")) * vx + (F.col("py") - F.col("ay")) * vy) / l2, F.lit(0.0)), F.lit(1.0)),
    ).otherwise(F.lit(0.0))
    cand = cand.withColumn("fraction", t)
    qx = F.col("ax") + F.col("fraction") * vx
    qy = F.col("ay") + F.col("fraction") * vy
    d = F.sqrt(F.pow(F.col("px") - qx, 2) + F.pow(F.col("py") - qy, 2))
    return _best_of(cand.withColumn("plane_m", d).withColumn("_dmm", F.floor(d * 1000 + 0.5).cast("long")), keys)


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each i, in one array."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class _Cells:
    """The segments near a tile, listed by the small cells that their bounding boxes cover."""

    def __init__(self, segs: pa.Table, size: float, tile: tuple[int, int]):
        self.size, self.left, self.low = size, tile[0] * TILE_RADII - 1, tile[1] * TILE_RADII - 1
        self.ax, self.ay, self.bx, self.by = (segs[c].to_numpy() for c in ("ax", "ay", "bx", "by"))
        self.way, self.pos = segs["way_id"].to_numpy(), segs["pos"].to_numpy()
        self.across = TILE_RADII + 2
        x0, x1 = self._places(np.minimum(self.ax, self.bx), self.left), self._places(np.maximum(self.ax, self.bx), self.left)
        y0, y1 = self._places(np.minimum(self.ay, self.by), self.low), self._places(np.maximum(self.ay, self.by), self.low)
        columns = x1 - x0 + 1
        seg = np.repeat(np.arange(len(self.ax)), columns)
        x, rows = _spans(x0, columns), (y1 - y0 + 1)[seg]
        cell = np.repeat(x, rows) * self.across + _spans(y0[seg], rows)
        order = np.argsort(cell, kind="stable")
        self.seg = np.repeat(seg, rows)[order]
        self.first = np.searchsorted(cell[order], np.arange(self.across**2 + 1))

    def _places(self, v: np.ndarray, begin: int) -> np.ndarray:
        return np.clip(np.floor(v / self.size) - begin, 0, self.across - 1).astype(np.int64)

    def nearest(self, px: np.ndarray, py: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(point, segment, distance, distance in mm, fraction) of the points that have a segment within a cell's side."""
        near = np.array([-1, 0, 1])
        x, y = (self._places(v, begin)[:, None] + near for v, begin in ((px, self.left), (py, self.low)))
        cells = x[:, :, None] * self.across + y[:, None, :]
        cells = cells.reshape(len(px), 9)
        starts, counts = self.first[cells], self.first[cells + 1] - self.first[cells]
        total = counts.sum(axis=1)
        part = np.cumsum(total) // PAIRS_AT_ONCE
        for some in np.split(np.arange(len(px)), np.flatnonzero(np.diff(part)) + 1):
            point = np.repeat(some, total[some])
            seg = self.seg[_spans(starts[some].ravel(), counts[some].ravel())]
            ax, ay = self.ax[seg], self.ay[seg]
            vx, vy = self.bx[seg] - ax, self.by[seg] - ay
            l2 = vx * vx + vy * vy
            along = (px[point] - ax) * vx + (py[point] - ay) * vy
            fraction = np.clip(np.divide(along, l2, out=np.zeros_like(l2), where=l2 > 0), 0.0, 1.0)
            dx, dy = px[point] - (ax + fraction * vx), py[point] - (ay + fraction * vy)
            d = np.sqrt(dx * dx + dy * dy)
            mm = np.floor(d * 1000 + 0.5).astype(np.int64)
            # Only segments as near as the point's nearest one are ranked by their ids.
            least = np.full(len(px), np.iinfo(np.int64).max)
            np.minimum.at(least, point, mm)
            tied = np.flatnonzero(mm == least[point])
            tied = tied[np.lexsort((self.pos[seg[tied]], self.way[seg[tied]], point[tied]))]
            best = tied[np.unique(point[tied], return_index=True)[1]]
            best = best[d[best] <= self.size]
            yield point[best], seg[best], d[best], mm[best], fraction[best]


def _search_tile(size: float, keys: list[str], key: tuple[pa.Scalar, ...], points: pa.Table, segs: pa.Table) -> pa.Table:
    """All points of a tile, each with its nearest segment, or nulls if none lies within ``size``."""
    px, py = points["px"].to_numpy(), points["py"].to_numpy()
    segment, rest = np.full(len(px), -1), {"plane_m": np.zeros(len(px)), "_dmm": np.zeros(len(px), np.int64), "fraction": np.zeros(len(px))}
    if len(px) and len(segs):
        for at, seg, *values in _Cells(segs, size, (key[0].as_py(), key[1].as_py())).nearest(px, py):
            segment[at] = seg
            for column, value in zip(rest.values(), values):
                column[at] = value
    missing = segment < 0
    taken = segs.select(_CARRIED).take(pa.array(segment, mask=missing))
    out = points.select([*keys, *_POINT_COLS])
    for name, column in rest.items():
        out = out.append_column(name, pa.array(column, mask=missing))
    for name in _CARRIED:
        out = out.append_column(name, taken[name])
    return out


def _near_tiles(low: Column, high: Column, size: float) -> Column:
    """Tiles along one axis that hold points within ``size`` of what lies between ``low`` and ``high``."""
    return F.sequence(*(F.floor(v / (size * TILE_RADII)).cast("long") for v in (low - 1.01 * size, high + 1.01 * size)))


def _within(points: DataFrame, segs: DataFrame, keys: list[str], size: float) -> DataFrame:
    """Each point with its nearest segment within ``size`` metres, or with nulls if there is none."""
    tile = ["_tx", "_ty"]
    pts = points.withColumns({t: F.floor(F.col(p) / (size * TILE_RADII)).cast("long") for t, p in zip(tile, ("px", "py"))})
    shares = pts.groupBy(*tile).agg(F.ceil(F.count(F.lit(1)) / POINTS_PER_TASK).cast("int").alias("_shares"))
    shares = F.broadcast(cut_lineage(shares))
    pts = pts.join(shares, tile).withColumn("_share", F.pmod(F.xxhash64("px", "py", *keys), "_shares").cast("int")).drop("_shares")
    look = segs.withColumn("_tx", F.explode(_near_tiles(F.least("ax", "bx"), F.greatest("ax", "bx"), size)))
    look = look.withColumn("_ty", F.explode(_near_tiles(F.least("ay", "by"), F.greatest("ay", "by"), size))).join(shares, tile)
    look = look.withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
    kinds = {f.name: f.dataType.simpleString() for f in [*points.schema, *segs.schema]} | {"plane_m": "double", "_dmm": "bigint", "fraction": "double"}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in [*keys, *_POINT_COLS, "plane_m", "_dmm", "fraction", *_CARRIED])

    def search(key: tuple[pa.Scalar, ...], some: pa.Table, near: pa.Table) -> pa.Table:
        return _search_tile(size, keys, key, some, near)

    return pts.groupBy(*tile, "_share").cogroup(look.groupBy(*tile, "_share")).applyInArrow(search, schema)


def snap_points(
    net: Network,
    points: DataFrame,
    id_col: str | list[str],
    start_radius: float = 100.0,
    albers: AlbersParams = DEFAULT_ALBERS,
) -> DataFrame:
    """(id, snapped segment, ``fraction``, ``snap_m``, point ``lon``/``lat``/``x``/``y``) per point.

    ``points`` needs the key column(s) ``id_col``, ``lon``, ``lat`` with usable
    values. A column ``shift`` moves a point east by so many metres, for a network that was moved there. Points that no segment can take (no snappable segment at all) are
    left out.

    First each point looks for segments within ``start_radius``, tile by tile. The points left descend a pyramid of cells to the few segments that can
    be their nearest (see ``nearest_candidates``).
    """
    keys = [id_col] if isinstance(id_col, str) else list(id_col)
    segs = net.segments.where("snappable").select(*SNAP_SEGMENT_COLS, "a_lon", "a_lat", "b_lon", "b_lat")
    qlon, qlat = round_half_away(F.col("lon")), round_half_away(F.col("lat"))
    px, py = albers_xy(F.col("plon"), F.col("plat"), albers)
    shift = F.col("shift") if "shift" in points.columns else F.lit(0.0)
    pts = points.select(*keys, qlon.alias("plon"), qlat.alias("plat"), shift.alias("shift")).select("*", (px + F.col("shift")).alias("px"), py.alias("py")).drop("shift")

    r = float(start_radius)
    near = cut_lineage(_within(pts, segs, keys, r))
    hit = near.where("way_id is not null")
    pending = cut_lineage(near.where("way_id is null").select(*keys, *_POINT_COLS).join(hit.select(*keys), keys, "left_anti"))
    extent = segs.select(
        "*", F.least("ax", "bx").alias("x0"), F.least("ay", "by").alias("y0"), F.greatest("ax", "bx").alias("x1"), F.greatest("ay", "by").alias("y1")
    )
    out = _best_of(hit, keys)
    if not pending.isEmpty():
        out = out.unionByName(_nearest(nearest_candidates(pending, extent, keys, r), keys))
    f_ = F.col("fraction")
    slon = F.col("a_lon") + f_ * (F.col("b_lon") - F.col("a_lon"))
    slat = F.col("a_lat") + f_ * (F.col("b_lat") - F.col("a_lat"))
    return out.select(
        *keys,
        *SNAP_SEGMENT_COLS,
        "fraction",
        haversine_m(F.col("plon"), F.col("plat"), slon, slat).alias("snap_m"),
        F.col("plon").alias("lon"),
        F.col("plat").alias("lat"),
        F.col("px").alias("x"),
        F.col("py").alias("y"),
    )
