"""Spatial joins expressed as equi-joins on grid cells.

A bare distance or containment predicate gives Spark no join key and ends in a
nested-loop join. Here every spatial join first maps both sides to integer grid
cells, equi-joins on the cell (a hash or sort-merge join that AQE can re-plan
or split when a cell is hot), then applies the exact predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.polygon import point_in_edges, polygon_bbox, polygon_edges
from footreach.operators.nearest import nearest_candidates
from footreach.session import cut_lineage


def cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(float(size))).cast("long")


def neighbour_cells(x: Column, y: Column, size: float, reach: int = 1) -> Column:
    """The (2*reach+1)^2 cells round the cell of (x, y), as an array of structs (cx, cy)."""
    offs = F.sequence(F.lit(-reach), F.lit(reach))
    cx, cy = cell(x, size), cell(y, size)
    return F.flatten(
        F.transform(offs, lambda dx: F.transform(offs, lambda dy: F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy"))))
    )


def radius_join(
    left: DataFrame,
    right: DataFrame,
    max_dist: float,
    left_id: str = "stop_id",
    right_id: str = "house_id",
    dist_col: str = "dist_m",
) -> DataFrame:
    """All (left, right) pairs with plane distance <= ``max_dist``; both sides carry ``x``, ``y``.

    ``left`` (the smaller side, usually stops) is replicated to the 3 x 3 cells
    round its own; ``right`` is keyed by its own cell only. Cells have side
    ``max_dist``, so every pair within range meets in exactly one cell.
    """
    l = left.select(
        F.col(left_id),
        F.col("x").alias("_lx"),
        F.col("y").alias("_ly"),
        F.explode(neighbour_cells(F.col("x"), F.col("y"), max_dist)).alias("_c"),
    ).select(left_id, "_lx", "_ly", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy"))
    r = right.select(
        F.col(right_id),
        F.col("x").alias("_rx"),
        F.col("y").alias("_ry"),
        cell(F.col("x"), max_dist).alias("_cx"),
        cell(F.col("y"), max_dist).alias("_cy"),
    )
    d = F.sqrt(F.pow(F.col("_lx") - F.col("_rx"), 2) + F.pow(F.col("_ly") - F.col("_ry"), 2))
    return (
        l.join(r, ["_cx", "_cy"])
        .select(left_id, right_id, d.alias(dist_col))
        .where(F.col(dist_col) <= F.lit(float(max_dist)))
    )


def self_radius_pairs(points: DataFrame, max_dist: float, id_col: str = "stop_id") -> DataFrame:
    """Unordered pairs (a < b) of one table within ``max_dist``: columns ``a``, ``b``, ``dist_m``."""
    other = points.select(F.col(id_col).alias("_b"), "x", "y")
    return (
        radius_join(points.select(F.col(id_col).alias("_a"), "x", "y"), other, max_dist, "_a", "_b")
        .where(F.col("_a") < F.col("_b"))
        .select(F.col("_a").alias("a"), F.col("_b").alias("b"), "dist_m")
    )


def polygon_join(
    polygons: DataFrame,
    points: DataFrame,
    poly_id: str = "area_id",
    point_id: str = "house_id",
    cell_deg: float = 0.01,
) -> DataFrame:
    """(polygon, point) pairs where the point lies in the polygon (even-odd, boundary inside).

    Polygons are cut into cells (see ``polygon_cells``) and points go to their own cell at every cell size in
    use. Only points in cells that the border touches need the exact test, against the edges beside them.
    """
    cells = cut_lineage(polygon_cells(polygons, poly_id, cell_deg))
    levels = sorted(row[0] for row in cells.select("_level").distinct().collect()) or [0]
    size = F.lit(cell_deg) * F.pow(F.lit(2.0), F.col("_level"))
    pts = (
        points.select(F.col(point_id), F.col("lon").alias("_px"), F.col("lat").alias("_py"))
        .withColumn("_level", F.explode(F.array(*[F.lit(v) for v in levels])))
        .withColumns({"_cx": F.floor(F.col("_px") / size), "_cy": F.floor(F.col("_py") / size)})
    )
    return (
        cells.join(pts, ["_level", "_cx", "_cy"])
        .where(F.col("_edges").isNull() | point_in_edges(F.col("_px"), F.col("_py"), F.col("_edges")))
        .select(poly_id, point_id)
    )


def polygon_cells(polygons: DataFrame, poly_id: str, cell_deg: float, across: int = 64) -> DataFrame:
    """The cells that hold any part of each polygon: its id, ``_level``, ``_cx``, ``_cy`` and ``_edges``.

    A cell's side is ``cell_deg * 2**_level`` degrees, with the smallest level at which the polygon is at most
    ``across`` cells wide and high. A cell inside the polygon has null ``_edges``; one that the border touches
    has the edges at its own height, which are all that the even-odd test needs there.
    """
    x0, y0, x1, y1 = polygon_bbox(F.col("rings"))
    level = F.ceil(F.log2(F.greatest(x1 - x0, y1 - y0) / F.lit(cell_deg * across)))
    polys = polygons.select(
        poly_id, polygon_edges(F.col("rings")).alias("_all"), F.greatest(level, F.lit(0)).cast("int").alias("_level"),
        x0.alias("_x0"), y0.alias("_y0"), x1.alias("_x1"), y1.alias("_y1"),
    ).where("_x0 is not null")
    size = F.lit(cell_deg) * F.pow(F.lit(2.0), F.col("_level"))
    cells = polys.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("_x0") / size), F.floor(F.col("_x1") / size)))).withColumn(
        "_cy", F.explode(F.sequence(F.floor(F.col("_y0") / size), F.floor(F.col("_y1") / size)))
    )
    # A point may be put in a cell that it misses by a rounding error.
    slack = F.lit(1e-9)

    def meets(v1: Column, v2: Column, at: Column) -> Column:
        return (F.least(v1, v2) <= (at + 1) * size + slack) & (F.greatest(v1, v2) >= at * size - slack)

    beside = F.filter("_all", lambda e: meets(e["y1"], e["y2"], F.col("_cy")))
    touched = F.exists("_beside", lambda e: meets(e["x1"], e["x2"], F.col("_cx")))
    centre = point_in_edges((F.col("_cx") + 0.5) * size, (F.col("_cy") + 0.5) * size, F.col("_beside"))
    return (
        cells.withColumn("_beside", beside)
        .withColumn("_touched", touched)
        .where(F.col("_touched") | centre)
        .select(poly_id, "_level", "_cx", "_cy", F.when(F.col("_touched"), F.col("_beside")).alias("_edges"))
    )


def nearest_neighbour(
    points: DataFrame,
    targets: DataFrame,
    point_id: str = "house_id",
    target_id: str = "stop_id",
    start_radius: float = 500.0,
) -> DataFrame:
    """For each point, the nearest target in the plane at any distance (ties: smallest id).

    First each point looks in the 3 x 3 cells of side ``start_radius`` round it; a point whose best target
    lies within that radius is final. The others descend a pyramid of cells to the few targets that can be
    their nearest (see ``nearest_candidates``). Points get a null target only when there are no targets.
    """
    t = targets.select(target_id, "x", "y")

    def best_of(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(point_id).agg(F.min(F.struct("dist_m", target_id)).alias("_b")).select(
            point_id, F.col(f"_b.{target_id}").alias(target_id), F.col("_b.dist_m").alias("dist_m"), F.col("_b.dist_m").alias("_d")
        )

    first = best_of(radius_join(t, points.select(point_id, "x", "y"), start_radius, target_id, point_id))
    found = first.where(F.col("_d") <= F.lit(float(start_radius))).drop("_d")
    pending = cut_lineage(points.select(point_id, "x", "y").join(found.select(point_id), point_id, "left_anti"))
    if pending.isEmpty():
        return found
    extent = t.select(target_id, F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    near = nearest_candidates(pending.select(point_id, F.col("x").alias("px"), F.col("y").alias("py")), extent, [point_id], start_radius)
    d = F.sqrt(F.pow(F.col("px") - F.col("x0"), 2) + F.pow(F.col("py") - F.col("y0"), 2))
    best = best_of(near.select(point_id, target_id, d.alias("dist_m"))).drop("_d")
    return found.unionByName(pending.select(point_id).join(best, point_id, "left"))
