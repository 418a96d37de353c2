"""Search for the nearest item at any distance, by descending a pyramid of grid cells.

Items are put in small cells; larger cells above them hold the common box of what lies below. A point
starts at the few cells at the top. At each level it drops every cell whose box begins further away than
the far corner of its nearest box, and goes on to the cells below the others. It ends at the few small
cells that can hold its nearest item, so the work grows with the number of points, not with points times
items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footreach.session import cut_lineage

#: How many cells of one level lie side by side in a cell of the next.
GROWTH = 4

#: Metres by which a box may lie further away and still count, so that ties survive rounding.
SLACK = 0.002


def _gap(low: Column, high: Column, v: Column) -> Column:
    return F.greatest(low - v, v - high, F.lit(0.0))


def _reach(low: Column, high: Column, v: Column) -> Column:
    return F.greatest(F.abs(low - v), F.abs(high - v))


def _length(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def nearest_candidates(points: DataFrame, items: DataFrame, keys: list[str], size: float) -> DataFrame:
    """Every point joined to the items that may be its nearest; the true nearest ones are always among them.

    ``points`` has ``keys``, ``px`` and ``py``; ``items`` has its extent in ``x0``, ``y0``, ``x1``, ``y1``
    (the same plane, in metres). ``size`` is the side of the smallest cells. Without items there are no rows.
    """
    placed = items.select(
        "*",
        F.floor((F.col("x0") + F.col("x1")) / (2 * size)).alias("_cx"),
        F.floor((F.col("y0") + F.col("y1")) / (2 * size)).alias("_cy"),
    )
    box = [F.min("x0").alias("x0"), F.min("y0").alias("y0"), F.max("x1").alias("x1"), F.max("y1").alias("y1")]
    leaves = cut_lineage(placed.groupBy("_cx", "_cy").agg(*box))
    left, right, low, high = leaves.agg(F.min("_cx"), F.max("_cx"), F.min("_cy"), F.max("_cy")).first()
    if left is None:
        return points.join(placed, F.lit(False)).drop("_cx", "_cy")
    top = 0
    while max(right // GROWTH**top - left // GROWTH**top, high // GROWTH**top - low // GROWTH**top) > 1:
        top += 1
    side = GROWTH**top
    roots = [(x, y) for x in range(left // side, right // side + 1) for y in range(low // side, high // side + 1)]
    start = F.explode(F.array(*[F.struct(F.lit(x).cast("long").alias("x"), F.lit(y).cast("long").alias("y")) for x, y in roots]))
    found = points.withColumn("_c", start).select("*", F.col("_c.x").alias("_cx"), F.col("_c.y").alias("_cy")).drop("_c")
    for level in range(top - 1, -1, -1):
        cell = [F.floor(F.col(c) / GROWTH**level).alias(f"{c}_below") for c in ("_cx", "_cy")]
        cells = leaves.groupBy(*cell).agg(*box)
        cells = cells.select("*", *[F.floor(F.col(f"{c}_below") / GROWTH).alias(c) for c in ("_cx", "_cy")])
        far = _length(_reach(F.col("x0"), F.col("x1"), F.col("px")), _reach(F.col("y0"), F.col("y1"), F.col("py")))
        near = _length(_gap(F.col("x0"), F.col("x1"), F.col("px")), _gap(F.col("y0"), F.col("y1"), F.col("py")))
        found = (
            found.join(cells, ["_cx", "_cy"])
            .withColumn("_near", near)
            .withColumn("_bound", F.min(far).over(Window.partitionBy(*keys)) + SLACK)
            .where("_near <= _bound")
            .select(*points.columns, F.col("_cx_below").alias("_cx"), F.col("_cy_below").alias("_cy"))
        )
    return found.join(placed, ["_cx", "_cy"]).drop("_cx", "_cy")
