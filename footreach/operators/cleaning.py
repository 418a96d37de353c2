"""Register cleanup: usable points, quarantine of unusable ones, and duplicate buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.functions.geo import invalid_point_reason, valid_point


def split_points(df: DataFrame, lon: str = "lon", lat: str = "lat") -> tuple[DataFrame, DataFrame]:
    """Split a point table into (usable rows, quarantined rows with a ``reason``).

    Both are narrow filters of the input, so the split costs no shuffle. The
    usable side is a plain conjunction (not null, in range), which the Parquet
    scan can take as pushed filters. Usable rows keep every column unchanged.
    """
    valid = df.where(valid_point(F.col(lon), F.col(lat)))
    bad = (
        df.withColumn("reason", invalid_point_reason(F.col(lon), F.col(lat)))
        .where(F.col("reason").isNotNull())
    )
    return valid, bad


def clean_points(df: DataFrame) -> DataFrame:
    """Rows of a point table whose point can be used."""
    return split_points(df)[0]


def duplicate_houses(houses: DataFrame) -> DataFrame:
    """Buildings registered more than once: houses sharing a non-null ``osm_way_id``.

    One row per such house with ``canonical_id``, the smallest ``house_id`` of
    its group. Group sizes come from a partial aggregate (an outline registered
    very many times collapses map-side) joined back on ``osm_way_id``.
    """
    keyed = houses.where(F.col("osm_way_id").isNotNull()).select("house_id", "osm_way_id")
    groups = (
        keyed.groupBy("osm_way_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("house_id").alias("canonical_id"))
        .where(F.col("_n") >= 2)
        .drop("_n")
    )
    return keyed.join(groups, "osm_way_id").select("house_id", "osm_way_id", "canonical_id")
