"""Writers for result tables. Output is partitioned files, never one file through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as a folder of ``fmt`` files, optionally partitioned by columns."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_features(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a feature table (houses, stops, results): Parquet by default, JSON lines on request."""
    write_table(df, path, mode=mode, fmt=fmt)


def write_lines_geojson(
    df: DataFrame, path: str, line_col: str = "line", mode: str = "errorifexists"
) -> None:
    """Write one GeoJSON Feature per row, one per line, for viewing pairs on a map.

    ``line_col`` is an array of (lon, lat) structs; the other columns become
    the feature's properties.
    """
    props = [c for c in df.columns if c != line_col]
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(
                F.lit("LineString").alias("type"),
                F.transform(F.col(line_col), lambda p: F.array(p["lon"], p["lat"])).alias("coordinates"),
            ).alias("geometry"),
            F.struct(*[F.col(c) for c in props]).alias("properties"),
        )
    )
    df.where(F.col(line_col).isNotNull()).select(feature.alias("value")).write.mode(mode).text(path)
