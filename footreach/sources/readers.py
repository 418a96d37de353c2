"""Readers that pin the types of required columns and pass the rest through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footreach.sources import schemas
from footreach.sources.geopackage import GeoPackagePoints


def conform(df: DataFrame, required: T.StructType, name: str = "table") -> DataFrame:
    """Cast the required columns to their fixed types, keep them first, keep other columns after.

    A missing required column is an error: it would otherwise surface as a null
    far downstream. Casting only changes columns whose stored type differs.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in required.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: missing required columns {missing}")
    cols = []
    for f in required.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c if have[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    req = {f.name for f in required.fields}
    cols += [F.col(f"`{n}`") for n in df.columns if n not in req]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, required: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table in ``fmt`` and conform it to ``required``.

    Parquet and ORC carry their own schema; for JSON the required schema is
    applied at read time so no inference pass over the data is needed.
    """
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(required)
    return conform(reader.load(path), required, path)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_houses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.HOUSES, fmt)


def read_stops(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.STOPS, fmt)


def read_areas(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Crop polygons: ``area_id`` and nested ``rings`` of (lon, lat) points."""
    return read_table(spark, path, schemas.AREAS, fmt)


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.ROUTER_RESPONSES, fmt)


def read_osm(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables of a map extract stored as Parquet: nodes, ways, relations."""
    return (
        read_table(spark, table_path(base_dir, "osm_nodes"), schemas.OSM_NODES),
        read_table(spark, table_path(base_dir, "osm_ways"), schemas.OSM_WAYS),
        read_table(spark, table_path(base_dir, "osm_relations"), schemas.OSM_RELATIONS),
    )


def read_features(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    required: T.StructType | None = None,
    table: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a point feature table (houses, stops) from Parquet, JSON, ORC or a GeoPackage table.

    For ``fmt="geopackage"`` the table is read by the partitioned GeoPackage
    source (rowid ranges decoded on the executors); ``table`` names it.
    """
    if fmt == "geopackage":
        spark.dataSource.register(GeoPackagePoints)
        df = (
            spark.read.format("geopackage")
            .option("table", table or "")
            .option("partitions", str(partitions))
            .load(path)
        )
    else:
        reader = spark.read.format(fmt)
        if fmt == "json" and required is not None:
            reader = reader.schema(required)
        df = reader.load(path)
    return conform(df, required, path) if required is not None else df


# GeoJSON FeatureCollection of crop areas; coordinates are read as nested double arrays.
_GEOJSON_AREAS = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField(
                            "properties",
                            T.StructType([T.StructField("area_id", T.StringType()), T.StructField("name", T.StringType())]),
                        ),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    # Polygon: rings of points; MultiPolygon: polygons of rings. Read both as
                                    # strings first and parse by type, since their nesting depths differ.
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def read_areas_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Crop areas from GeoJSON files, a FeatureCollection or one Feature each: one row per feature, ``area_id``, ``name``, ``rings``.

    A MultiPolygon's polygons are flattened into one ring list, so even-odd
    containment over all rings keeps every piece and every hole.
    """
    feature = _GEOJSON_AREAS["features"].dataType.elementType
    raw = spark.read.schema(T.StructType(_GEOJSON_AREAS.fields + feature.fields)).option("multiLine", True).json(path)
    alone = F.when(F.col("geometry").isNotNull(), F.array(F.struct(*feature.names)))
    f = raw.select(F.explode(F.coalesce("features", alone)).alias("f"))
    coords = F.col("f.geometry.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    rings = F.when(F.col("f.geometry.type") == "MultiPolygon", F.flatten(multi)).otherwise(poly)
    as_points = F.transform(
        rings, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat")))
    )
    return f.select(
        F.coalesce(F.col("f.properties.area_id"), F.col("f.id")).alias("area_id"),
        F.col("f.properties.name").alias("name"),
        as_points.alias("rings"),
    )
