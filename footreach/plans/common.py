"""Shared plumbing of the jobs: loading the input tables of one folder and writing results."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footreach.functions.geo import DEFAULT_ALBERS, AlbersParams, with_albers
from footreach.operators.cleaning import clean_points
from footreach.operators.osm import Extract, current_extract
from footreach.session import fresh_output_path, output_root
from footreach.sources import readers


def houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_houses(spark, readers.table_path(base_dir, "houses"))


def stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_stops(spark, readers.table_path(base_dir, "stops"))


def areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_areas(spark, readers.table_path(base_dir, "areas"))


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_responses(spark, readers.table_path(base_dir, "router_responses"))


def extract(spark: SparkSession, base_dir: str) -> Extract:
    """Current map objects (newest version of each id) of the folder's extract."""
    return current_extract(*readers.read_osm(spark, base_dir))


def raw_osm(spark: SparkSession, base_dir: str):
    return readers.read_osm(spark, base_dir)


def houses_xy(spark: SparkSession, base_dir: str, albers: AlbersParams = DEFAULT_ALBERS) -> DataFrame:
    """Houses with usable points and their plane coordinates."""
    return with_albers(clean_points(houses(spark, base_dir)), p=albers)


def stops_xy(spark: SparkSession, base_dir: str, albers: AlbersParams = DEFAULT_ALBERS) -> DataFrame:
    return with_albers(clean_points(stops(spark, base_dir)), p=albers)


def written(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the session's output root and return the table read back."""
    spark = df.sparkSession
    path = fresh_output_path(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the newest edition of the table ``name``, which later runs read by that name.

    An edition takes the place of the earlier ones once it is complete, also when it is empty. Earlier ones
    stay on disk, so that jobs that still read them are not disturbed.
    """
    spark = df.sparkSession
    path = fresh_output_path(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    add_edition(spark, name, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def published(spark: SparkSession, name: str, schema: StructType) -> DataFrame | None:
    """The newest edition of the table ``name``, or None if it was never published."""
    path = newest_edition(spark, name)
    return path and spark.read.schema(schema).parquet(path).select(*schema.names)


def add_edition(spark: SparkSession, name: str, path: str) -> None:
    """Make the complete folder ``path`` the newest edition of ``name``."""
    edition = spark.createDataFrame([(time.time_ns(), path)], "published_at long, path string")
    edition.coalesce(1).write.mode("append").parquet(f"{output_root(spark)}/{name}/editions")


def newest_edition(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest edition of ``name``, or None if there is none."""
    try:
        editions = spark.read.parquet(f"{output_root(spark)}/{name}/editions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return editions.agg(F.max_by("path", "published_at")).first()[0]


def input_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A name for the present state of some input tables: it changes when one of their files does."""
    paths = [readers.table_path(base_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime")
    return files.agg(F.lower(F.hex(F.bit_xor(state)))).first()[0]
