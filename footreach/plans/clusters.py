"""Jobs behind batched distance requests: stop clusters, nearby houses, batches, candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footreach.operators import clustering, outlines
from footreach.plans import common
from footreach.session import cut_lineage


def _clusters(spark: SparkSession, base_dir: str, max_dist: float) -> tuple[DataFrame, DataFrame]:
    s = common.stops_xy(spark, base_dir)
    return cut_lineage(clustering.cluster_stops(s, max_dist)), s


def cluster_stops(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    return _clusters(spark, base_dir, max_dist)[0]


def cluster_footprints(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    c, s = _clusters(spark, base_dir, max_dist)
    return clustering.cluster_footprints(c, s, max_dist)


def cluster_outlines(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """The dissolved shape of each stop cluster, holes included, published as ``cluster_outlines`` to draw on a map."""
    c, s = _clusters(spark, base_dir, max_dist)
    return common.publish(outlines.cluster_outlines(c, s, max_dist / 3), "cluster_outlines")


def houses_near_cluster(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    c, s = _clusters(spark, base_dir, max_dist)
    return clustering.houses_near_cluster(c, s, common.houses_xy(spark, base_dir), max_dist)


def _batches(spark: SparkSession, base_dir: str, max_dist: float, max_cells: int):
    c, s = _clusters(spark, base_dir, max_dist)
    h = common.houses_xy(spark, base_dir)
    near = cut_lineage(clustering.houses_near_cluster(c, s, h, max_dist))
    return c, s, h, near, clustering.batch_stops(c, near, max_cells)


def batch_stops(spark: SparkSession, base_dir: str, max_dist: float = 500.0, max_cells: int = 100_000) -> DataFrame:
    return _batches(spark, base_dir, max_dist, max_cells)[4]


def batch_candidates(spark: SparkSession, base_dir: str, max_dist: float = 500.0, max_cells: int = 100_000) -> DataFrame:
    _, s, h, _, b = _batches(spark, base_dir, max_dist, max_cells)
    return clustering.batch_candidates(b, s, h, max_dist)


def cluster_stats(spark: SparkSession, base_dir: str, max_dist: float = 500.0, max_cells: int = 100_000) -> DataFrame:
    c, _, _, near, b = _batches(spark, base_dir, max_dist, max_cells)
    return clustering.cluster_stats(c, near, b)
