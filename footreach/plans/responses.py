"""Jobs that rebuild results from a stored log of distance-table answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.operators import cleaning, responses, spatial
from footreach.plans import common
from footreach.session import cut_lineage


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.validate_responses(common.responses(spark, base_dir))


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long (stop, house, distance) table of the used answers, materialised once per job."""
    return cut_lineage(responses.pair_distances(responses.used_responses(_validated(spark, base_dir))))


def response_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct logged answer with whether it is usable and why not; failures are written aside."""
    v = _validated(spark, base_dir)
    cols = ["request_id", "batch_id", "attempt", "ok", "reason", "n_sources", "n_destinations"]
    checked = common.written(v.select(*cols), "response_checks")
    common.written(checked.where(~F.col("ok")), "response_quarantine")
    return checked.select(*cols)


def final_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.final_attempts(_validated(spark, base_dir))


def pair_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir)


def min_per_house(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.min_per_house(_pairs(spark, base_dir))


def nearest_stop_per_house(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.nearest_stop_per_house(_pairs(spark, base_dir))


def stop_catchment(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.stop_catchment(responses.nearest_stop_per_house(_pairs(spark, base_dir)), common.stops(spark, base_dir))


def stop_closure_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What closing each stop would cost the houses that use it, by the stored answers."""
    return responses.closure_impact(_pairs(spark, base_dir), common.stops(spark, base_dir))


def first_and_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.first_and_min(_pairs(spark, base_dir), common.houses(spark, base_dir))


def union_uncovered(spark: SparkSession, base_dir: str, max_dist: float = 500.0) -> DataFrame:
    """The older output: reduced answers followed by houses with no stop in range at +Infinity."""
    h = common.houses_xy(spark, base_dir)
    near = spatial.radius_join(common.stops_xy(spark, base_dir), h, max_dist)
    uncovered = h.join(near.select("house_id"), "house_id", "left_anti").select("house_id", "lon", "lat")
    return responses.union_uncovered(responses.first_and_min(_pairs(spark, base_dir), common.houses(spark, base_dir)), uncovered)


def distance_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every house with its least stop distance from the stored answers (+Infinity when none), written."""
    v = _validated(spark, base_dir)
    common.written(v.where(~F.col("ok")).select("request_id", "batch_id", "attempt", "reason"), "response_quarantine")
    pairs = cut_lineage(responses.pair_distances(responses.used_responses(v)))
    result = responses.attach_min_distance(common.houses(spark, base_dir), responses.min_per_house(pairs))
    return common.written(result, "distance_from_responses")


def compact_distance_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older output form from the stored answers, one row per house, written."""
    result = responses.compact_distances(_pairs(spark, base_dir), common.houses(spark, base_dir))
    return common.written(result, "compact_distance_from_responses")


def link_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """A straight line per routed pair, with its least distance, for a map view."""
    return responses.link_lines(
        _pairs(spark, base_dir),
        cleaning.clean_points(common.stops(spark, base_dir)),
        cleaning.clean_points(common.houses(spark, base_dir)),
    )


def area_accessibility_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crop area: houses inside, houses reached, houses within 500 m, mean distance."""
    h = common.houses(spark, base_dir)
    mins = responses.attach_min_distance(h.select("house_id", "lon", "lat"), responses.min_per_house(_pairs(spark, base_dir)))
    pts = mins.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    a = common.areas(spark, base_dir)
    inside = spatial.polygon_join(a, pts.select("house_id", "lon", "lat"))
    d = F.col("min_distance")
    finite = d < F.lit(float("inf"))
    stats = inside.join(mins.select("house_id", "min_distance"), "house_id").groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_houses"),
        F.sum(finite.cast("long")).alias("n_reached"),
        F.sum((d <= 500.0).cast("long")).alias("n_within_500"),
        F.avg(F.when(finite, d)).alias("mean_distance"),
    )
    return a.select("area_id").join(stats, "area_id", "left").select(
        "area_id",
        F.coalesce("n_houses", F.lit(0)).cast("long").alias("n_houses"),
        F.coalesce("n_reached", F.lit(0)).cast("long").alias("n_reached"),
        F.coalesce("n_within_500", F.lit(0)).cast("long").alias("n_within_500"),
        "mean_distance",
    )


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    mins = responses.attach_min_distance(
        common.houses(spark, base_dir).select("house_id"), responses.min_per_house(_pairs(spark, base_dir))
    )
    return responses.distance_quantiles(mins)


def approx_reach_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.reach_counts(_pairs(spark, base_dir))
