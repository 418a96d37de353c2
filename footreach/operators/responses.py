"""Analysis of a stored log of distance-table answers.

Each log row is one attempt of a batch that asks for walking distances from
``stop_ids`` (sources) to ``house_ids`` (destinations). A row is usable when
the answer is a well-formed table; per batch one usable row is chosen (the
highest attempt, then the smallest request id), and its matrix is unpivoted
into a long (stop, house, distance) table. Everything here is per-row JSON
parsing plus grouped reductions, so it partitions by request or batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.sources.schemas import ROUTER_BODY

INF = float("inf")


def is_json(text: Column) -> Column:
    """Whether ``text`` is one valid JSON value, also if an object in it repeats a key; false for null.

    Spark's strict parser refuses repeated keys and overlooks text after the value; its array functions do
    neither, but accept single quotes. So the text must be the only element of an array, and pass the strict
    parser or have no single quotes outside strings.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    outside_strings = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    return F.coalesce(alone & (F.try_parse_json(text).isNotNull() | ~F.contains(outside_strings, F.lit("'"))), F.lit(False))


def validate_responses(log: DataFrame) -> DataFrame:
    """One row per distinct request: ``ok``, ``reason`` (null when ok) and the parsed table.

    Reasons, first that applies: ``no_response`` (no status), ``http_error``
    (status not 200), ``bad_json`` (no body or not JSON), ``bad_code`` (code is
    not exactly ``Ok``), ``bad_shape`` (matrix or snap vectors do not match the
    request's sources and destinations).
    """
    rows = log.dropDuplicates(["request_id"])
    n_src = F.size("stop_ids")
    n_dst = F.size("house_ids")
    parsed = F.from_json(F.col("body"), ROUTER_BODY)
    rows = rows.withColumns(
        {
            "n_sources": n_src.cast("int"),
            "n_destinations": n_dst.cast("int"),
            "_json_ok": is_json(F.col("body")),
            "_j": parsed,
        }
    )
    d = F.col("_j.distances")
    shape_ok = (
        d.isNotNull()
        & (F.size(d) == F.col("n_sources"))
        & F.forall(d, lambda r: r.isNotNull() & (F.size(r) == F.col("n_destinations")))
        & F.col("_j.sources").isNotNull()
        & (F.size("_j.sources") == F.col("n_sources"))
        & F.col("_j.destinations").isNotNull()
        & (F.size("_j.destinations") == F.col("n_destinations"))
    )
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("_json_ok"), F.lit("bad_json"))
        .when(~F.col("_j.code").eqNullSafe(F.lit("Ok")), F.lit("bad_code"))
        .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("bad_shape"))
    )
    return rows.withColumn("reason", reason).select(
        "request_id",
        "batch_id",
        "attempt",
        F.col("reason").isNull().alias("ok"),
        "reason",
        "n_sources",
        "n_destinations",
        "requested_at",
        "logged_at",
        "stop_ids",
        "house_ids",
        F.col("_j.distances").alias("distances"),
        F.transform("_j.sources", lambda s: s["distance"]).alias("source_snaps"),
        F.transform("_j.destinations", lambda s: s["distance"]).alias("destination_snaps"),
    )


def final_attempts(validated: DataFrame) -> DataFrame:
    """Per batch: attempts, success, the used request and when the batch was resolved."""
    best = F.max(
        F.when(
            F.col("ok"),
            F.struct(F.col("attempt"), (-F.col("request_id")).alias("neg_id"), F.col("requested_at")),
        )
    )
    return (
        validated.groupBy("batch_id")
        .agg(
            F.count_distinct("attempt").cast("int").alias("n_attempts"),
            F.max(F.col("ok")).alias("ok"),
            best.alias("_best"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .select(
            "batch_id",
            "n_attempts",
            "ok",
            (-F.col("_best.neg_id")).alias("used_request_id"),
            "first_requested_at",
            F.col("_best.requested_at").alias("resolved_at"),
        )
    )


def used_responses(validated: DataFrame) -> DataFrame:
    """The used row of every batch that has one (successful, highest attempt, smallest request id)."""
    used = final_attempts(validated).where("ok").select(F.col("used_request_id").alias("request_id"))
    return validated.join(used, "request_id", "left_semi")


def pair_distances(used: DataFrame) -> DataFrame:
    """Long table of matrix cells with both snap gaps added; a null cell stays null."""
    cells = used.select(
        "batch_id",
        "stop_ids",
        "house_ids",
        "source_snaps",
        "destination_snaps",
        F.posexplode("distances").alias("source_pos", "_row"),
    ).select(
        "batch_id",
        "stop_ids",
        "house_ids",
        "source_snaps",
        "destination_snaps",
        "source_pos",
        F.posexplode("_row").alias("destination_pos", "route_m"),
    )
    i, j = F.col("source_pos"), F.col("destination_pos")
    return cells.select(
        "batch_id",
        i.cast("int").alias("source_pos"),
        j.cast("int").alias("destination_pos"),
        F.col("stop_ids")[i].alias("stop_id"),
        F.col("house_ids")[j].alias("house_id"),
        "route_m",
        F.col("source_snaps")[i].alias("stop_snap_m"),
        F.col("destination_snaps")[j].alias("house_snap_m"),
    ).withColumn("distance", F.col("route_m") + F.col("stop_snap_m") + F.col("house_snap_m"))


def min_per_house(pairs: DataFrame) -> DataFrame:
    """Least non-null distance per house (null when all are null); the winning stop is dropped."""
    return pairs.groupBy("house_id").agg(F.min("distance").alias("distance"))


def nearest_stop_per_house(pairs: DataFrame) -> DataFrame:
    """The stop giving each house its least distance (ties: smallest stop id)."""
    return (
        pairs.where(F.col("distance").isNotNull())
        .groupBy("house_id")
        .agg(F.min(F.struct("distance", "stop_id")).alias("_b"))
        .select("house_id", F.col("_b.stop_id").alias("stop_id"), F.col("_b.distance").alias("distance"))
    )


def stop_catchment(nearest: DataFrame, stops: DataFrame) -> DataFrame:
    """Per stop: houses it serves best and their mean distance (0 and null when none)."""
    agg = nearest.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("n_houses"), F.avg("distance").alias("mean_distance")
    )
    return stops.select("stop_id").join(agg, "stop_id", "left").select(
        "stop_id", F.coalesce("n_houses", F.lit(0)).cast("long").alias("n_houses"), "mean_distance"
    )


def closure_impact(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Per stop: the houses that use it, how many have no other stop, and how much further the rest would walk.

    ``pairs`` is read twice, so it should be a written table. ``mean_extra_m`` is null when no house has
    another stop to go to.
    """
    nearest = nearest_stop_per_house(pairs)
    other = (
        pairs.where(F.col("distance").isNotNull())
        .join(nearest.select("house_id", F.col("stop_id").alias("_used")), "house_id")
        .where(F.col("stop_id") != F.col("_used"))
        .groupBy("house_id")
        .agg(F.min("distance").alias("_next"))
    )
    cost = nearest.join(other, "house_id", "left").groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("n_houses"),
        F.count_if(F.col("_next").isNull()).alias("n_cut_off"),
        F.avg(F.col("_next") - F.col("distance")).alias("mean_extra_m"),
    )
    return stops.select("stop_id").join(cost, "stop_id", "left").fillna(0, ["n_houses", "n_cut_off"])


def attach_min_distance(houses: DataFrame, mins: DataFrame, col: str = "min_distance") -> DataFrame:
    """Every house with its least distance; a house without one gets +Infinity."""
    return houses.join(mins.select("house_id", F.col("distance").alias("_d")), "house_id", "left").select(
        *[F.col(f"`{c}`") for c in houses.columns], F.coalesce("_d", F.lit(INF)).alias(col)
    )


def first_and_min(pairs: DataFrame, houses: DataFrame) -> DataFrame:
    """Older per-house reduction: the house point and least distance for houses asked about."""
    return (
        min_per_house(pairs)
        .join(houses.select("house_id", "lon", "lat"), "house_id", "left")
        .select(F.col("house_id").alias("destination"), "lon", "lat", "distance")
    )


def union_uncovered(reduced: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Append uncovered houses with +Infinity; columns by name, ``source`` null everywhere."""
    extra = uncovered.select(
        F.col("house_id").alias("destination"), "lon", "lat", F.lit(INF).alias("distance")
    )
    return reduced.unionByName(extra).withColumn("source", F.lit(None).cast("long"))


def compact_distances(pairs: DataFrame, houses: DataFrame) -> DataFrame:
    """Older output: one row per house, null when asked but unreachable, +Infinity when never asked."""
    mins = pairs.groupBy("house_id").agg(F.min("distance").alias("_d"), F.lit(True).alias("_asked"))
    return houses.select("house_id", "lon", "lat").join(mins, "house_id", "left").select(
        F.col("house_id").alias("destination"),
        "lon",
        "lat",
        F.when(F.col("_asked").isNull(), F.lit(INF)).otherwise(F.col("_d")).alias("distance"),
        F.lit(None).cast("long").alias("source"),
    )


def least_per_pair(pairs: DataFrame) -> DataFrame:
    """Every pair once, with its least non-null distance."""
    return pairs.groupBy("stop_id", "house_id").agg(F.min("distance").alias("distance"))


def link_lines(pairs: DataFrame, stops_valid: DataFrame, houses_valid: DataFrame) -> DataFrame:
    """One straight (stop point, house point) line per pair with its least distance."""
    per_pair = least_per_pair(pairs)
    s = stops_valid.select("stop_id", F.struct(F.col("lon"), F.col("lat")).alias("_s"))
    h = houses_valid.select("house_id", F.struct(F.col("lon"), F.col("lat")).alias("_h"))
    line = F.when(F.col("_s").isNotNull() & F.col("_h").isNotNull(), F.array("_s", "_h"))
    return (
        per_pair.join(s, "stop_id", "left")
        .join(h, "house_id", "left")
        .select("stop_id", "house_id", "distance", line.alias("line"))
    )


def distance_quantiles(result: DataFrame, col: str = "min_distance") -> DataFrame:
    """Count and approximate median, 90th and 99th percentile of the finite distances."""
    finite = result.where(F.col(col) < F.lit(INF))
    q = F.percentile_approx(col, [0.5, 0.9, 0.99], 10000)
    return finite.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def reach_counts(pairs: DataFrame) -> DataFrame:
    """Approximate distinct houses reached and distinct stops used (HyperLogLog++, 1% standard error)."""
    return pairs.agg(
        F.approx_count_distinct(F.when(F.col("distance").isNotNull(), F.col("house_id")), 0.01).alias("houses_reached"),
        F.approx_count_distinct("stop_id", 0.01).alias("stops_used"),
    )


def merge_partials(*mins: DataFrame) -> DataFrame:
    """Merge per-house minima computed on separate parts (batches, areas, runs) into one minimum per house.

    The minimum of the parts' minima is the minimum over all their rows, so
    parts may be merged in any grouping and order.
    """
    if not mins:
        raise ValueError("merge_partials needs at least one part")
    out = mins[0].select("house_id", "distance")
    for m in mins[1:]:
        out = out.unionByName(m.select("house_id", "distance"))
    return min_per_house(out)
