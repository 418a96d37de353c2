"""Keep each building's least stop distance up to date while router log rows stream in.

The log is read with the Structured Streaming file source. Each micro-batch
(``foreachBatch``) folds its rows into three bucketed state tables:

* ``used``     per request batch (bucketed by batch id): the answer currently
               used (highest attempt, then smallest request id, among
               successful answers) and the house buckets it contributes to;
* ``contrib``  per (house, batch) (bucketed by house id): the least distance
               of that batch's used answer for that house;
* ``result``   per house (bucketed by house id): the least distance over all
               batches, null when the house was asked about but every value is null.

A later, better attempt replaces a batch's answer: its old and new houses'
buckets are rewritten from ``contrib``, and their ``result`` buckets are
recomputed and upserted. Buckets a micro-batch does not touch are not read or
written. Micro-batch k writes the touched buckets under ``state_dir/v=k`` and
then a manifest (bucket -> folder) for every table; reads always go through
the newest complete manifest. Version k is built only from manifest k-1 and
micro-batch k, so a restarted query that replays micro-batch k rebuilds the
same version and no pair is counted twice. The stream's own checkpoint records
which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.operators import responses
from footreach.plans import common
from footreach.session import cut_lineage, fresh_output_path
from footreach.sources.readers import conform, table_path
from footreach.sources.schemas import ROUTER_RESPONSES

DEFAULT_BUCKETS = 64

#: Size of the log files that one micro-batch takes.
BATCH_BYTES = 256 << 20
_SCHEMAS = {
    "used": "batch_id long, attempt int, request_id long, house_buckets array<int>",
    "contrib": "house_id long, batch_id long, distance double",
    "result": "house_id long, distance double",
}


def _bucket(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, state_dir: str) -> int | None:
    """Highest version whose manifest is complete, via the cluster's file system."""
    fs, root = _fs(spark, state_dir)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    versions = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(root)
        if s.getPath().getName().startswith("v=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "manifest/_SUCCESS"))
    ]
    return max(versions) if versions else None


def _manifest(spark: SparkSession, state_dir: str, version: int | None) -> dict[tuple[str, int], str]:
    """(table, bucket) -> folder holding that bucket in the given version (empty before the first)."""
    if version is None:
        return {}
    rows = spark.read.parquet(f"{state_dir}/v={version}/manifest").collect()
    return {(r["table"], r["bucket"]): r["path"] for r in rows}


def _read(spark: SparkSession, manifest: dict, table: str, buckets) -> DataFrame:
    paths = [manifest[(table, b)] for b in sorted(buckets) if (table, b) in manifest]
    if not paths:
        return spark.createDataFrame([], _SCHEMAS[table])
    return spark.read.schema(_SCHEMAS[table]).parquet(*paths)


def _write(df: DataFrame, out: str, table: str, bucket_col: str, n: int, buckets, manifest: dict) -> None:
    """Write the touched buckets of one table under ``out/table`` and point the manifest at them."""
    target = f"{out}/{table}"
    df.withColumn("bucket", _bucket(bucket_col, n)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    fs, _ = _fs(df.sparkSession, target)
    jvm = df.sparkSession.sparkContext._jvm
    for b in buckets:
        path = f"{target}/bucket={b}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            manifest[(table, b)] = path
        else:
            manifest.pop((table, b), None)


def fold_micro_batch(batch: DataFrame, batch_id: int, state_dir: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Fold one micro-batch of log rows into state version ``batch_id``."""
    spark = batch.sparkSession
    prev = _manifest(spark, state_dir, batch_id - 1 if batch_id > 0 else None)
    out = f"{state_dir}/v={batch_id}"

    # Several steps below use the parsed answers, which take most of the time to make.
    checked = cut_lineage(responses.validate_responses(conform(batch, ROUTER_RESPONSES)))
    checked.where(~F.col("ok")).select("request_id", "batch_id", "attempt", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    fresh = checked.where("ok")
    batch_buckets = {r[0] for r in fresh.select(_bucket("batch_id", n_buckets)).distinct().collect()}
    used0 = _read(spark, prev, "used", batch_buckets)

    rank = F.struct(F.col("attempt"), (-F.col("request_id")).alias("neg"))
    best_new = fresh.groupBy("batch_id").agg(F.max(rank).alias("_r"))
    best_old = used0.select("batch_id", F.struct("attempt", (-F.col("request_id")).alias("neg")).alias("_o"))
    winners = (
        best_new.join(best_old, "batch_id", "left")
        .where(F.col("_o").isNull() | (F.col("_r") > F.col("_o")))
        .select("batch_id", F.col("_r.attempt").alias("attempt"), (-F.col("_r.neg")).alias("request_id"))
    )
    new_rows = fresh.join(winners.select("request_id"), "request_id", "left_semi")
    new_contrib = cut_lineage(
        responses.pair_distances(new_rows).groupBy("house_id", "batch_id").agg(F.min("distance").alias("distance"))
    )
    new_buckets = new_contrib.groupBy("batch_id").agg(
        F.array_sort(F.collect_set(_bucket("house_id", n_buckets))).alias("house_buckets")
    )
    replaced = used0.join(winners.select("batch_id"), "batch_id", "left_semi")
    house_buckets = {r[0] for r in replaced.select(F.explode("house_buckets")).distinct().collect()}
    house_buckets |= {r[0] for r in new_contrib.select(_bucket("house_id", n_buckets)).distinct().collect()}

    next_manifest = dict(prev)
    winners_full = winners.join(new_buckets, "batch_id", "left").select(
        "batch_id", "attempt", "request_id", F.coalesce("house_buckets", F.array().cast("array<int>")).alias("house_buckets")
    )
    used1 = used0.join(winners.select("batch_id"), "batch_id", "left_anti").unionByName(winners_full)
    _write(used1, out, "used", "batch_id", n_buckets, batch_buckets, next_manifest)

    contrib0 = _read(spark, prev, "contrib", house_buckets)
    contrib1 = contrib0.join(winners.select("batch_id"), "batch_id", "left_anti").unionByName(new_contrib)
    _write(contrib1, out, "contrib", "house_id", n_buckets, house_buckets, next_manifest)
    contrib1 = _read(spark, next_manifest, "contrib", house_buckets)
    result1 = contrib1.groupBy("house_id").agg(F.min("distance").alias("distance"))
    _write(result1, out, "result", "house_id", n_buckets, house_buckets, next_manifest)

    rows = [(t, b, p) for (t, b), p in sorted(next_manifest.items())]
    spark.createDataFrame(rows, "table string, bucket int, path string").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/manifest"
    )


def maintain_min_distance(
    spark: SparkSession,
    log_dir: str,
    houses: DataFrame,
    state_dir: str,
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Run the stream over the files now in ``log_dir`` to completion; return (house_id, min_distance).

    A micro-batch takes files of ``BATCH_BYTES`` together, or ``max_files_per_trigger`` files: each one rewrites
    the buckets it touches, so a log of many small files would otherwise cost a rewrite of the state per file.

    Rerunning with the same ``state_dir`` and ``checkpoint_location`` resumes
    where the last run stopped.
    """
    source = (
        spark.readStream.schema(ROUTER_RESPONSES)
        .option("pathGlobFilter", file_glob)
        .option(*(("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)))
        .parquet(log_dir)
    )
    query = (
        source.writeStream.foreachBatch(lambda df, k: fold_micro_batch(df, k, state_dir, n_buckets))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_result(spark, houses, state_dir)


def current_result(spark: SparkSession, houses: DataFrame, state_dir: str) -> DataFrame:
    """Every house with its least distance in the newest state version, +Infinity when none."""
    manifest = _manifest(spark, state_dir, latest_version(spark, state_dir))
    res = _read(spark, manifest, "result", {b for (t, b) in manifest if t == "result"})
    return houses.select("house_id").join(res, "house_id", "left").select(
        "house_id", F.coalesce("distance", F.lit(float("inf"))).alias("min_distance")
    )


def stream_distance_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's router log, one file or a folder of files, into an up-to-date per-house result and return its final state."""
    root = fresh_output_path(spark, "stream_distance")
    # A file source takes a single file only from a pattern; this one matches the table's exact name.
    log = table_path(base_dir, "router_responses").removesuffix("t") + "[t]"
    return maintain_min_distance(
        spark,
        log,
        common.houses(spark, base_dir),
        f"{root}/state",
        f"{root}/checkpoint",
    )
