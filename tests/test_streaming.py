"""The streamed per-house result equals the batch result, also across a stop and restart."""

from __future__ import annotations

import glob
import math
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from footreach.plans import common, responses
from footreach.sources.schemas import ROUTER_RESPONSES
from footreach.streaming.responses_stream import current_result, latest_version, maintain_min_distance


def _arrivals(spark, base, folder, n_files=6):
    """Write the log as files in arrival (logged_at) order, several rows per file."""
    log = common.responses(spark, base)
    rows = log.orderBy("logged_at", "request_id").collect()
    per = max(1, math.ceil(len(rows) / n_files))
    paths = []
    for i in range(0, len(rows), per):
        p = f"{folder}/part-{i // per:04d}"
        spark.createDataFrame(rows[i : i + per], log.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(staged_folder, incoming, name):
    """Move one staged file into the watched folder, as a new log file arriving."""
    part = glob.glob(f"{staged_folder}/part-*.parquet")[0]
    shutil.copy(part, f"{incoming}/.{name}.tmp")
    shutil.move(f"{incoming}/.{name}.tmp", f"{incoming}/{name}.parquet")


def _as_dict(df):
    return {r["house_id"]: r["min_distance"] for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert (math.isinf(x) and math.isinf(y)) or abs(x - y) < 1e-9, (k, x, y)


def test_stream_with_restart_equals_batch(spark, data_dir):
    base = str(data_dir / "sf0.01")
    scratch = tempfile.mkdtemp(prefix="footreach-stream-test-")
    src = f"{scratch}/incoming"
    staged = _arrivals(spark, base, f"{scratch}/staged")
    houses = common.houses(spark, base)
    expected = _as_dict(responses.distance_from_responses(spark, base).select("house_id", "min_distance"))

    os.makedirs(src)
    half = len(staged) // 2
    for i, p in enumerate(staged[:half]):
        _arrive(p, src, f"log-{i:04d}")
    maintain_min_distance(spark, src, houses, f"{scratch}/state", f"{scratch}/ckpt", file_glob="*.parquet")
    for i, p in enumerate(staged[half:], start=half):
        _arrive(p, src, f"log-{i:04d}")
    # Log rows repeated in a later file must not be counted twice.
    _arrive(staged[0], src, "log-9999")
    got = maintain_min_distance(spark, src, houses, f"{scratch}/state", f"{scratch}/ckpt", file_glob="*.parquet")
    _same(_as_dict(got), expected)
    _same(_as_dict(current_result(spark, houses, f"{scratch}/state")), expected)
    assert got.where(F.col("min_distance").isNull()).count() == 0


def test_small_files_share_a_micro_batch(spark):
    """Files that arrive together are folded at once, not with a rewrite of the state for each."""
    folder = tempfile.mkdtemp(prefix="footreach-stream-test-")
    # Made-up answers of three batches about one house.
    body = '{"code":"Ok","distances":[[%s]],"sources":[{"distance":1}],"destinations":[{"distance":2}]}'
    rows = [(i, i, 1, None, None, 200, [10], [20], body % (10.0 * i)) for i in (1, 2, 3)]
    spark.createDataFrame(rows, ROUTER_RESPONSES).repartition(3, "request_id").write.option("maxRecordsPerFile", 1).parquet(f"{folder}/log")
    houses = spark.createDataFrame([(20,), (21,)], "house_id long")
    got = maintain_min_distance(spark, f"{folder}/log", houses, f"{folder}/state", f"{folder}/ckpt")
    assert _as_dict(got) == {20: 13.0, 21: math.inf}
    assert latest_version(spark, f"{folder}/state") == 0
