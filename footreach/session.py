"""Session-level settings the jobs rely on: where to checkpoint and where to write tables."""

from __future__ import annotations

import uuid

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "footreach.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there so that a lost executor only costs the
    current round. The folder must be visible to every executor, so no local
    fallback is invented here: configure it on the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for written result tables: ``footreach.output.dir``, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/footreach-tables"


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new folder under the output root for one run of one job, never reused."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and return it read back.

    The plan is computed once (``Dataset.checkpoint`` would compute it twice
    unless cached), the result survives the loss of any executor, and the
    re-read gets column pruning and filter pushdown like any table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/footreach-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_concurrently(*jobs):
    """Run independent Spark jobs from separate driver threads and return their results in order.

    Uses PySpark's ``InheritableThread`` so each thread carries the caller's
    job-local properties and releases its JVM thread when done. The first
    exception raised by a job is re-raised here.
    """
    results: list = [None] * len(jobs)
    errors: list = [None] * len(jobs)

    def runner(i, fn):
        try:
            results[i] = fn()
        except BaseException as exc:
            errors[i] = exc

    threads = [InheritableThread(target=runner, args=(i, fn)) for i, fn in enumerate(jobs)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    for exc in errors:
        if exc is not None:
            raise exc
    return results
