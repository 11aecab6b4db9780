"""Spark session configuration, shared scratch storage and concurrent job execution."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Many keys are hex strings, which compress poorly with the default Parquet codec.
PARQUET_CODEC = "zstd"

# The jobs rely on adaptive query execution (AQE) to always split skewed join partitions.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings that can only be applied at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Paths written by `materialize` within the current `scratch_scope`.
_materialized_paths: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding explicitly configured values."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder that is removed when Python ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="starloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, narrow: bool = False
) -> DataFrame:
    """Write an intermediate result to shared scratch storage and read it back.

    The copy survives executor loss and truncates the lineage. It also gives the planner accurate
    size statistics, so a small result is broadcast and a large one is not. The returned DataFrame
    belongs to `spark`, which defaults to the session of `rows`.

    The shuffle partition count is tuned for the widest table, so a narrow table, such as one of
    IDs, would produce many small files. Set `narrow` to merge its partitions into one file per
    core. Each input partition is shuffled as a unit, so rows from different attempts of a task
    are never mixed.
    """
    spark = spark or rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if narrow and num_cores < int(spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartitionById(num_cores, F.spark_partition_id())
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    if (tracked_paths := _materialized_paths.get()) is not None:
        tracked_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Results must be committed or printed before the block ends, not returned as DataFrames.
    """
    tracked_paths: list[str] = []
    token = _materialized_paths.set(tracked_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        sc = spark.sparkContext
        for path in tracked_paths:
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], narrow: bool = False
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate results it wrote."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_df(), narrow=narrow)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to improve cluster utilization and return their results.

    If a job fails, its exception is raised after all other jobs have finished.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
