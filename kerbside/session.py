"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbside.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local mode runs many short tasks, so large memory pages and per-session class loaders only add overhead.
SINGLE_MACHINE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}

_SHARED_DIR_LOCK = threading.Lock()


def build_session(
    app_name: str = "kerbside", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also supports externally created sessions."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "6g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    return build_session(
        settings=SINGLE_MACHINE_SETTINGS | resource_settings | (settings or {})
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM (local mode)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession) -> int:
    """Return the task count for CPU-bound work on small data, which Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-process session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_single_process(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="kerbside-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a uniquely named directory on shared storage that is deleted when the application exits."""
    scratch_dir = Folder(spark, get_shared_dir(spark)) / f"kerbside-{uuid.uuid4().hex}"
    scratch_dir.create_temporary()
    return scratch_dir.uri


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, *(frame.checkpoint for frame in frames))


def stage_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics. Iterative joins need them because a
    checkpoint inherits its plan's size estimate, and the estimates would multiply with each iteration.
    """
    path = f"{create_scratch_dir(frame.sparkSession)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage_with_metrics(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Return the :func:`stage_table` result and the named metrics, observed during the write to avoid an extra job."""
    observation = Observation()
    staged_df = stage_table(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def register_pickle_by_value() -> None:
    """Pickle this library's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless a size is already configured. Rows are never truncated.

    By default a batch of strings can reach 64 MB, and each task holds several copies off-heap. The setting
    is left on the session because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
