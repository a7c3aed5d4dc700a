"""Spark session setup, the shared scratch directory, and job execution helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task takes about a minute to unzip and parse this much input.
TARGET_BYTES_PER_TASK = 64 * 1024 * 1024
MAX_TASKS = 200_000


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. The deployment sets master, memory and partition counts."""
    defaults = {
        "spark.app.name": "forecourt",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression slows down query plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
            )
        shared_dir = tempfile.mkdtemp(prefix="forecourt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` once to the shared directory, truncating lineage. The result survives executor loss."""
    plan = rows._jdf.logicalPlan()
    if plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed():
        return rows
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block, allowing AQE to coalesce the cached partitions."""
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


_overrides_lock = threading.Lock()
_overrides: dict[tuple[SparkSession, str], list[str]] = {}


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block.

    Blocks in different threads may overlap; the original value is restored when the last one exits.
    """
    with _overrides_lock:
        value_stack = _overrides.setdefault((spark, key), [spark.conf.get(key)])
        value_stack.insert(0, value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            value_stack.remove(value)
            spark.conf.set(key, value_stack[0])
            if len(value_stack) == 1:
                del _overrides[spark, key]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so small jobs do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a task count from the size of the source files of `rows`.

    Allows one task per `TARGET_BYTES_PER_TASK`, up to `MAX_TASKS`, but never fewer than the default parallelism.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    n_bytes = sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in sources
        if leaf.nodeName() == "LogicalRelation"
    )
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        min(n_bytes // TARGET_BYTES_PER_TASK, MAX_TASKS),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` before a step that is expensive relative to its input size.

    Spark sizes tasks by bytes, so it would otherwise use too few tasks for parsing or a fan-out join.
    """
    return rows.repartition(estimate_task_count(rows), *keys)
