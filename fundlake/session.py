"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_CLUSTER_PARTITIONS = 256
# Input bytes per task (about 300,000 transactions) and the task count cap, for jobs with a known input size.
_TASK_INPUT_BYTES = 4 << 20
_MAX_SIZED_TASKS = 10_000

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when a downstream aggregation could reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows compress to about ten bytes each, so a task is worthwhile at smaller sizes than Spark's defaults assume.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, Spark's default 128 MB file and 64 MB shuffle partitions would make a task sort gigabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
    _ADVISORY_PARTITION_SIZE_SETTING: "8m",
}

JOB_DEFAULTS = {
    # A job step's shuffle files are no longer needed once its result has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

STREAM_DEFAULTS = {
    # Streaming queries keep state for every key they have seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # RocksDB would otherwise preallocate megabytes of disk per partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression nearly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs more distinct stages than fit in Spark's default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _apply_defaults(
    spark: SparkSession, extra: Mapping[str, str], input_bytes: int = 0
) -> list[str]:
    """Apply `RUNTIME_DEFAULTS` and `extra` without overriding existing settings, and return the keys that were set."""
    defaults = {**RUNTIME_DEFAULTS, **extra}
    if is_single_process(spark):
        # Streaming opens one state store per shuffle partition, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    elif spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) is None:
        # AQE reaches the advisory size only by coalescing partitions, so the initial partition count must be high.
        num_partitions = max(
            _MIN_CLUSTER_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        defaults[_INITIAL_PARTITIONS_SETTING] = str(num_partitions)
    num_tasks = min(input_bytes // _TASK_INPUT_BYTES, _MAX_SIZED_TASKS)
    if num_tasks and num_tasks > spark.sparkContext.defaultParallelism:
        base_partitions = int(
            defaults.get(_INITIAL_PARTITIONS_SETTING)
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        defaults |= {
            "spark.sql.files.minPartitionNum": str(num_tasks),
            _INITIAL_PARTITIONS_SETTING: str(max(num_tasks, base_partitions)),
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def configure(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` for the lifetime of the session, without overriding existing settings."""
    _apply_defaults(spark, {})
    return spark


@contextmanager
def job_settings(
    spark: SparkSession, extra: Mapping[str, str] | None = None, input_bytes: int = 0
) -> Iterator[None]:
    """Apply `RUNTIME_DEFAULTS`, `JOB_DEFAULTS` and `extra` to unset keys, restoring the configuration on exit.

    If `input_bytes` is given, scan and shuffle parallelism scales with the input size instead of tasks growing larger.
    """
    applied_keys = _apply_defaults(
        spark, {**JOB_DEFAULTS, **(extra or {})}, input_bytes
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    app_name: str = "fundlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master URL comes from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all actions have finished.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with job_settings(spark), ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
