"""Persist intermediate results to the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from fundlake.session import is_single_process, job_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The Parquet v2 writer uses delta encoding, which is very compact for monotonically increasing columns.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

# Directories created by `write_scratch_files` within the innermost `scratch_scope`.
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    checkpoint_dir = sc.getCheckpointDir()
    if root and not (
        checkpoint_dir
        and PurePosixPath(urlparse(root).path).as_posix() in checkpoint_dir
    ):
        sc.setCheckpointDir(root)
    elif not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint to avoid recomputing a result that is reused or iterated on."""
    shared_dir(rows.sparkSession)
    with job_settings(rows.sparkSession):
        return rows.checkpoint()


def write_scratch_files(
    rows: DataFrame, label: str, *partition_by: str, deltas: bool = False
) -> str:
    """Write `rows` to a new Parquet directory and return its path. An enclosing `scratch_scope` deletes it on exit.

    Set `deltas` to enable delta encoding, which suits sorted data.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, label)
    _scoped_tables.get([]).append(path)
    with job_settings(spark):
        writer = rows.write.options(**(_DELTA_ENCODING_OPTIONS if deltas else {}))
        writer.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return path


def scratch_table(
    rows: DataFrame, label: str, *partition_by: str, deltas: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet, which is much smaller than a checkpoint and allows column and partition pruning."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_scratch_files(rows, label, *partition_by, deltas=deltas)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Delete the scratch tables created within this context on exit. They must not be read afterwards.

    Yields a cleanup function that deletes the tables created so far.
    """
    created_paths: list[str] = []

    def delete_tables() -> None:
        while created_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(created_paths.pop())
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )

    token = _scoped_tables.set(created_paths)
    try:
        yield delete_tables
    finally:
        _scoped_tables.reset(token)
        delete_tables()


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Persist the result of `compute` as a `scratch_table` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(scratch_table, compute(), label)
