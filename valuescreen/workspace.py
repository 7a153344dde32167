"""Shared scratch storage for intermediate tables that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("scoped_paths")


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access and that lasts until the application ends.

    The path is under ``spark.checkpoint.dir``. Only a local session may leave that unset, in which
    case the system temp directory is used.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    path = f"{_get_app_scratch_dir(spark.sparkContext, base_dir)}/{label}-{uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, the scratch paths that the current thread created inside the block.

    This prevents long-running jobs, such as streams, from accumulating intermediate tables.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for location in created_paths:
            file_system, path = _resolve_hadoop_path(spark.sparkContext, location)
            file_system.delete(path, True)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    path = create_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark.sparkContext, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


@cache
def _get_app_scratch_dir(context: SparkContext, parent: str) -> str:
    scratch_dir = f"{parent.rstrip('/')}/valuescreen-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(context, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def _resolve_hadoop_path(context: SparkContext, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
