"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rolemirror.runtime import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@cache
def _get_local_temp_folder() -> str:
    """Return a per-process temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="rolemirror-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def _get_application_folder(spark: SparkSession) -> str:
    return posixpath.join(get_shared_folder(spark), spark.sparkContext.applicationId)


def new_folder_path(spark: SparkSession, label: str = "output") -> str:
    """Return a unique path under this application's folder on shared storage."""
    parent = _temporary_folder.get() or _get_application_folder(spark)
    return posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit. Use for jobs that return no DataFrames."""
    with filesystem.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(
    df: DataFrame,
    label: str,
    exit_stack: ExitStack | None = None,
    partition_by: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, computing it only once.

    Besides truncating the lineage, this gives later steps column pruning and accurate size
    statistics. If ``exit_stack`` is given, the table is deleted when the stack closes.
    ``partition_by`` partitions the output by that column to allow partition pruning.
    ``rows_per_file`` caps the rows in each file so that one task's output can be read in parallel.
    """
    spark = df.sparkSession
    if exit_stack is None:
        folder = new_folder_path(spark, label)
    else:
        parent = exit_stack.enter_context(
            filesystem.temporary_folder(spark, _get_application_folder(spark))
        )
        folder = posixpath.join(parent, label)
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)
