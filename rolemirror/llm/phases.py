"""Checkpoint intermediate results between the phases of a corpus-scale job."""

from __future__ import annotations

from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession

from rolemirror.runtime.session import session_settings
from rolemirror.runtime.workspace import materialize

_CORPUS_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_LARGE_ROW_CONF = {
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def checkpoint_rows(
    df: DataFrame,
    label: str,
    cleanup_stack: ExitStack | None = None,
    apart_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back.

    A shuffle of the text is as large as the corpus, and would otherwise stay on executor disks
    until the next garbage collection. Once the table is written, executor loss causes no
    recomputation. The remaining arguments are passed to ``materialize``.
    """
    with corpus_settings(df.sparkSession):
        return materialize(df, label, cleanup_stack, apart_by)


def corpus_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup and zstd compression for writes."""
    return session_settings(spark, _CORPUS_CONF)


def large_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily read and write rows with arrays one at a time, as each holds megabytes."""
    return session_settings(spark, _CORPUS_CONF | _LARGE_ROW_CONF)
