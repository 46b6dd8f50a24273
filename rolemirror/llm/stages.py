"""Intermediate tables between pipeline stages, either temporary or persisted for resuming."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rolemirror.llm.corpus import SCHEMAS
from rolemirror.llm.phases import corpus_settings, checkpoint_rows
from rolemirror.runtime import filesystem
from rolemirror.runtime.workspace import temporary_workspace


class TemporaryStageStore:
    """Deletes each table once the next is written, so at most two copies of the corpus exist."""

    def __init__(self, spark: SparkSession, cleanup_stack: ExitStack) -> None:
        self._spark = spark
        self._until = cleanup_stack
        self._last = ExitStack()

    def after(self, name: str, stage: Callable[[], DataFrame]) -> DataFrame:
        """Run and checkpoint a stage, then delete its temporary tables and the previous output."""
        with self._last, temporary_workspace(self._spark):
            self._last = self._until.enter_context(ExitStack())
            return checkpoint_rows(stage(), name, self._last)


class PersistentStageStore:
    """Persists each table in a folder keyed by a hash of the input files and the stages so far.

    A stage is complete once a marker file points to its table. Output from interrupted attempts is
    ignored.
    """

    def __init__(self, spark: SparkSession, corpus: str, folder: str) -> None:
        table_paths = (posixpath.join(corpus, f"{name}.parquet") for name in SCHEMAS)
        input_files = [filesystem.list_entries(spark, path) for path in table_paths]
        self._spark, self._folder = spark, folder
        self._history = hashlib.sha256(repr(input_files).encode())

    def after(self, name: str, stage: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's persisted output, running it only if no earlier run completed it."""
        spark = self._spark
        self._history.update(f"/{name}".encode())
        folder = posixpath.join(
            self._folder, f"{name}-{self._history.hexdigest()[:16]}"
        )
        marker_path = posixpath.join(folder, "FINISHED")
        if not filesystem.exists(spark, marker_path):
            attempt_id = uuid.uuid4().hex
            with temporary_workspace(spark), corpus_settings(spark):
                stage().write.parquet(posixpath.join(folder, attempt_id))
            filesystem.write_text_atomically(spark, marker_path, attempt_id)
        committed_id = filesystem.read_text(
            spark, *filesystem.list_entries(spark, marker_path)
        )
        return spark.read.parquet(posixpath.join(folder, committed_id))


@contextmanager
def stage_tables(
    spark: SparkSession, corpus: str, keep_in: str | None
) -> Iterator[TemporaryStageStore | PersistentStageStore]:
    """Yield a store for stage outputs: persistent in ``keep_in`` if given, otherwise temporary."""
    with ExitStack() as stack:
        yield (
            PersistentStageStore(spark, corpus, keep_in)
            if keep_in
            else TemporaryStageStore(spark, stack)
        )
