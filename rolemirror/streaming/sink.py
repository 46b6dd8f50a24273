"""Exactly-once sink that writes streaming micro-batches to stored tables."""

from __future__ import annotations

import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rolemirror.config import SyncConfig
from rolemirror.runtime.session import session_settings
from rolemirror.runtime.workspace import temporary_workspace
from rolemirror.sources.tables import Tables, TableStore, conform_to_schema

MergeFn = Callable[[DataFrame], DataFrame]

# Without a watermark, state grows unbounded. RocksDB keeps it on disk instead of on the heap, and
# changelog checkpointing writes only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one folder.

    Each batch appends only its own changes, in one commit that also records the batch ID, so a
    batch replayed after a restart is not written twice. Tables in ``merges`` are merge-on-read and
    can hold several changes per key. Once a table has ``max_parts`` parts, it is compacted into
    one. Tables in ``clustered_by`` are sorted by the given column on write, which enables data
    skipping for filters on that column.
    """

    schemas: ClassVar[Mapping[str, str]]
    merges: ClassVar[Mapping[str, MergeFn]] = {}
    clustered_by: ClassVar[Mapping[str, str]] = {}
    output_mode: ClassVar[str] = "append"
    max_parts = 16

    def __init__(self, spark: SparkSession, folder: str, config: SyncConfig) -> None:
        self.spark = spark
        self.folder = folder
        self.config = config
        self._store = TableStore(spark, posixpath.join(folder, "tables"), self.schemas)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        """Return the rows to append to each table for one prepared micro-batch."""

    def table(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        df = self.unmerged(name)
        needs_merge = name in self.merges and self._store.part_count(name) > 1
        return self.merges[name](df) if needs_merge else df

    def unmerged(self, name: str) -> DataFrame:
        """Return all stored changes to a table, so callers can filter them before merging."""
        return self._store.read(name)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", posixpath.join(self.folder, "checkpoint"))
            .foreachBatch(self._store_batch)
        )
        # A streaming query copies the session configuration when it starts.
        with _start_lock, session_settings(self.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == self._store.progress.get("batch"):
            # Already committed, but the state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_workspace(self.spark):
            append = dict(self.changes(batch, batch_id))
            to_compact = [
                name
                for name in append
                if self._store.part_count(name) >= self.max_parts
            ]
            replace = {
                name: self._compacted(name, append.pop(name)) for name in to_compact
            }
            progress = {"batch": batch_id}
            self._store.commit(
                self._clustered(replace), self._clustered(append), progress=progress
            )

    def _clustered(self, tables: Tables) -> Tables:
        columns = {
            name: column for name, column in self.clustered_by.items() if name in tables
        }
        return dict(tables) | {
            name: tables[name].hint("rebalance", column).sortWithinPartitions(column)
            for name, column in columns.items()
        }

    def _compacted(self, name: str, changes: DataFrame) -> DataFrame:
        df = conform_to_schema(changes, self.schemas[name]).unionByName(
            self._store.read(name)
        )
        return self.merges[name](df) if name in self.merges else df
