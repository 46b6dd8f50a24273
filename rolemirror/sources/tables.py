"""Parquet table storage with atomic multi-table commits.

Plain Parquet can't be overwritten while it is being read, and a failed overwrite loses the table.
So every write goes to a new folder, and a versioned JSON manifest, written last, lists the folders
that make up each table. Folders from superseded or incomplete writes are ignored, not deleted.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rolemirror.runtime import filesystem
from rolemirror.runtime.session import map_concurrently

Tables = Mapping[str, DataFrame]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in existing_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, StructType.fromDDL(schema)))


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    if not folders:
        return conform_to_schema(spark.range(0).limit(0), schema)
    return spark.read.schema(schema).parquet(*folders)


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it doesn't exist."""
    return _read_folders(
        spark, [folder] if filesystem.exists(spark, folder) else [], schema
    )


class TableStore:
    """Versioned tables stored in one folder. Concurrent writers are not supported.

    Attributes:
        progress: Job progress recorded by the last commit. It is committed atomically with the
            tables, so a restarted job knows exactly what they contain.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        self._version = 0
        self._parts: dict[str, list[str]] = {}
        self._drafts: dict[tuple[str, DataFrame], str] = {}
        self.progress: dict[str, Any] = {}
        entries = filesystem.list_entries(spark, posixpath.join(folder, "commits"))
        if commits := [entry for entry in entries if entry.is_data]:
            latest_commit = json.loads(filesystem.read_text(spark, commits[-1]))
            self._version = latest_commit["version"]
            self._parts = latest_commit["tables"]
            self.progress = latest_commit["progress"]

    def read(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it was never written."""
        return self._read_parts(name, self._parts.get(name, []))

    def part_count(self, name: str) -> int:
        """Return the number of parts (one per write) in a table; zero if it was never written."""
        return len(self._parts.get(name, []))

    def unused_folders(self) -> list[str]:
        """List folders of superseded or incomplete writes, safe to delete if no job is running."""
        return [
            entry.path
            for name in self._schemas
            for entry in filesystem.list_entries(
                self._spark, posixpath.join(self._folder, name)
            )
            if f"{name}/{entry.name}" not in self._parts.get(name, [])
        ]

    def draft(self, tables: Tables) -> Tables:
        """Stage new table contents, invisible to readers, and return DataFrames that read them.

        The result can be used downstream immediately. Committing it doesn't rewrite any data.
        """
        parts = self._write_all(tables)
        staged = {name: self._read_parts(name, [part]) for name, part in parts.items()}
        self._drafts.update(
            {(name, staged[name]): part for name, part in parts.items()}
        )
        return staged

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        *,
        progress: Mapping[str, Any] | None = None,
        check: Callable[[Tables], None] | None = None,
    ) -> None:
        """Atomically write to any number of tables, creating those that don't exist.

        Args:
            replace: Full replacement contents per table. May be derived from the current contents.
            append: Rows to append per table. As with ``replace``, missing columns are set to null.
            progress: The new value of ``progress``.
            check: Validation callback that receives the resulting tables and can raise to abort.
        """
        replace, append = replace or {}, append or {}
        parts = dict(self._parts)
        for name, part in self._write_all({**replace, **append}).items():
            parts[name] = [*parts.get(name, []), part] if name in append else [part]
        if check:
            check(
                {
                    name: self._read_parts(name, parts.get(name, []))
                    for name in self._schemas
                }
            )

        version = self._version + 1
        progress = dict(progress or {})
        filesystem.write_text_atomically(
            self._spark,
            posixpath.join(self._folder, "commits", f"{version:010d}.json"),
            json.dumps({"version": version, "tables": parts, "progress": progress}),
        )
        self._version, self._parts, self.progress = version, parts, progress

    def _write_all(self, tables: Tables) -> dict[str, str]:
        return map_concurrently(
            self._spark, lambda name: self._write(name, tables[name]), tables
        )

    def _write(self, name: str, df: DataFrame) -> str:
        if staged_part := self._drafts.pop((name, df), None):
            return staged_part
        part = f"{name}/{self._version + 1:010d}-{uuid.uuid4().hex[:8]}"
        conform_to_schema(df, self._schemas[name]).write.parquet(
            posixpath.join(self._folder, part)
        )
        return part

    def _read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        paths = [posixpath.join(self._folder, part) for part in parts]
        return _read_folders(self._spark, paths, self._schemas[name])
