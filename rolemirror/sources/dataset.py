"""Schemas and readers for a folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rolemirror.config import DEFAULTS, SyncConfig
from rolemirror.runtime import filesystem
from rolemirror.sources.layouts import FULL_EXTRACTS, SOURCE

CONFIG_FILE = "sync_config.json"


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


def _extract_schema(columns: Iterable[str]) -> str:
    """Build an extract schema. ``line_no`` gives the file order for first/last-wins rules."""
    return f"line_no bigint, {text_schema(columns)}"


SCHEMAS = {
    **{name: _extract_schema(layout.columns) for name, layout in FULL_EXTRACTS.items()},
    "source_archive": (
        f"{_extract_schema(SOURCE.columns)}, week_date date, received_at timestamp_ntz"
    ),
    "match_reviews": (
        "review_id bigint, reviewed_at timestamp_ntz, user_id string, fullname string, "
        "username string, email string, first_name string, last_name string, "
        "employee_id string, confirmed boolean"
    ),
    "stored_centres": text_schema(["cost_centre_code", "name"]),
    "stored_users": text_schema(
        ["user_id", "fullname", "lastname", "firstname", "email", "hr_id"]
    ),
    "stored_assignments": text_schema(["cost_centre_code", "user_id", "role"]),
    "inbox_files": "file_id bigint, file_name string, kind string, file_text string",
}


class Dataset(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, each backed by a Parquet file or folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        path = posixpath.join(self._folder, f"{name}.parquet")
        return self._spark.read.schema(SCHEMAS[name]).parquet(path)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    @cached_property
    def config(self) -> SyncConfig:
        """The settings from the folder's ``CONFIG_FILE``, or the defaults if it is missing."""
        files = filesystem.list_entries(
            self._spark, posixpath.join(self._folder, CONFIG_FILE)
        )
        if not files:
            return DEFAULTS
        return SyncConfig.from_json(filesystem.read_text(self._spark, files[0]))

    def stream(self, name: str, bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read a table as a file stream so that a backlog is processed in bounded micro-batches."""
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = posixpath.join(self._folder, f"{{{name}.parquet}}")
        reader = self._spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
