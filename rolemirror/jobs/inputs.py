"""Locate, validate and parse the six input extracts for a weekly run."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rolemirror.config import SyncConfig
from rolemirror.runtime import filesystem
from rolemirror.runtime.session import map_concurrently
from rolemirror.sources.dataset import CONFIG_FILE
from rolemirror.sources.extracts import (
    Extract,
    ExtractError,
    ParsedExtract,
    open_extract,
    require_readable,
)
from rolemirror.sources.file_encodings import require_no_mixed_encodings
from rolemirror.sources.layouts import EXTRACTS, FULL_EXTRACTS, Layout


def resolve_extract_paths(
    week_dir: str, directory_file: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each extract's path. The staff directory rarely changes, so it is kept separately."""
    relative_paths = {name: f"{name}.csv" for name in EXTRACTS} | dict(file_names or {})
    paths = {
        name: posixpath.join(week_dir, file_name)
        for name, file_name in relative_paths.items()
    }
    return paths | {"staff_directory": directory_file}


def open_extracts(
    spark: SparkSession,
    paths: Mapping[str, str],
    config: SyncConfig,
    layouts: Mapping[str, Layout] = EXTRACTS,
) -> dict[str, Extract]:
    """Open each extract in its declared encoding, checking for missing files and columns."""
    if unknown_extracts := set(config.encodings) - set(layouts):
        raise ExtractError(
            f"an encoding is declared for {', '.join(sorted(unknown_extracts))}: no extract"
        )

    def open_by_name(name: str) -> Extract:
        return open_extract(
            spark, paths[name], layouts[name], config.encodings.get(name, "UTF-8")
        )

    return map_concurrently(spark, open_by_name, layouts)


def parse_extracts(
    spark: SparkSession, extracts: Mapping[str, Extract], config: SyncConfig
) -> dict[str, ParsedExtract]:
    """Parse and materialize the extracts concurrently, without failing on malformed records."""
    pad_short_records = config.pad_short_records
    return map_concurrently(
        spark, lambda name: extracts[name].parse(pad_short_records), extracts
    )


def read_extracts(
    spark: SparkSession, extracts: Mapping[str, Extract], config: SyncConfig
) -> dict[str, DataFrame]:
    """Parse and validate the extracts, returning a DataFrame for each.

    Raises:
        ExtractError: If any record is unreadable, or if ``refuse_mixed_encodings`` is set and a
            file has mixed encodings.
    """
    parsed = parse_extracts(spark, extracts, config)
    require_readable(parsed.values())
    if config.refuse_mixed_encodings:
        require_no_mixed_encodings(extracts)
    return {name: extract.rows().drop("was_short") for name, extract in parsed.items()}


def import_week(
    spark: SparkSession, paths: Mapping[str, str], dataset_dir: str, config: SyncConfig
) -> None:
    """Write a week's extracts and config as a new Parquet dataset for queries to run against."""
    tables = read_extracts(
        spark, open_extracts(spark, paths, config, FULL_EXTRACTS), config
    )
    for name, df in tables.items():
        df.write.parquet(posixpath.join(dataset_dir, f"{name}.parquet"))
    filesystem.write_text(
        spark, posixpath.join(dataset_dir, CONFIG_FILE), config.to_json()
    )
