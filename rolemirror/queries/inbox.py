"""Queries that read and validate the inbox files delivered for the next run.

Queries that parse the files quarantine rejected files and records in a CSV report, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rolemirror.queries.common import get_report_folder
from rolemirror.runtime.workspace import materialize
from rolemirror.sources import inbox
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.layouts import INBOX_KINDS


def _quarantine_rejects(
    parsed: DataFrame, report: str, output_dir: str | None
) -> DataFrame:
    materialized = materialize(parsed, "parsed-files")
    get_report_folder(parsed.sparkSession, output_dir).write(
        report, inbox.get_rejects(materialized)
    )
    return materialized


def _read_accepted_records(
    spark: SparkSession, data_dir: str, kind: str, output_dir: str | None
) -> DataFrame:
    files = Dataset(spark, data_dir)["inbox_files"].filter(col("kind") == kind)
    parsed = inbox.parse_files(files, {kind: INBOX_KINDS[kind]})
    materialized = _quarantine_rejects(parsed, f"rejected_{kind}", output_dir)
    return inbox.get_accepted_records(materialized, kind, INBOX_KINDS[kind])


def read_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the weekly files in the inbox, mapping columns by header."""
    return _read_accepted_records(spark, data_dir, "source", output_dir)


def read_directory_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the staff directory files in the inbox, mapping columns by position."""
    return _read_accepted_records(spark, data_dir, "directory", output_dir)


def read_centre_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the target's pipe-delimited cost centre files in the inbox."""
    return _read_accepted_records(spark, data_dir, "centres", output_dir)


def read_account_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the user reports in the inbox, allowing headers to vary in case and spacing."""
    return _read_accepted_records(spark, data_dir, "accounts", output_dir)


def validate_inbox_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each inbox file's status with its accepted and rejected record counts."""
    parsed = inbox.parse_files(Dataset(spark, data_dir)["inbox_files"]).drop("values")
    return inbox.summarize_file_status(
        _quarantine_rejects(parsed, "rejected", output_dir)
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries, whose records would be double-counted."""
    return inbox.find_duplicate_files(Dataset(spark, data_dir)["inbox_files"])
