"""Input and output helpers shared by the queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rolemirror.jobs import reports
from rolemirror.plans.access import AccessDiff
from rolemirror.plans.identity import IdentityResolution
from rolemirror.runtime.workspace import materialize, new_folder_path
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.reports import ReportFolder


def build_resolution(
    spark: SparkSession, data_dir: str, **overrides: bool
) -> IdentityResolution:
    """Build the identity resolution for a dataset's weekly file, applying config ``overrides``."""
    data = Dataset(spark, data_dir)
    return IdentityResolution(data, replace(data.config, **overrides))


def build_access_diff(
    spark: SparkSession, data_dir: str, **overrides: bool
) -> AccessDiff:
    """Build the access diff between a dataset's weekly file and its target."""
    return AccessDiff.from_resolution(build_resolution(spark, data_dir, **overrides))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new folder path."""
    return output_dir or new_folder_path(spark)


def get_report_folder(spark: SparkSession, output_dir: str | None) -> ReportFolder:
    """Return the output folder for a query's reports."""
    return reports.open_reports(spark, resolve_output_folder(spark, output_dir))


def publish_report(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Write a weekly report and return its rows, materialized to avoid recomputation."""
    report_df = materialize(reports.select_report_columns(name, df), name)
    reports.write_reports(
        get_report_folder(df.sparkSession, output_dir), {name: report_df}
    )
    return report_df
