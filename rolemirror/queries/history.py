"""Historical queries over the archive of weekly files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rolemirror.jobs.backfill import WeeklySnapshots
from rolemirror.plans import history
from rolemirror.queries.common import build_access_diff, resolve_output_folder
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.tables import TableStore


def backfill_weekly_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill snapshots of the three tables for every archived week and return row counts."""
    data = Dataset(spark, data_dir)
    snapshots = WeeklySnapshots(spark, resolve_output_folder(spark, output_dir))
    snapshots.backfill(data["source_archive"], data.config)
    return snapshots.loaded_weeks()


def weekly_assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week assignment additions and removals in the archive."""
    data = Dataset(spark, data_dir)
    return history.weekly_assignment_changes(data["source_archive"], data.config)


def assignment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the validity periods of cost centre assignments, for auditing."""
    data = Dataset(spark, data_dir)
    periods = history.assignment_history(data["source_archive"], data.config)
    folder = posixpath.join(resolve_output_folder(spark, output_dir), "history")
    store = TableStore(spark, folder, {"periods": periods.schema.toNullable().toDDL()})
    store.commit({"periods": periods})
    return store.read("periods")


def pending_assignment_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each missing assignment has been pending, to detect failing uploads."""
    diff = build_access_diff(spark, data_dir)
    return history.pending_assignment_age(
        diff.to_add, diff.extracts["source_archive"], diff.config
    )
