"""Queries that run a streaming job until it has processed all available data in a dataset.

When rerun with the same ``output_dir``, a query processes only the files added since the last run.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rolemirror.queries.common import resolve_output_folder
from rolemirror.sources.dataset import Dataset
from rolemirror.streaming.announcements import AssignmentsToAdd, NewPeople
from rolemirror.streaming.inbox import InboxIngest
from rolemirror.streaming.monitors import CfoHandovers, LatestCentres, WeeklyIntake


def _folder(spark: SparkSession, output_dir: str | None, stream: str) -> str:
    return posixpath.join(resolve_output_folder(spark, output_dir), "streams", stream)


def stream_inbox_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each weekly file in the inbox into an assignments table exactly once."""
    data = Dataset(spark, data_dir)
    job = InboxIngest(spark, _folder(spark, output_dir, "inbox_ingest"), data.config)
    job.catch_up(data.stream("inbox_files"))
    return job.table("assignments")


def stream_latest_centres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record for each cost centre, handling late and duplicate rows."""
    data = Dataset(spark, data_dir)
    job = LatestCentres(
        spark, _folder(spark, output_dir, "latest_centres"), data.config
    )
    job.catch_up(data.stream("source_archive"))
    return job.table("centres").select(
        "cost_centre_code", "week_date", "name", "entity", "controllers", "cfos"
    )


def stream_weekly_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total rows, late rows and rows missing a code, per entity and week."""
    data = Dataset(spark, data_dir)
    job = WeeklyIntake(spark, _folder(spark, output_dir, "weekly_intake"), data.config)
    job.catch_up(data.stream("source_archive"))
    return job.table("intake")


def stream_new_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one record for each person in the stream who is not among the stored users."""
    data = Dataset(spark, data_dir)
    job = NewPeople(spark, _folder(spark, output_dir, "new_people"), data, data.config)
    job.catch_up(data.stream("source_archive"))
    return job.table("people")


def stream_assignments_to_add(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each week's missing assignments as its rows arrive, ahead of the full run."""
    data = Dataset(spark, data_dir)
    folder = _folder(spark, output_dir, "assignments_to_add")
    job = AssignmentsToAdd(spark, folder, data, data.config)
    job.catch_up(data.stream("source_archive"))
    return job.additions()


def stream_cfo_handovers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track CFO changes per cost centre, correcting the history for late-arriving rows."""
    data = Dataset(spark, data_dir)
    job = CfoHandovers(spark, _folder(spark, output_dir, "cfo_handovers"), data.config)
    job.catch_up(data.stream("source_archive"))
    return job.handovers()
