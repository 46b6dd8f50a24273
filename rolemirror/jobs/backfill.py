"""Backfill weekly snapshots of the cost centre, user and assignment tables from the archive."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    xxhash64,
)

from rolemirror.config import SyncConfig
from rolemirror.jobs.tables import TABLE_SCHEMAS, build_source_tables
from rolemirror.operators.partitions import get_num_shuffle_partitions
from rolemirror.operators.rows import union_labelled
from rolemirror.plans.roster import people_mentions
from rolemirror.runtime.session import map_concurrently, session_settings
from rolemirror.sources.tables import TableStore, conform_to_schema, read_or_empty

_COUNT_COLUMNS = {
    "cost_centres": "centres",
    "users": "people",
    "cc_users": "assignments",
}
_WEEKS_TABLE = "weeks"
_WEEKS_SCHEMA = (
    "week_date date, centres bigint, people bigint, assignments bigint, malformed bigint, "
    "checksum string, load string"
)
# Use small partitions: exploded rows are many times larger than the input Spark sizes tasks by.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


class WeeklySnapshots:
    """Table snapshots partitioned by week, with a manifest that tracks each week's location.

    A week is committed to the manifest only after all three tables are written, and reloads write
    to new directories. An interrupted backfill leaves each week either unchanged or fully replaced.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = posixpath.join(output_dir, "snapshots")
        self._register = TableStore(spark, self._folder, {_WEEKS_TABLE: _WEEKS_SCHEMA})

    def loaded_weeks(self) -> DataFrame:
        """Return the table row counts and malformed entry count for each loaded week."""
        return self._register.read(_WEEKS_TABLE).drop("checksum", "load")

    def read(self, table: str, week: date) -> DataFrame:
        """Read one weekly partition of a table without scanning the others."""
        manifest_row = (
            self._register.read(_WEEKS_TABLE).filter(col("week_date") == week).first()
        )
        if manifest_row is None:
            raise LookupError(f"the week of {week} is not loaded")
        partition_path = posixpath.join(
            self._folder, table, manifest_row["load"], f"week_date={week}"
        )
        return read_or_empty(self._spark, partition_path, TABLE_SCHEMAS[table])

    def backfill(
        self,
        archive_df: DataFrame,
        config: SyncConfig,
        weeks_per_step: int = 13,
        lines_per_task: int = 100_000,
    ) -> list[date]:
        """Load weeks that are new or whose data or config has changed, and return their dates.

        Weeks are loaded in batches of ``weeks_per_step`` that share Spark jobs, so an interruption
        loses at most one batch. Each batch gets a shuffle partition per ``lines_per_task`` lines,
        so larger weeks increase the task count rather than the task size.
        """
        line_hash = xxhash64(*archive_df.columns, lit(repr(config))).cast(
            "decimal(28, 0)"
        )
        checksum = F.sum(line_hash).cast("string").alias("checksum")
        weeks_df = archive_df.groupBy("week_date").agg(
            checksum, count("*").alias("lines")
        )
        stale_df = weeks_df.join(
            self._register.read(_WEEKS_TABLE), ["week_date", "checksum"], "left_anti"
        )
        pending_weeks = sorted(stale_df.collect())
        for start in range(0, len(pending_weeks), weeks_per_step):
            batch = pending_weeks[start : start + weeks_per_step]
            min_partitions = sum(week.lines for week in batch) // lines_per_task + 1
            shuffle_conf = {
                "spark.sql.shuffle.partitions": str(
                    max(min_partitions, get_num_shuffle_partitions(archive_df))
                )
            }
            with session_settings(self._spark, _SMALL_PARTITION_CONF | shuffle_conf):
                self._load(
                    archive_df,
                    config,
                    {week.week_date: week.checksum for week in batch},
                )
        return [week.week_date for week in pending_weeks]

    def _load(
        self, archive_df: DataFrame, config: SyncConfig, checksums: Mapping[date, str]
    ) -> None:
        in_batch = col("week_date").isin(list(checksums))
        batch_df = archive_df.filter(in_batch)
        load_id = uuid.uuid4().hex
        # Duplicate archive lines produce duplicate rows, which the table builders deduplicate.
        tables = build_source_tables(batch_df, config, per=["week_date"])

        def write_snapshot(table: str) -> DataFrame:
            load_path = posixpath.join(self._folder, table, load_id)
            schema = f"{TABLE_SCHEMAS[table]}, week_date date"
            conform_to_schema(tables[table], schema).write.partitionBy(
                "week_date"
            ).parquet(load_path)
            return self._spark.read.schema(schema).parquet(load_path)

        snapshots = map_concurrently(self._spark, write_snapshot, tables)
        malformed_df = people_mentions(batch_df, config).filter("user_id IS NULL")
        dfs_by_metric = {_COUNT_COLUMNS[table]: df for table, df in snapshots.items()}
        dfs_by_metric["malformed"] = malformed_df.select(
            "week_date", "line_no", "role", "list_pos"
        ).distinct()
        count_exprs = [
            count_if(col("counted") == name).alias(name) for name in dfs_by_metric
        ]
        counts_df = (
            union_labelled(dfs_by_metric, "counted")
            .groupBy("week_date")
            .agg(*count_exprs)
        )

        week_checksums = arrays_zip(lit(list(checksums)), lit(list(checksums.values())))
        loaded_weeks_df = (
            self._spark.range(1)
            .select(
                inline(week_checksums).alias("week_date", "checksum"),
                lit(load_id).alias("load"),
            )
            .join(counts_df, "week_date", "left")
            .fillna(0)
        )
        other_weeks_df = self._register.read(_WEEKS_TABLE).filter(~in_batch)
        self._register.commit(
            {_WEEKS_TABLE: other_weeks_df.unionByName(loaded_weeks_df)}
        )
