"""Streaming jobs that emit each new user or missing assignment in the weekly lines exactly once.

Each batch is deduplicated against the existing output, so no state store is needed. Joins run
within the micro-batch, where a skewed key, such as a person in a third of all lines, is aggregated
before the shuffle or split after it; a streaming join or deduplication would do neither.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from rolemirror.config import SyncConfig
from rolemirror.operators.rows import union_all
from rolemirror.plans.access import GRANT_KEY, AccessDiff
from rolemirror.plans.directory import enrich_from_directory
from rolemirror.plans.history import list_archived_weeks
from rolemirror.plans.roster import ASSIGNMENT_KEY, get_valid_mentions
from rolemirror.sources.dataset import text_schema
from rolemirror.sources.tables import Tables, read_or_empty
from rolemirror.streaming.sink import StreamJob


class _StreamStaticJob(StreamJob):
    """A streaming job that also reads static tables, which don't change while it runs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        static_tables: Tables,
        config: SyncConfig,
    ) -> None:
        super().__init__(spark, folder, config)
        self.standing = static_tables


class NewPeople(_StreamStaticJob):
    """Appends users not in ``stored_users`` to ``people``, with their ``staff_directory`` email."""

    schemas = {"people": "user_id string, email string, needs_matching boolean"}

    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        mentioned_users = (
            get_valid_mentions(batch, self.config).select("user_id").distinct()
        )
        known_users = union_all([self.standing["stored_users"], self.table("people")])
        new_users = mentioned_users.join(known_users, "user_id", "left_anti")
        enriched_users = enrich_from_directory(
            new_users, self.standing["staff_directory"]
        )
        return {"people": enriched_users.withColumn("needs_matching", isnull("email"))}


class AssignmentsToAdd(_StreamStaticJob):
    """Appends assignments missing from ``target_assignments``, resolved via ``stored_users``.

    The output is plain Parquet partitioned by week, for downstream consumers. Writes are
    idempotent: a batch replayed after a failure appends only the rows not yet written.
    """

    schemas = {}

    def additions(self) -> DataFrame:
        """Return all additions emitted so far."""
        schema = f"{text_schema(GRANT_KEY)}, week_date date"
        emitted_df = read_or_empty(self.spark, self._additions_folder(), schema)
        return emitted_df.select("week_date", *GRANT_KEY)

    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        desired_df = get_valid_mentions(batch, self.config).select(
            "week_date", *ASSIGNMENT_KEY
        )
        users = self.standing["stored_users"]
        diff = AccessDiff(desired_df, users, self.standing, self.config)
        missing_df = diff.to_add.select("week_date", *GRANT_KEY).distinct()
        emitted_df = self.additions().filter(
            col("week_date").isin(list_archived_weeks(batch))
        )
        new_df = missing_df.join(emitted_df, missing_df.columns, "left_anti")
        new_df.write.mode("append").partitionBy("week_date").parquet(
            self._additions_folder()
        )
        return {}

    def _additions_folder(self) -> str:
        return posixpath.join(self.folder, "additions")
