"""Ingest weekly source files into an assignment table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from rolemirror.plans.roster import ASSIGNMENT_KEY, get_valid_mentions
from rolemirror.runtime.workspace import materialize
from rolemirror.sources import inbox
from rolemirror.sources.dataset import text_schema
from rolemirror.sources.layouts import SOURCE
from rolemirror.sources.tables import Tables
from rolemirror.streaming.sink import StreamJob


def _merge_assignment_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*ASSIGNMENT_KEY).agg(
        F.min("first_file_id").alias("first_file_id"), F.sum("files").alias("files")
    )


class InboxIngest(StreamJob):
    """Maintains ``assignments``, each with its first file ID and file count, and ``rejects``.

    The only streaming state is the set of seen file IDs, used to deduplicate redelivered files.
    """

    schemas = {
        "assignments": f"{text_schema(ASSIGNMENT_KEY)}, first_file_id bigint, files bigint",
        "rejects": inbox.REJECTS_SCHEMA,
    }
    merges = {"assignments": _merge_assignment_counts}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("kind = 'source'").dropDuplicates(["file_id"])

    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        parsed_df = materialize(
            inbox.parse_files(batch, {"source": SOURCE}), "parsed-files"
        )
        mentions = get_valid_mentions(
            inbox.get_accepted_records(parsed_df, "source", SOURCE), self.config
        )
        counts = mentions.groupBy(*ASSIGNMENT_KEY).agg(
            F.min("file_id").alias("first_file_id"),
            count_distinct("file_id").alias("files"),
        )
        return {"assignments": counts, "rejects": inbox.get_rejects(parsed_df)}
