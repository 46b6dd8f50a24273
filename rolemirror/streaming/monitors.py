"""Streaming aggregations over the weekly lines.

Lines can arrive weeks late or be replayed at any time, and none may be dropped. These jobs
therefore use no watermark, and every aggregate is independent of arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    current_timestamp,
    greatest,
    isnull,
    lag,
    lit,
    pmod,
    sort_array,
    timestamp_add,
    xxhash64,
)

from rolemirror.operators.joins import semi_join
from rolemirror.operators.rows import keep_last
from rolemirror.plans.roster import filter_lines_with_code, get_valid_mentions
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.dataset import text_schema
from rolemirror.sources.layouts import SOURCE
from rolemirror.sources.tables import Tables
from rolemirror.streaming.sink import StreamJob


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return keep_last(lines, ["cost_centre_code"], "week_date", -col("line_no"))


def _merge_line_counts(counts: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name)
        for name in ("line_count", "late_lines", "no_code_lines")
    ]
    return counts.groupBy("week_date", "entity").agg(*totals)


def _latest_holders(versions: DataFrame) -> DataFrame:
    return keep_last(versions, ["cost_centre_code", "week_date"], "batch_id")


class LatestCentres(StreamJob):
    """Maintains ``centres``: each cost centre's first line from the latest week it appears in.

    The result is independent of arrival order, so no state is needed beyond the table itself.
    """

    schemas = {
        "centres": f"{text_schema(SOURCE.columns)}, week_date date, line_no bigint"
    }
    merges = {"centres": _get_latest_lines}

    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        return {
            "centres": _get_latest_lines(filter_lines_with_code(batch, self.config))
        }


class WeeklyIntake(StreamJob):
    """Maintains ``intake``: counts of total, late and missing-code lines per week and entity.

    The state store tracks each line so it is counted only in the first batch that contains it. An
    aggregation is used because, unlike ``dropDuplicates``, it merges duplicates before the shuffle.
    """

    schemas = {
        "intake": (
            "week_date date, entity string, line_count bigint, late_lines bigint, "
            "no_code_lines bigint"
        )
    }
    merges = {"intake": _merge_line_counts}
    output_mode = "update"
    due_within = timedelta(hours=48)

    def prepare(self, stream: DataFrame) -> DataFrame:
        deadline = timestamp_add(
            "SECOND",
            lit(self.due_within // timedelta(seconds=1)),
            col("week_date").cast("timestamp_ntz"),
        )
        # In a streaming query this is the micro-batch timestamp, which Spark preserves on replay.
        lines = stream.withColumn("batch_time", current_timestamp())
        return lines.groupBy("line_no", "week_date", "entity").agg(
            F.max((col("received_at") > deadline).cast("int")).alias("late_lines"),
            F.max(isnull("cost_centre_code").cast("int")).alias("no_code_lines"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )

    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        return {
            "intake": _merge_line_counts(
                batch.filter("is_new").withColumn("line_count", lit(1))
            )
        }


class CfoHandovers(StreamJob):
    """Maintains ``holders``: the current and previous CFOs for each cost centre and week.

    The state store holds the CFOs per centre and week. When a batch updates them, the rows for that
    week and the next are rewritten, which corrects or retracts the affected handovers.
    A batch reads only the ``buckets`` containing its updated codes, and merges only those codes.
    """

    schemas = {
        "holders": (
            "cost_centre_code string, week_date date, previous_week date, old_cfos string, "
            "new_cfos string, batch_id bigint, bucket int"
        )
    }
    merges = {"holders": _latest_holders}
    clustered_by = {"holders": "bucket"}
    output_mode = "update"
    buckets = 1024

    def handovers(self) -> DataFrame:
        """Return the weeks in which a cost centre's CFOs differ from its previous week with CFOs."""
        return (
            self.table("holders")
            .filter("old_cfos <> new_cfos")
            .drop("batch_id", "bucket")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        cfos = array_join(sort_array(collect_set("user_id")), ",").alias("new_cfos")
        mentions = get_valid_mentions(stream, self.config).filter("role = 'cfo'")
        return mentions.groupBy("cost_centre_code", "week_date").agg(cfos)

    def changes(self, batch: DataFrame, batch_id: int) -> Tables:
        bucket = pmod(xxhash64("cost_centre_code"), lit(self.buckets)).cast("int")
        updates = materialize(batch.withColumn("bucket", bucket), "holders")
        updates = updates.withColumn("batch_id", lit(batch_id))
        in_updated_bucket = col("bucket").isin(
            updates.agg(collect_set("bucket")).first()[0]
        )
        existing_df = (
            self.unmerged("holders").filter(in_updated_bucket).select(*updates.columns)
        )
        versions = semi_join(existing_df, updates, ["cost_centre_code"]).unionByName(
            updates
        )
        centre_window = Window.partitionBy("cost_centre_code").orderBy("week_date")
        with_previous_df = _latest_holders(versions).withColumns(
            {
                "previous_week": lag("week_date").over(centre_window),
                "old_cfos": lag("new_cfos").over(centre_window),
                "batch_id": greatest("batch_id", lag("batch_id").over(centre_window)),
            }
        )
        return {"holders": with_previous_df.filter(col("batch_id") == batch_id)}
