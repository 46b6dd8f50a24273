"""Test that streams match batch results regardless of ordering, batching, replays and restarts."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rolemirror.config import DEFAULTS
from rolemirror.queries import streams
from rolemirror.queries.catalog import QUERIES
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.tables import TableStore
from rolemirror.streaming import monitors
from rolemirror.streaming.inbox import InboxIngest
from rolemirror.streaming.sink import STATE_SETTINGS, StreamJob
from tests.awkward import make_edge_case_tables
from tests.support import add_part, to_multiset, get_final_plan, run_sql_file

STREAMING_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_despite_out_of_order_data_replays_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables(seed=1)
    streaming_table = (
        "inbox_files" if name == "stream_inbox_ingest" else "source_archive"
    )
    rows = tables.pop(streaming_table)
    random.Random(9).shuffle(rows)
    for table, static_rows in tables.items():
        add_part(tmp_path, table, static_rows)
    monkeypatch.setattr(StreamJob, "max_parts", 2)
    original_commit = TableStore.commit

    def run_stream():
        return QUERIES[name](spark, str(tmp_path), str(tmp_path / "output"))

    def crash_before_commit(*_args, **_kwargs):
        raise InterruptedError

    def crash_after_commit(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    for part_index, failing_commit in enumerate(
        [None, crash_before_commit, crash_after_commit, None]
    ):
        replayed_rows = rows[part_index - 1 :: 8] if part_index else []
        add_part(tmp_path, streaming_table, rows[part_index::4] + replayed_rows)
        if failing_commit:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(TableStore, "commit", failing_commit)
                run_stream()
        run_stream()

    assert to_multiset(run_stream()) == run_sql_file(awkward_dir, name)


def test_late_data_updates_and_retracts_handovers(spark, tmp_path):
    week_1, week_2, week_3 = (date(2025, 1, day) for day in (6, 13, 20))

    def process_batch(*lines):
        rows = [
            {"cost_centre_code": "A", "week_date": week, "cfos": cfos}
            for week, cfos in lines
        ]
        add_part(tmp_path, "source_archive", rows)
        handovers_df = streams.stream_cfo_handovers(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return to_multiset(handovers_df.drop("cost_centre_code"))

    assert process_batch((week_1, "(a)"), (week_3, "(b),(a)")) == to_multiset(
        [(week_3, week_1, "a", "a,b")]
    )
    assert process_batch((week_2, "(a),(b)")) == to_multiset(
        [(week_2, week_1, "a", "a,b")]
    )
    assert not process_batch((week_1, "(b)"))


def test_redelivered_invalid_file_is_quarantined_once(spark, tmp_path):
    # Deliver the same synthetic file twice; it is missing the required columns.
    for _ in range(2):
        add_part(tmp_path, "inbox_files", [(1, "bad.csv", "source", "Entity\nFR")])
        assert streams.stream_inbox_ingest(
            spark, str(tmp_path), str(tmp_path)
        ).isEmpty()
    job = InboxIngest(spark, str(tmp_path / "streams" / "inbox_ingest"), DEFAULTS)
    assert to_multiset(job.table("rejects"), "file_name", "reason") == to_multiset(
        [("bad.csv", "missing_columns")]
    )


@pytest.mark.parametrize("job_class", [monitors.WeeklyIntake, monitors.CfoHandovers])
def test_uses_rocksdb_state_store_with_default_session(
    spark, awkward_dir, tmp_path, job_class
):
    stream_df = Dataset(spark, str(awkward_dir)).stream("source_archive")
    query = job_class(spark, str(tmp_path), DEFAULTS).start(
        stream_df, availableNow=True
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].customMetrics["rocksdbPutCount"] > 0
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_handover_batch_merges_only_affected_cost_centres(spark, tmp_path, monkeypatch):
    def process_batch(day, cost_centre_codes):
        line = {"week_date": date(2025, 1, day), "cfos": f"(u{day})"}
        add_part(
            tmp_path,
            "source_archive",
            [line | {"cost_centre_code": c} for c in cost_centre_codes],
        )
        return streams.stream_cfo_handovers(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    process_batch(6, [f"C{n}" for n in range(300)])
    original_merge = monitors._latest_holders
    merge_calls = []

    def merge_spy(versions_df):
        merge_calls.append(
            (to_multiset(versions_df, "cost_centre_code"), get_final_plan(versions_df))
        )
        return original_merge(versions_df)

    monkeypatch.setattr(monitors, "_latest_holders", merge_spy)
    assert to_multiset(
        process_batch(13, ["C7"]), "cost_centre_code", "new_cfos"
    ) == to_multiset([("C7", "u13")])
    ((merged_codes, plan),) = merge_calls
    assert merged_codes == {("C7",): 2}
    assert "EqualTo(bucket," in plan
