from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull, raise_error, upper

from rolemirror.config import DEFAULTS
from rolemirror.jobs.backfill import WeeklySnapshots
from rolemirror.jobs.tables import check_tables, open_tables, build_source_tables
from rolemirror.operators.constraints import ConstraintError
from rolemirror.plans.history import assignment_history
from rolemirror.runtime.filesystem import exists
from rolemirror.runtime.session import run_pipelined, map_concurrently, session_settings
from rolemirror.runtime.workspace import (
    materialize,
    get_shared_folder,
    temporary_workspace,
)
from rolemirror.sources.dataset import SCHEMAS, Dataset
from rolemirror.sources.tables import TableStore
from tests.support import to_multiset, create_df

TABLE_SCHEMAS = {"one": "a string, b string", "two": "a string"}


def test_tables_start_empty_and_support_overwrite_and_append(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLE_SCHEMAS)
    assert (store.read("one").columns, store.read("one").count()) == (["a", "b"], 0)
    store.commit({"one": create_df(spark, "a", ["x"])})
    store.commit({"one": store.read("one").withColumn("b", upper("a"))})
    store.commit(append={"one": create_df(spark, "a", ["y"])}, progress={"step": 3})

    reopened_store = TableStore(spark, str(tmp_path), TABLE_SCHEMAS)
    assert to_multiset(reopened_store.read("one")) == to_multiset(
        [("x", "X"), ("y", None)]
    )
    assert reopened_store.progress == {"step": 3}
    (superseded_dir,) = reopened_store.unused_folders()
    assert "one/0000000001-" in superseded_dir


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLE_SCHEMAS)
    store.commit({"one": create_df(spark, "a", ["x"])})
    failing_df = spark.range(1).select(raise_error("disk full").alias("a"))
    with pytest.raises(Exception, match="disk full"):
        store.commit({"one": create_df(spark, "a", ["y"]), "two": failing_df})
    assert to_multiset(
        TableStore(spark, str(tmp_path), TABLE_SCHEMAS).read("one")
    ) == to_multiset([("x", None)])


def test_draft_is_written_once_and_invisible_until_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLE_SCHEMAS)
    first_draft = store.draft({"one": create_df(spark, "a", ["x"])})
    second_draft = store.draft({"one": first_draft["one"].withColumn("b", upper("a"))})
    assert TableStore(spark, str(tmp_path), TABLE_SCHEMAS).read("one").isEmpty()
    for draft, row in ((first_draft, ("x", None)), (second_draft, ("x", "X"))):
        store.commit(draft)
        assert to_multiset(
            TableStore(spark, str(tmp_path), TABLE_SCHEMAS).read("one")
        ) == to_multiset([row])
    assert len(list((tmp_path / "one").iterdir())) == 2


def test_pipelined_actions_run_in_order_while_later_ones_are_prepared(spark):
    executed, all_prepared = [], Event()

    def generate_actions():
        yield lambda: executed.append(all_prepared.wait(30))
        yield from (partial(executed.append, letter) for letter in "abc")
        all_prepared.set()
        raise LookupError

    with pytest.raises(LookupError):
        run_pipelined(spark, generate_actions())
    assert executed == [True, *"abc"]


def test_pipelined_actions_stop_after_first_failure(spark):
    executed, all_prepared = [], Event()

    def fail():
        all_prepared.wait(30)
        raise InterruptedError

    def generate_actions():
        yield from (fail, partial(executed.append, "late"))
        all_prepared.set()
        raise LookupError

    with pytest.raises(InterruptedError):
        run_pipelined(spark, generate_actions())
    assert not executed


def test_rejects_commit_from_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        TableStore(spark, str(tmp_path), TABLE_SCHEMAS) for _ in range(2)
    )
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_rejects_commit_with_key_constraint_violations(spark, tmp_path):
    store = open_tables(spark, str(tmp_path))
    tables = {
        "users": create_df(spark, "user_id", ["u", "u"]),
        "cc_users": create_df(
            spark, "cost_centre_code, user_id, role", [("1", "u", "cfo")]
        ),
    }
    with pytest.raises(
        ConstraintError, match="cc_users without cost centre: 1; users key: 1"
    ):
        store.commit(tables, check=check_tables)
    assert store.read("users").isEmpty()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_temporary_workspace_removes_only_its_own_files(spark):
    def materialize_file(label):
        return materialize(spark.range(1), label).inputFiles()[0]

    existing_path = materialize_file("before")
    with temporary_workspace(spark):
        temporary_path = map_concurrently(spark, materialize_file, ["within"])["within"]
    assert [exists(spark, path) for path in (existing_path, temporary_path)] == [
        True,
        False,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_backfill_resumes_and_reloads_only_weeks_with_late_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    archive_df = Dataset(spark, str(awkward_dir))["source_archive"]
    weeks = sorted(
        week for (week,) in archive_df.select("week_date").distinct().collect()
    )
    on_time_df = archive_df.filter(
        (col("week_date") != weeks[0]) | isnull("cost_centre_code")
    )
    original_commit = TableStore.commit

    def crash_after_commit(store, *args):
        original_commit(store, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", crash_after_commit)
        WeeklySnapshots(spark, str(tmp_path)).backfill(
            on_time_df, DEFAULTS, weeks_per_step=2
        )

    snapshots = WeeklySnapshots(spark, str(tmp_path))
    assert snapshots.read("cc_users", weeks[0]).isEmpty()
    with pytest.raises(LookupError):
        snapshots.read("cc_users", weeks[2])
    assert snapshots.backfill(on_time_df, DEFAULTS) == weeks[2:]
    assert snapshots.backfill(archive_df, DEFAULTS) == weeks[:1]
    assert snapshots.backfill(archive_df, DEFAULTS) == []
    assert to_multiset(snapshots.loaded_weeks(), "week_date") == to_multiset(
        [week] for week in weeks
    )
    for week in weeks[:2]:
        week_df = archive_df.filter(col("week_date") == week)
        for table, expected_df in build_source_tables(week_df, DEFAULTS).items():
            assert to_multiset(
                snapshots.read(table, week), *expected_df.columns
            ) == to_multiset(expected_df)


def test_backfill_parallelism_scales_with_weekly_row_count(spark, tmp_path):
    lines = [
        {
            "line_no": n,
            "week_date": date(2020, 1, 6),
            "cost_centre_code": f"C{n}",
            "cfos": "A (a)",
        }
        for n in range(1000)
    ]
    snapshots = WeeklySnapshots(spark, str(tmp_path))
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        archive_df = create_df(spark, SCHEMAS["source_archive"], lines)
        snapshots.backfill(archive_df, DEFAULTS, lines_per_task=100)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    stored_df = spark.read.parquet(
        *map(str, (tmp_path / "snapshots" / "cc_users").iterdir())
    )
    rows_per_file = [
        count for _, count in stored_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 1000
    assert max(rows_per_file) < 200


def test_assignment_history_supports_more_than_64_weeks(spark):
    weeks = [date(2020, 1, 6) + timedelta(weeks=offset) for offset in range(140)]
    lines = [
        {
            "week_date": week,
            "cost_centre_code": "A",
            "cfos": "" if n in (62, 100) else "Ada (u1)",
        }
        for n, week in enumerate(weeks)
    ]
    periods_df = assignment_history(
        create_df(spark, SCHEMAS["source_archive"], lines), DEFAULTS
    )
    assert to_multiset(periods_df, "valid_from", "valid_to", "weeks") == to_multiset(
        [(weeks[0], weeks[62], 62), (weeks[63], weeks[100], 37), (weeks[101], None, 39)]
    )
