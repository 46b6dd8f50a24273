"""Tests for the reports and tables that queries write, including behaviour on reruns."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from rolemirror.jobs import reports
from rolemirror.jobs.tables import check_tables, import_tables, open_tables
from rolemirror.queries import maintenance, people
from rolemirror.queries.catalog import QUERIES
from rolemirror.sources.dataset import CONFIG_FILE, Dataset
from rolemirror.sources.layouts import INBOX_KINDS
from tests.support import to_multiset, read_csv_parts, write_dataset

UPLOADS = (
    "accounts_to_create",
    "account_upload",
    "assignments_to_add",
    "assignments_to_delete",
)

# For each query, map its output reports or tables to the SQL that produces the expected rows.
REPORTS = {
    **{name: {name: name} for name in reports.HEADERS},
    "closed_user_assignments": {"closed_user_assignments": "closed_user_assignments"},
    "build_upload_files": {name: name for name in UPLOADS},
    "resolve_identities": {
        name: name for name in ("unmatched_people", "name_match_candidates")
    },
    "guarded_deletions": {"assignments_to_delete": "released_deletions"},
    "delegate_upload": {"delegate_upload": "uploadable_delegations"},
}
TABLES = {
    "resolve_identities": {"users": "apply_name_matches"},
    "identity_changes": {"users": "apply_name_matches"},
    "delete_set_null": {"users": "remaining_users"},
    "delete_cascade": {
        "cost_centres": "remaining_centres",
        "cc_users": "delete_cascade",
    },
}


def as_record(row):
    return ["" if value is None else str(value) for value in row]


@pytest.mark.parametrize(
    ("query", "change"),
    [
        (maintenance.insert_if_absent, "inserted"),
        (maintenance.upsert_columns, "outcome = 'inserted'"),
        (maintenance.delete_set_null, "vacated"),
        (people.identity_changes, "true"),
    ],
)
def test_rerun_starts_from_persisted_state(spark, awkward_dir, tmp_path, query, change):
    first_run_df, second_run_df = (
        query(spark, str(awkward_dir), str(tmp_path)) for _ in range(2)
    )
    assert not first_run_df.filter(change).isEmpty()
    assert second_run_df.filter(change).isEmpty()


def test_queries_use_dataset_config(spark, tmp_path):
    line = {"line_no": 1, "cost_centre_code": "7", "cfos": "Ada Stone [x] (u1)"}
    account = {"line_no": 1, "email": "ada.stone@x.example", "role": "Group Manager"}
    write_dataset(tmp_path, {"source_centres": [line], "target_accounts": [account]})
    settings = {
        "code_width": 3,
        "main_role": "Group Manager",
        "contractor_suffix": " [x]",
    }
    (tmp_path / CONFIG_FILE).write_text(json.dumps(settings))
    additions_df = QUERIES["assignments_to_add"](spark, str(tmp_path))
    assert to_multiset(additions_df) == to_multiset(
        [("007", "ada.stone@x.example_CFO")]
    )


def test_writes_account_upload_deduplicated_by_username(spark, awkward_dir, tmp_path):
    result_df = QUERIES["account_upload_one_per_username"](
        spark, str(awkward_dir), str(tmp_path)
    )
    header, records = read_csv_parts(tmp_path / "reports" / "account_upload")
    assert records and header == list(reports.HEADERS["account_upload"].values())
    column_indices = [
        header.index(name) for name in ("Username", "Display Name", "[SA] EUR")
    ]
    expected = result_df.select(
        "username", "display_name", "signature_authority"
    ).collect()
    assert to_multiset(
        [record[i] for i in column_indices] for record in records
    ) == to_multiset(map(as_record, expected))


@pytest.mark.parametrize(
    ("query", "report", "kinds"),
    [
        ("read_source_files", "rejected_source", ["source"]),
        ("read_directory_files", "rejected_directory", ["directory"]),
        ("read_account_files", "rejected_accounts", ["accounts"]),
        ("read_centre_files", "rejected_centres", ["centres"]),
        ("validate_inbox_files", "rejected", list(INBOX_KINDS)),
    ],
)
def test_quarantines_rejected_files_and_records(spark, tmp_path, query, report, kinds):
    # Two synthetic files per kind: one missing required columns and one with a truncated record.
    files, expected = [], []
    for kind, layout in INBOX_KINDS.items():
        column_names = map(
            str, range(13) if kind == "directory" else layout.columns.values()
        )
        files.append((len(files), "odd.csv", kind, "x\n1"))
        files.append(
            (len(files), "cut.csv", kind, layout.separator.join(column_names) + "\ncut")
        )
        if kind in kinds:
            expected.append(["odd.csv", kind, "", "missing_columns", ""])
            expected.append(["cut.csv", kind, "1", "wrong_field_count", "cut"])
    QUERIES[query](
        spark, str(write_dataset(tmp_path, {"inbox_files": files})), str(tmp_path)
    )
    _, records = read_csv_parts(tmp_path / "reports" / report)
    assert to_multiset(record[1:] for record in records) == to_multiset(expected)


@pytest.fixture
def reviewed_dir(tmp_path):
    """Write synthetic users: Ada and Bo have confirmed matches; Old is only in stored tables."""
    review = {"reviewed_at": datetime(2025, 1, 1), "username": "any", "confirmed": True}
    tables = {
        "source_centres": [
            {"line_no": 1, "cost_centre_code": "A", "cfos": "Ada (u1), Bo (u2)"}
        ],
        "match_reviews": [
            review | {"review_id": 1, "user_id": "u1", "email": "ada@new"},
            review | {"review_id": 2, "user_id": "u2", "email": "bo@new"},
        ],
        "stored_centres": [("Z", "Closed down")],
        "stored_users": [
            ("u1", "Ada S", "S", "Ada", "ada@old"),
            ("u9", "Old", "", "", "old@old"),
        ],
        "stored_assignments": [("Z", "u9", "cfo")],
    }
    return str(write_dataset(tmp_path, tables))


@pytest.mark.parametrize(
    ("query", "this_week"),
    [
        (
            people.apply_confirmed_matches,
            [("u1", "Ada S", "ada@new"), ("u2", "Bo", "bo@new")],
        ),
        (people.resolve_identities, [("u1", "Ada", None), ("u2", "Bo", None)]),
    ],
)
def test_upsert_preserves_other_users_and_foreign_keys(
    spark, reviewed_dir, query, this_week
):
    import_tables(open_tables(spark, reviewed_dir), Dataset(spark, reviewed_dir))
    assert to_multiset(
        query(spark, reviewed_dir, reviewed_dir), "user_id"
    ) == to_multiset([["u1"], ["u2"]])
    store = open_tables(spark, reviewed_dir)
    stored_users = to_multiset(store.read("users"), "user_id", "fullname", "email")
    assert stored_users == to_multiset([*this_week, ("u9", "Old", "old@old")])
    check_tables(
        {name: store.read(name) for name in ("cost_centres", "users", "cc_users")}
    )


def test_confirmed_matches_create_users_table_if_missing(spark, reviewed_dir):
    people.apply_confirmed_matches(spark, reviewed_dir, reviewed_dir)
    stored_users = to_multiset(
        open_tables(spark, reviewed_dir).read("users"), "fullname", "email"
    )
    assert stored_users == to_multiset([("Ada", "ada@new"), ("Bo", "bo@new")])
