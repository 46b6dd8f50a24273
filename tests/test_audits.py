"""Test every audit on a small synthetic organisation against hand-computed expected rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from rolemirror.queries import audits
from rolemirror.queries.catalog import QUERIES
from tests.support import to_multiset, write_dataset


def lines(columns: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(columns.split(), row), line_no=n)
        for n, row in enumerate(rows, start=1)
    ]


def review(review_id: int, user_id: str, email: str, confirmed: bool) -> dict:
    decision = {"user_id": user_id, "email": email, "confirmed": confirmed}
    return decision | {
        "review_id": review_id,
        "reviewed_at": datetime(2025, 1, review_id),
    }


# Ada and Bo are in the directory. Cy, Eve and Fay are matched by name, and Di is unmatched.
ONE = "0000000001"
TABLES = {
    "source_centres": lines(
        "cost_centre_code name entity controllers cfos",
        ("1", "Lab", "FR", "Ada Ash (a)", "Ada Ash (a)"),
        ("01", "Labs", "FR", "Ada B Ash (a)", None),
        ("B", "Shop", "DE", "Bo Birch (b)", "Cy Cole (c)"),
        ("C", "Yard", "DE", "Eve Elm (e), Fay Fir (f)", "Di Dale (d)"),
        (None, "No code", "DE", None, None),
    ),
    "staff_directory": lines(
        "hr_id user_id email",
        ("h1", "a", "ada@x"),
        ("h1", "a", "ada.old@x"),
        ("h2", "b", "bo@x"),
        ("h3", "b", "bo@x"),
    ),
    "target_accounts": lines(
        "username email role user_status delegate_username",
        ("ada@x_SP", "ada@x", "Manager", "Open", None),
        ("ada@x_CONT", "ada@x", "Controller", "Open", "ada@x_SP"),
        ("cy.cole@x_SP", "cy.cole@x", "Manager", None, None),
        ("eve.elm@x_SP", "eve.elm@x", "Manager", "Open", None),
        ("fay.fir@x_SP", "fay.fir@x", "Manager", "Open", None),
        ("gus@x_CFO", "gus@x", "CFO", "Closed", "nobody"),
        ("hal@x_CFO", "hal@x", "Controller", "Open", None),
        ("hal@x_SP", "hal@x", "Manager", "Closed", None),
    ),
    "target_centres": lines(
        "cost_centre_code cost_centre company_code",
        (ONE, "Lab", "F1"),
        ("B", "Store", "D1"),
        ("Z", "Gone", "D1"),
    ),
    "target_assignments": lines(
        "cost_centre_code cost_centre username role",
        (ONE, "Lab", "ada@x_CONT", "Controller"),
        ("1", "Lab", "ADA@x_CFO ", "CFO"),
        ("C", "Yard", "gus@x_CFO", "CFO"),
        ("B", "Store", "hal@x_CFO", "CFO"),
        ("B", "Store", "hal@x_CFO", "CFO"),
        ("B", "Store", "ada@x_SP", "Manager"),
    ),
    "target_profiles": lines(
        "username email role display_name user_status",
        ("ada@x_CONT", "ada@x", "Controller", "Ada Ash", "Open"),
        ("eve.elm@x_SP", "eve.elm@x", "Manager", "Eve Elm", "Open"),
        ("gus@x_CFO", "gus@x", "CFO", None, "Closed"),
        ("hal@x_CFO", "hal@x", "CFO", "Hal (CFO)", None),
    ),
    "match_reviews": [
        review(1, "c", "cy.cole@x", True),
        review(2, "c", "cy.cole@x", False),
        review(3, "e", "eve.elm@x", True),
    ],
    "inbox_files": [
        (1, "first.csv", "source", "same"),
        (2, "other kind.csv", "centres", "same"),
        (3, "again.csv", "source", "same"),
        (4, "no text.csv", "source", None),
        (5, "no text.csv", "source", None),
    ],
}

EXPECTED = {
    "key_violations": [
        ("source_code", ONE, None, None, 2),
        ("source_code", None, None, None, 1),
        ("directory_hr_id", "h1", None, None, 2),
        ("assignment_link", "B", "hal@x_CFO", "CFO", 2),
    ],
    "orphan_rows": [
        ("assignment_centre", 2, "1"),
        ("assignment_centre", 3, "C"),
        ("assignment_user", 2, "ADA@x_CFO "),
        ("account_delegate", 6, "nobody"),
    ],
    "damaged_values": [
        ("target_assignments", 2, "username", "ADA@x_CFO ", "outer_space", "ADA@x_CFO")
    ],
    "source_conflicts": [("centre", ONE, 2, "Lab"), ("person", "a", 2, "Ada Ash")],
    "directory_dropped_rows": [
        (2, "h1", "a", "repeated_hr_id", 1, True),
        (3, "h2", "b", "superseded", 4, False),
    ],
    "centre_master_diff": [
        ("B", "name_differs", "Shop", "Store"),
        ("C", "only_source", "Yard", None),
        ("Z", "only_target", None, "Gone"),
    ],
    "missing_delegates": [(7, "hal@x_CFO", "hal@x", "Controller", "Open")],
    "role_account_violations": [
        ("wrong_username", 7, "hal@x_CFO", "hal@x", "Controller"),
        ("wrong_role", 7, "hal@x_CFO", "hal@x", "Controller"),
        ("no_main_account", 7, "hal@x_CFO", "hal@x", "Controller"),
        ("wrong_display_name", 1, "ada@x_CONT", "ada@x", "Controller"),
    ],
    "closed_user_assignments": [(3, "C", "Yard", "gus@x_CFO", "CFO")],
    "clonable_emails": [("ada@x",), ("cy.cole@x",), ("eve.elm@x",), ("fay.fir@x",)],
    "unclonable_accounts": [
        ("bo@x_CONT", "bo@x", "controller", True, 1),
        ("cy.cole@x_CFO", "cy.cole@x", "cfo", False, 1),
        ("fay.fir@x_CONT", "fay.fir@x", "controller", False, 1),
    ],
    "surplus_role_accounts": [(7, "hal@x_CFO", "hal@x", "Controller")],
    "unconfirmed_name_matches": [
        ("c", "Cy Cole", "cy.cole@x", "rejected", 1),
        ("f", "Fay Fir", "fay.fir@x", "undecided", 1),
    ],
    "revocation_shares": [("F1", 1, 0, 0.0), ("D1", 1, 1, 1.0), (None, 2, 2, 1.0)],
    "upload_preflight": [
        ("B", "bo@x_CONT", False, True),
        ("B", "cy.cole@x_CFO", False, True),
        ("C", "eve.elm@x_CONT", True, False),
        ("C", "fay.fir@x_CONT", True, True),
    ],
    "near_miss_assignments": [(2, "1", "ADA@x_CFO ", ONE, "ada@x_CFO")],
    "dual_role_holders": [(ONE, "ada@x", "a", "a")],
    "uncovered_centres": [("C", "cfo", 1, 1)],
    "entity_sync_coverage": [("FR", 1, 2, 2, 1, 0.5), ("DE", 2, 5, 4, 4, 0.0)],
    "stage_row_counts": [
        ("mentions", 8),
        ("directory_rows", 4),
        ("directory_deduped", 3),
        ("directory_matching", 3),
        ("unmatched_people", 4),
        ("name_match_candidates", 3),
        ("required_accounts", 6),
        ("existing_accounts", 1),
        ("accounts_to_create", 5),
    ],
    "sync_audit_trail": [
        (ONE, "ada@x_CONT", "keep", 1, 1, "a", "directory", 1),
        (ONE, "ada@x_CFO", "add", None, 1, "a", "directory", 1),
        ("B", "bo@x_CONT", "add", None, 3, "b", "directory", 4),
        ("B", "cy.cole@x_CFO", "add", None, 3, "c", "name", 3),
        ("C", "eve.elm@x_CONT", "add", None, 4, "e", "name", 4),
        ("C", "fay.fir@x_CONT", "add", None, 4, "f", "name", 5),
        ("1", "ADA@x_CFO ", "delete", 2, None, None, None, None),
        ("C", "gus@x_CFO", "delete", 3, 4, None, None, None),
        ("B", "hal@x_CFO", "delete", 4, 3, None, None, None),
        ("B", "ada@x_SP", "delete", 6, 3, None, None, None),
    ],
    "repeated_deliveries": [(3, "again.csv", "source", 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    dataset_dir = str(write_dataset(tmp_path_factory.mktemp("organisation"), TABLES))

    def run_query(name):
        return to_multiset(QUERIES[name](spark, dataset_dir))

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


def test_every_audit_has_expected_rows():
    assert {
        name for name in QUERIES if QUERIES[name].__module__ == audits.__name__
    } < set(EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])
