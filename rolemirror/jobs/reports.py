"""Columns, headers and upload order for the eight reports produced by a weekly run."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rolemirror.plans.access import GRANT_KEY, AccessDiff
from rolemirror.plans.directory import DETAILS
from rolemirror.plans.identity import unmatched_people
from rolemirror.plans.name_search import NameSearch
from rolemirror.plans.roster import ASSIGNMENT_KEY
from rolemirror.runtime.session import map_concurrently
from rolemirror.sources.reports import ReportFolder


def _identity_headers(*columns: str) -> dict[str, str]:
    return {name: name for name in columns}


# Ordered column-to-header mapping for each report. Upload headers are dictated by the target.
HEADERS = {
    "unmatched_people": _identity_headers("code", "user_fullname"),
    "name_match_candidates": _identity_headers(
        "user_id",
        "name_pattern",
        "employee_id",
        "email",
        "username",
        "first_name",
        "last_name",
    ),
    "resolved_assignments": _identity_headers(*ASSIGNMENT_KEY, "fullname", *DETAILS),
    "unresolved_assignments": _identity_headers(*ASSIGNMENT_KEY, "fullname", *DETAILS),
    "accounts_to_create": _identity_headers("email", "role", "username"),
    "assignments_to_add": _identity_headers(*GRANT_KEY),
    "account_upload": {
        "modification_type": "Modification Type",
        "username": "Username",
        "first_name": "First Name",
        "last_name": "Last Name",
        "display_name": "Display Name",
        "email": "Email",
        "employee_id": "Employee ID",
        "title": "Title",
        "role_name": "Role Name",
        "primary_business_unit": "Primary Business Unit",
        "primary_supervisor_username": "Primary Supervisor Username",
        "time_zone": "Time Zone",
        "currency": "Currency",
        "broadcast": "Broadcast",
        "notification": "Notification",
        "login_type": "Login Type",
        "cost_centre_access": "Cost Centre Access",
        "business_unit_access": "Business Unit Access",
        "site_access": "Site Access",
        "sa_eur": "[SA] EUR",
    },
    "assignments_to_delete": _identity_headers(
        "cost_centre_code",
        "cost_centre",
        "username",
        "role",
        "cost_centre_status",
        "cc_username",
    ),
}

SEARCH_REPORTS = ("unmatched_people", "name_match_candidates")

# Maps each upload to its operation, in the order required by the target.
UPLOADS = {
    "account_upload": "create_account",
    "assignments_to_add": "add_assignment",
    "assignments_to_delete": "delete_assignment",
}
UPLOAD_ORDER_FILE = "UPLOAD_ORDER.txt"


def open_reports(
    spark: SparkSession, output_dir: str, single_part: bool = False
) -> ReportFolder:
    """Return the sync report folder under ``output_dir``."""
    return ReportFolder(spark, posixpath.join(output_dir, "reports"), single_part)


def select_report_columns(name: str, df: DataFrame) -> DataFrame:
    """Select the columns of the named report."""
    return df.select(*HEADERS[name])


def write_reports(folder: ReportFolder, reports: Mapping[str, DataFrame]) -> None:
    """Write the given reports concurrently, overwriting existing output."""

    def write_report(name: str) -> None:
        folder.write(
            name,
            select_report_columns(name, reports[name]),
            list(HEADERS[name].values()),
        )

    map_concurrently(folder.spark, write_report, reports)


def read_report(folder: ReportFolder, name: str) -> DataFrame:
    """Read a completed report using its internal column names."""
    return folder.read(name, HEADERS[name])


def search_reports(enriched: DataFrame, search: NameSearch) -> dict[str, DataFrame]:
    """Build the reports of people with no directory email and their candidate accounts."""
    return dict(zip(SEARCH_REPORTS, (unmatched_people(enriched), search.candidates())))


def wanted_reports(diff: AccessDiff) -> dict[str, DataFrame]:
    """Return the source assignments, split by whether an email was resolved."""
    return {
        "resolved_assignments": diff.resolved,
        "unresolved_assignments": diff.unresolved,
    }


def addition_reports(diff: AccessDiff) -> dict[str, DataFrame]:
    """Build the two uploads that grant access, eagerly materializing the additions they share."""
    diff = replace(diff, reuse_additions=True)
    return {"account_upload": diff.account_upload, "assignments_to_add": diff.to_add}


def other_change_reports(diff: AccessDiff) -> dict[str, DataFrame]:
    """Return the change reports that don't depend on the materialized additions."""
    return {
        "accounts_to_create": diff.accounts_to_create,
        "assignments_to_delete": diff.to_delete,
    }


def build_change_reports(diff: AccessDiff) -> dict[str, DataFrame]:
    """Build the three uploads and the report of all accounts missing from the target."""
    return addition_reports(diff) | other_change_reports(diff)


def write_upload_order(folder: ReportFolder) -> None:
    """Write a text file listing the required upload order."""
    lines = [
        "Upload in this order. The target refuses assignments whose account doesn't exist."
    ]
    lines += [f"{position}. {name}" for position, name in enumerate(UPLOADS, start=1)]
    folder.write_note(UPLOAD_ORDER_FILE, "\n".join(lines) + "\n")
