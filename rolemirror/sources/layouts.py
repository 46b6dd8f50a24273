"""Layouts of the six CSV extracts, and resolution of their columns against a header row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


def normalize_header(header: str) -> str:
    """Convert a header to a column name: ``First Name`` becomes ``first_name``."""
    return header.lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize the column names of a DataFrame that was read without a layout."""
    return df.toDF(*map(normalize_header, df.columns))


@dataclass(frozen=True)
class Layout:
    """Column mapping and parsing options for a CSV file.

    Attributes:
        columns: Maps each output column to its source header or 0-based position.
        separator: The field delimiter.
        loose_headers: Whether headers are compared after ``normalize_header``.
    """

    columns: Mapping[str, str | int]
    separator: str = ","
    loose_headers: bool = False

    def spelled(self, header: str) -> str:
        """Return the header as used for matching, normalized if ``loose_headers`` is set."""
        return normalize_header(header) if self.loose_headers else header

    def positions(self, header: Sequence[str]) -> dict[str, int | None]:
        """Map each column to the index of its first match in ``header``, or None if missing."""
        headers = [self.spelled(text) for text in header]

        def find_position(column: str | int) -> int | None:
            if isinstance(column, int):
                return column if column < len(headers) else None
            return (
                headers.index(self.spelled(column))
                if self.spelled(column) in headers
                else None
            )

        return {name: find_position(column) for name, column in self.columns.items()}


# Column headers and positions as exported by the two applications.
SOURCE = Layout(
    {
        "cost_centre_code": "Cost center",
        "name": "Désignation CC",
        "entity": "Entity",
        "controllers": "Controller Name",
        "cfos": "CFO Name",
    }
)
DIRECTORY = Layout(
    {"hr_id": 0, "lastname": 3, "firstname": 4, "user_id": 11, "email": 12}
)
SUPERVISOR_COLUMNS = {"n1_hr_id": 8, "n2_hr_id": 9, "n3_hr_id": 10}
ACCOUNTS = Layout(
    {
        "username": "Username",
        "email": "Email",
        "first_name": "First Name",
        "last_name": "Last Name",
        "employee_id": "Employee ID",
        "role": "Role",
        "user_status": "User Status",
        "delegate_username": "Delegate Username",
    },
    loose_headers=True,
)
CENTRES = Layout(
    {
        "cost_centre": "Cost Centre",
        "cost_centre_code": "Cost Centre Code",
        "cost_centre_owner": "Cost Centre Owner",
        "cost_centre_owner_email": "Cost Centre Owner Email",
        "currency": "CC Currency",
        "company_code": "Company Code",
        "cost_centre_status": "Cost Centre Status",
    },
    separator="|",
)
ASSIGNMENTS = Layout(
    {
        "cost_centre": "Cost Centre",
        "cost_centre_code": "Cost Centre Code",
        "username": "Username",
        "role": "Role",
        "cost_centre_status": "Cost Centre Status",
    }
)
PROFILES = Layout(
    {
        "username": "Username",
        "first_name": "First Name",
        "last_name": "Last Name",
        "display_name": "Display Name",
        "email": "Email",
        "employee_id": "Employee ID",
        "user_title": "User Title",
        "role": "Role",
        "primary_bu_code": "Primary Business Unit Code",
        "primary_supervisor_username": "Primary Supervisor Username",
        "time_zone": "Time Zone",
        "currency": "Currency",
        "signature_authority": "[SA] EUR",
        "user_status": "User Status",
    }
)

EXTRACTS = {
    "source_centres": SOURCE,
    "staff_directory": DIRECTORY,
    "target_accounts": ACCOUNTS,
    "target_centres": CENTRES,
    "target_assignments": ASSIGNMENTS,
    "target_profiles": PROFILES,
}
# The sync doesn't need the directory's supervisor columns, but audits and queries do.
FULL_EXTRACTS = EXTRACTS | {
    "staff_directory": Layout({**DIRECTORY.columns, **SUPERVISOR_COLUMNS})
}
INBOX_KINDS = {
    "source": SOURCE,
    "directory": DIRECTORY,
    "accounts": ACCOUNTS,
    "centres": CENTRES,
}
