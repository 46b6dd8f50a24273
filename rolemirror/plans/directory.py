"""Deduplicate the staff directory to one entry per user id, and report the dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from rolemirror.operators.joins import left_lookup
from rolemirror.operators.rows import keep_first, keep_last, union_labelled

DETAILS = ("lastname", "firstname", "email", "hr_id")


def deduplicate_staff(directory: DataFrame) -> DataFrame:
    """Keep the first row per staff number. Rows with a null staff number form one group."""
    return keep_first(directory, ["hr_id"], "line_no")


def _last_row_per_user(staff: DataFrame) -> DataFrame:
    """Keep the last row per user id, since a rehired employee has several staff numbers."""
    return keep_last(staff.filter("user_id IS NOT NULL"), ["user_id"], "line_no")


def directory_entries(directory: DataFrame) -> DataFrame:
    """Return the names, email and staff number for each user id in the directory."""
    return _last_row_per_user(deduplicate_staff(directory)).select("user_id", *DETAILS)


def get_entry_line_numbers(directory: DataFrame) -> DataFrame:
    """Return the ``line_no`` of the row retained for each user id."""
    return _last_row_per_user(deduplicate_staff(directory)).select("user_id", "line_no")


def enrich_from_directory(users: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join directory details onto users. Unmatched users get nulls, and no rows are added."""
    return users.join(directory_entries(directory), "user_id", "left")


def _find_superseded_rows(df: DataFrame, retained_df: DataFrame, key: str) -> DataFrame:
    """Return the duplicates dropped per key, flagging emails that differ from the retained row."""
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct(key).alias("_group")
    lookup_df = retained_df.select(
        join_key,
        col("line_no").alias("winner_line_no"),
        col("email").alias("winner_email"),
    )
    return (
        left_lookup(df.select("*", join_key), lookup_df, ["_group"])
        .filter("line_no <> winner_line_no")
        .withColumn("email_differs", ~equal_null("email", "winner_email"))
        .drop("_group")
    )


def find_dropped_rows(directory: DataFrame) -> DataFrame:
    """Return each dropped directory row, with the reason and the row that superseded it, if any."""
    staff = deduplicate_staff(directory)
    dropped_by_reason = {
        "repeated_hr_id": _find_superseded_rows(directory, staff, "hr_id"),
        "no_user_id": staff.filter("user_id IS NULL"),
        "superseded": _find_superseded_rows(
            staff.filter("user_id IS NOT NULL"), _last_row_per_user(staff), "user_id"
        ),
    }
    return union_labelled(dropped_by_reason, "reason").select(
        "line_no", "hr_id", "user_id", "reason", "winner_line_no", "email_differs"
    )
