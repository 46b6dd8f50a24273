"""Individual sync steps, each run over a whole table, for inspecting an extract or a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rolemirror.config import CONTROLLER
from rolemirror.functions.people import (
    has_main_suffix,
    has_managed_role,
    is_account_open,
)
from rolemirror.functions.text import concat_or_null
from rolemirror.operators import joins, rows
from rolemirror.plans import access, directory, name_search, provisioning, roster
from rolemirror.queries.common import get_report_folder, build_resolution
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.layouts import EXTRACTS, PROFILES

# Matches names that exports often corrupt: those with particles, apostrophes or carons.
EDGE_CASE_NAME_REGEX = "van[ ._-]?der|^o'|š"


def _build_stored_diff(spark: SparkSession, data_dir: str) -> access.AccessDiff:
    """Build the access diff between a previous run's tables and the target."""
    data = Dataset(spark, data_dir)
    return access.AccessDiff(
        data["stored_assignments"], data["stored_users"], data, data.config
    )


def first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first ``count`` rows of the weekly file, in file order."""
    return rows.first_rows(Dataset(spark, data_dir)["source_centres"], count, "line_no")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each of the six extracts."""
    data = Dataset(spark, data_dir)
    return rows.row_counts({name: data[name] for name in EXTRACTS}, "extract_name")


def search_text_columns(
    spark: SparkSession, data_dir: str, regex: str = EDGE_CASE_NAME_REGEX
) -> DataFrame:
    """Find account rows where any text column contains a case-insensitive match for ``regex``."""
    return rows.search_text_columns(Dataset(spark, data_dir)["target_accounts"], regex)


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the profiles as CSV with the target's headers, then read the files back."""
    profiles = Dataset(spark, data_dir)["target_profiles"].select(*PROFILES.columns)
    folder = get_report_folder(spark, output_dir)
    folder.write("profiles", profiles, list(PROFILES.columns.values()))
    return folder.read("profiles", PROFILES.columns)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the directory columns used by the users table."""
    return Dataset(spark, data_dir)["staff_directory"].select(
        "user_id", *directory.DETAILS
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the profile columns to match the account upload schema."""
    return Dataset(spark, data_dir)["target_profiles"].withColumnsRenamed(
        provisioning.UPLOAD_NAMES
    )


def add_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the account upload's constant columns to the profiles."""
    data = Dataset(spark, data_dir)
    return provisioning.add_upload_constants(data["target_profiles"], data.config)


def filter_equals(
    spark: SparkSession, data_dir: str, role: str = CONTROLLER.target_label
) -> DataFrame:
    """Return target accounts whose role equals ``role``."""
    return Dataset(spark, data_dir)["target_accounts"].filter(col("role") == role)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target accounts with any role that the sync manages."""
    data = Dataset(spark, data_dir)
    return data["target_accounts"].filter(has_managed_role(data.config))


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target accounts that are not closed, including those with a null status."""
    data = Dataset(spark, data_dir)
    return data["target_accounts"].filter(is_account_open(data.config))


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target accounts with a null employee id, which can only be matched by name."""
    return Dataset(spark, data_dir)["target_accounts"].filter("employee_id IS NULL")


def filter_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target accounts whose username ends with the main account suffix."""
    data = Dataset(spark, data_dir)
    return data["target_accounts"].filter(has_main_suffix(data.config))


def left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stored assignments to user details, which are null for vacant assignments."""
    return _build_stored_diff(spark, data_dir).assignments


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directory rows whose user id appears in the weekly file."""
    data = Dataset(spark, data_dir)
    mentions = roster.get_valid_mentions(data["source_centres"], data.config)
    matched_staff = joins.semi_join(data["staff_directory"], mentions, ["user_id"])
    return matched_staff.select("line_no", "user_id", *directory.DETAILS)


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts required by the stored assignments but missing from the target."""
    return _build_stored_diff(spark, data_dir).accounts_to_create.select(
        "email", "role", "username"
    )


def composite_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of stored and target assignments, by code and username."""
    diff = _build_stored_diff(spark, data_dir)
    differences = rows.union_labelled(
        {"stored": diff.to_add, "target": diff.unwanted}, "only_in"
    )
    return differences.select("only_in", *access.GRANT_KEY)


def pattern_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored user to all accounts that match their name pattern."""
    data = Dataset(spark, data_dir)
    search = name_search.NameSearch(
        data["stored_users"], data["target_accounts"], data.config
    )
    return search.candidates().select("user_id", "name_pattern", "line_no", "username")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct target assignments."""
    assignments = Dataset(spark, data_dir)["target_assignments"]
    return assignments.select(*access.GRANT_KEY, "role").distinct()


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the directory by staff number, keeping the first row."""
    staff = directory.deduplicate_staff(Dataset(spark, data_dir)["staff_directory"])
    return staff.select("line_no", "user_id", *directory.DETAILS)


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weekly file's names by user id and role, keeping the last occurrence."""
    mentions = build_resolution(spark, data_dir).mentions
    last_mentions = rows.keep_last(mentions, ["user_id", "role"], "line_no", "list_pos")
    return last_mentions.select("user_id", "role", "fullname")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a previous run's assignments with this week's, keeping duplicates."""
    data = Dataset(spark, data_dir)
    mentions = roster.get_valid_mentions(data["source_centres"], data.config)
    return rows.union_all(
        [data["stored_assignments"], mentions.select(*roster.ASSIGNMENT_KEY)]
    )


def union_with_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union controllers and CFOs into one row per user id, giving CFO entries precedence."""
    user_names = keep_last(spark, data_dir)
    roles = Dataset(spark, data_dir).config.roles
    by_role = [user_names.filter(col("role") == role.name) for role in roles]
    return rows.union_with_precedence(by_role, ["user_id"])


def pad_numeric_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros of the weekly file's numeric codes."""
    data = Dataset(spark, data_dir)
    return roster.pad_numeric_codes(data["source_centres"], data.config)


def explode_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the weekly file's controller lists into one row per entry."""
    controller_lists = Dataset(spark, data_dir)["source_centres"].select(
        "line_no", CONTROLLER.source_column
    )
    return roster.explode_people(controller_lists, CONTROLLER.source_column)


def unpivot_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the weekly file to one row per line and role."""
    data = Dataset(spark, data_dir)
    return roster.unpivot_roles(data["source_centres"], data.config)


def name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name search pattern for each person in the weekly file."""
    resolution = build_resolution(spark, data_dir)
    return name_search.name_patterns(resolution.named, resolution.config)


def role_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target username required by each stored assignment."""
    assignments = _build_stored_diff(spark, data_dir).with_usernames
    return assignments.select(*roster.ASSIGNMENT_KEY, "username")


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target assignments with the composite key that identifies each for deletion."""
    return access.composite_keys(Dataset(spark, data_dir)["target_assignments"])


def concat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each directory row's full name, surname first, or null if either part is missing."""
    fullname = concat_or_null(" ", "lastname", "firstname").alias("fullname")
    return Dataset(spark, data_dir)["staff_directory"].select(
        "line_no", "user_id", fullname
    )
