"""Queries that normalize the weekly file and resolve its people to email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolemirror.jobs import reports
from rolemirror.jobs.tables import read_current_table, open_tables
from rolemirror.operators.joins import semi_join
from rolemirror.operators.keyed import upsert_columns, upsert_rows
from rolemirror.plans import directory, identity, near_names, roster
from rolemirror.queries.common import (
    resolve_output_folder,
    publish_report,
    build_resolution,
)
from rolemirror.runtime.session import run_concurrently
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.dataset import Dataset


def people_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the weekly file's people lists into rows; malformed entries have a null user id."""
    data = Dataset(spark, data_dir)
    return roster.people_mentions(data["source_centres"], data.config).select(
        "line_no",
        "role",
        "list_pos",
        "cost_centre_code",
        "token",
        "user_id",
        "fullname",
    )


def cost_centre_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per padded cost centre code, taken from the first line with that code."""
    data = Dataset(spark, data_dir)
    return roster.cost_centre_dim(data["source_centres"], data.config)


def people_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per user id, from the last CFO entry or else the last controller entry."""
    return build_resolution(spark, data_dir).named


def assignment_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table of users, roles and cost centres from the weekly file."""
    return build_resolution(spark, data_dir).bridge


def enrich_from_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the weekly file's people with names, email and staff number from the directory."""
    staff = Dataset(spark, data_dir)["staff_directory"]
    return directory.enrich_from_directory(people_dim(spark, data_dir), staff)


def unmatched_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the people with no email in the directory."""
    unmatched = identity.unmatched_people(enrich_from_directory(spark, data_dir))
    return publish_report("unmatched_people", unmatched, output_dir)


def match_by_employee_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose employee id is an unmatched user id; these matches are never applied."""
    unmatched = identity.filter_missing_email(enrich_from_directory(spark, data_dir))
    unmatched_ids = unmatched.selectExpr("user_id AS employee_id")
    matches = semi_join(
        Dataset(spark, data_dir)["target_accounts"], unmatched_ids, ["employee_id"]
    )
    return matches.select(
        "line_no", "employee_id", "username", "email", "role", "user_status"
    )


def name_match_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the open main accounts that contain an unmatched person's name."""
    candidates = build_resolution(spark, data_dir).search.candidates()
    return publish_report("name_match_candidates", candidates, output_dir)


def unexpected_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name matches whose username lacks the main account suffix."""
    return build_resolution(spark, data_dir).search.unexpected_usernames()


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people matched by the name search and those left without a candidate."""
    return build_resolution(spark, data_dir).search.summary()


def resolve_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve by name only if all candidates share one email, to avoid merging distinct people."""
    return build_resolution(spark, data_dir).search.ambiguity()


def apply_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table with each unmatched person updated from their last candidate."""
    return build_resolution(spark, data_dir).users.drop("matched_by")


def resolve_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve emails by directory lookup, then by name; upsert users and write search reports."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    resolution = identity.IdentityResolution(data, data.config, reuse_search=True)
    store = open_tables(spark, folder)
    store.commit(
        {"users": upsert_rows(store.read("users"), resolution.enriched, ["user_id"])}
    )

    search_reports = reports.search_reports(resolution.enriched, resolution.search)
    reports.write_reports(reports.open_reports(spark, folder), search_reports)
    users = materialize(resolution.users, "users")
    store.commit({"users": upsert_rows(store.read("users"), users, ["user_id"])})
    return users


def still_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with no email after directory and name matching, for manual follow-up."""
    return identity.still_unmatched(build_resolution(spark, data_dir).users)


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open main accounts within edit distance 2 of a still-unmatched person's name."""
    data = Dataset(spark, data_dir)
    unmatched, name_index = run_concurrently(
        spark,
        lambda: materialize(still_unmatched(spark, data_dir), "still-unmatched"),
        lambda: near_names.AccountNameIndex(data["target_accounts"], data.config),
    )
    return name_index.matches(unmatched)


def surname_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all accounts that contain a still-unmatched person's surname."""
    data = Dataset(spark, data_dir)
    unmatched = materialize(still_unmatched(spark, data_dir), "still-unmatched")
    return near_names.surname_search(unmatched, data["target_accounts"], data.config)


def apply_confirmed_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manually confirmed matches, which take precedence only over the name search.

    Their emails are upserted into the users table, which is seeded with this week's users if empty.
    """
    resolution = build_resolution(spark, data_dir)
    confirmed = identity.apply_confirmed_matches(
        resolution.users, resolution.extracts["match_reviews"]
    )
    users = materialize(confirmed, "users")
    store = open_tables(spark, resolve_output_folder(spark, output_dir))
    base_users = store.read("users") if store.part_count("users") else users
    reviewed = users.filter("matched_by = 'review'")
    store.commit(
        {
            "users": upsert_columns(
                base_users, reviewed, ["user_id"], ["email"], "review_id"
            )
        }
    )
    return users.select("user_id", "email", "matched_by", "review_id")


def identity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect email changes against the stored users and store this run's users for the next run."""
    resolution = build_resolution(spark, data_dir)
    store = open_tables(spark, resolve_output_folder(spark, output_dir))
    previous_users = read_current_table(store, resolution.extracts, "users")
    store.commit({"users": resolution.users})
    return identity.identity_changes(previous_users, store.read("users"))


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct user ids that resolve to the same email address."""
    return identity.shared_emails(
        materialize(build_resolution(spark, data_dir).users, "users")
    )
