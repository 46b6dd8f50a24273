"""Queries for the target's desired state and the uploads needed to reach it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rolemirror.jobs import reports
from rolemirror.jobs.target_copy import apply_to_target_copy
from rolemirror.operators.rows import union_all
from rolemirror.plans import provisioning
from rolemirror.plans.access import GRANT_KEY
from rolemirror.queries.common import (
    build_access_diff,
    resolve_output_folder,
    publish_report,
    get_report_folder,
)
from rolemirror.runtime.session import map_concurrently
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.dataset import Dataset


def resolved_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the desired state: all assignments whose user has an email."""
    return publish_report(
        "resolved_assignments", build_access_diff(spark, data_dir).resolved, output_dir
    )


def unresolved_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report assignments that cannot be uploaded because their user has no email."""
    return publish_report(
        "unresolved_assignments",
        build_access_diff(spark, data_dir).unresolved,
        output_dir,
    )


def required_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role accounts that must exist in the target for this week's assignments."""
    return build_access_diff(spark, data_dir).required_accounts


def existing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows matching a required username, with their current role and status."""
    existing = build_access_diff(spark, data_dir).existing_accounts
    return existing.select("line_no", "username", "email", "role", "user_status")


def accounts_to_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report required accounts that are missing from the target."""
    missing = build_access_diff(spark, data_dir).accounts_to_create
    return publish_report("accounts_to_create", missing, output_dir)


def assignments_to_add(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the upload that adds desired assignments missing from the target."""
    return publish_report(
        "assignments_to_add", build_access_diff(spark, data_dir).to_add, output_dir
    )


def missing_upload_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts required by the assignment upload but missing from the target."""
    return build_access_diff(spark, data_dir).missing_upload_accounts.select(
        "role", "email", "username"
    )


def clone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles cloned for missing accounts, with their new username and role."""
    diff = build_access_diff(spark, data_dir)
    profiles = diff.extracts["target_profiles"]
    clones = provisioning.clone_profiles(
        diff.missing_upload_accounts, profiles, diff.config
    )
    return clones.select(*profiles.columns)


def account_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the upload that creates the missing role accounts from their owners' profiles."""
    return publish_report(
        "account_upload", build_access_diff(spark, data_dir).account_upload, output_dir
    )


def account_upload_one_per_username(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an account upload with one row per username, cloned from the first open profile."""
    diff = build_access_diff(spark, data_dir, one_per_username=True)
    upload = materialize(diff.account_upload, "account-upload")
    reports.write_reports(
        get_report_folder(spark, output_dir), {"account_upload": upload}
    )
    return upload.selectExpr(
        "username",
        "line_no AS profile_line_no",
        "email",
        "role_name",
        "display_name",
        "sa_eur AS signature_authority",
    )


def assignments_to_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the upload that deletes all target assignments absent from the desired state."""
    return publish_report(
        "assignments_to_delete",
        build_access_diff(spark, data_dir).to_delete,
        output_dir,
    )


def guarded_deletions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deletions, skipping unmanaged or unresolved cost centre roles; return all decisions."""
    diff = build_access_diff(
        spark, data_dir, managed_roles_only=True, hold_unresolved=True
    )
    decisions = materialize(diff.deletion_decisions, "deletions")
    upload = {"assignments_to_delete": decisions.filter("decision = 'delete'")}
    reports.write_reports(get_report_folder(spark, output_dir), upload)
    return decisions.select("line_no", *GRANT_KEY, "role", "decision")


def delegate_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all missing delegations and write an upload for those whose main account exists."""
    dataset = Dataset(spark, data_dir)
    missing = provisioning.delegations_to_add(
        dataset["target_accounts"], dataset.config
    )
    delegations = materialize(missing, "delegations")
    upload = delegations.filter("main_exists").drop("main_exists")
    get_report_folder(spark, output_dir).write("delegate_upload", upload)
    return delegations


def build_upload_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all upload files and return their changes with the target's required upload order."""
    change_reports = reports.build_change_reports(
        build_access_diff(spark, data_dir).materialized()
    )
    materialized_reports = map_concurrently(
        spark,
        lambda name: materialize(
            reports.select_report_columns(name, change_reports[name]), name
        ),
        change_reports,
    )
    folder = get_report_folder(spark, output_dir)
    reports.write_reports(folder, materialized_reports)
    reports.write_upload_order(folder)
    changes = union_all(
        materialized_reports[name].withColumns(
            {"upload_order": lit(position), "action": lit(action)}
        )
        for position, (name, action) in enumerate(reports.UPLOADS.items(), start=1)
    )
    return changes.select("upload_order", "action", *GRANT_KEY)


def target_after_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the uploads to a stored copy of the target assignments; count rows by key and origin."""
    diff = build_access_diff(spark, data_dir).materialized()
    synced = apply_to_target_copy(diff, resolve_output_folder(spark, output_dir))
    return synced.groupBy(*GRANT_KEY, "origin").agg(count("*").alias("row_count"))
