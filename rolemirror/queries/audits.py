"""Data-quality checks on the extracts and on the outcome of a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolemirror.plans import (
    damage,
    directory,
    extract_audits,
    provisioning,
    roster,
    sync_audits,
)
from rolemirror.plans.access import AccessDiff
from rolemirror.plans.identity import IdentityResolution
from rolemirror.plans.trail import audit_trail
from rolemirror.queries.common import (
    build_access_diff,
    get_report_folder,
    build_resolution,
)
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.dataset import Dataset


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the extracts for violations of the primary and unique keys the sync relies on."""
    data = Dataset(spark, data_dir)
    return extract_audits.find_extract_key_violations(data, data.config)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target rows that reference a cost centre or account missing from the target."""
    return extract_audits.find_foreign_key_violations(Dataset(spark, data_dir))


def damaged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes, names and emails that parse but are corrupted, and suggest corrections."""
    return damage.damaged_values(Dataset(spark, data_dir))


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting cost centre and person names in the weekly file, and the name retained."""
    data = Dataset(spark, data_dir)
    return extract_audits.source_conflicts(IdentityResolution(data, data.config))


def directory_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directory rows dropped by deduplication, flagging those whose email is lost."""
    return directory.find_dropped_rows(Dataset(spark, data_dir)["staff_directory"])


def centre_master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centres that are missing, obsolete or renamed in the target's master list."""
    data = Dataset(spark, data_dir)
    centres = roster.cost_centre_dim(data["source_centres"], data.config)
    return extract_audits.centre_master_diff(centres, data["target_centres"])


def missing_delegates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find controller and CFO account rows with no delegate."""
    data = Dataset(spark, data_dir)
    return provisioning.missing_delegates(data["target_accounts"], data.config)


def role_account_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open role accounts with a wrong username, role or display name, or no main account."""
    data = Dataset(spark, data_dir)
    accounts = data["target_accounts"]
    profiles = data["target_profiles"]
    return extract_audits.role_account_violations(accounts, profiles, data.config)


def closed_user_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the cost centres still assigned to closed accounts in the target."""
    data = Dataset(spark, data_dir)
    assignments = data["target_assignments"]
    accounts = data["target_accounts"]
    closed_assignments = extract_audits.closed_user_assignments(
        assignments, accounts, data.config
    )
    report_df = materialize(closed_assignments, "closed")
    get_report_folder(spark, output_dir).write("closed_user_assignments", report_df)
    return report_df


def clonable_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who need a new role account and whose email already exists in the target."""
    return sync_audits.clonable_emails(build_access_diff(spark, data_dir))


def unclonable_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required accounts that the account upload skips because there is no profile to clone."""
    return sync_audits.unclonable_accounts(build_access_diff(spark, data_dir))


def surplus_role_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open controller and CFO accounts that have no cost centre after the sync."""
    return sync_audits.surplus_role_accounts(build_access_diff(spark, data_dir))


def unconfirmed_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name matches that the sync applies without manual confirmation."""
    resolution = build_resolution(spark, data_dir)
    return sync_audits.unconfirmed_name_matches(
        resolution, resolution.extracts["match_reviews"]
    )


def revocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of controller and CFO access the weekly file would revoke, per company."""
    diff = build_access_diff(spark, data_dir)
    return sync_audits.revocation_shares(diff, diff.extracts["target_centres"])


def upload_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find additions that will fail because their cost centre or account won't be in the target."""
    diff = build_access_diff(spark, data_dir)
    return sync_audits.upload_preflight(diff, diff.extracts["target_centres"])


def near_miss_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletion and addition pairs that differ only in padding, case or whitespace."""
    diff = build_access_diff(spark, data_dir).materialized(reuse_additions=True)
    return sync_audits.near_miss_assignments(diff)


def dual_role_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centres where the sync would make one person both controller and CFO."""
    return sync_audits.dual_role_holders(build_access_diff(spark, data_dir))


def uncovered_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centres that will have no controller or no CFO after the sync."""
    diff = build_access_diff(spark, data_dir)
    return sync_audits.uncovered_centres(diff, diff.extracts["source_centres"])


def entity_sync_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignments that are resolved and already in the target, per entity."""
    diff = build_access_diff(spark, data_dir)
    return sync_audits.entity_sync_coverage(diff, diff.extracts["source_centres"])


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the weekly run."""
    data = Dataset(spark, data_dir)
    resolution = IdentityResolution(data, data.config, reuse_search=True)
    return sync_audits.stage_row_counts(
        resolution, AccessDiff.from_resolution(resolution).materialized()
    )


def sync_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each kept, added or deleted assignment to the input records that determine it."""
    return audit_trail(build_resolution(spark, data_dir))
