"""Weekly audit job: run data quality checks on the CSV extracts before uploading.

The audit writes only under ``<output>/audit``, so it can share an output directory with the sync
without affecting its tables or uploads. Findings are reported but do not fail the job.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rolemirror.config import DEFAULTS, SyncConfig
from rolemirror.jobs.inputs import resolve_extract_paths, open_extracts, read_extracts
from rolemirror.operators.rows import validate_regex, search_text_columns
from rolemirror.plans import (
    directory,
    extract_audits,
    hierarchy,
    identity,
    roster,
    sync_audits,
)
from rolemirror.plans.access import AccessDiff
from rolemirror.plans.provisioning import missing_delegates
from rolemirror.runtime.session import map_concurrently
from rolemirror.runtime.workspace import temporary_workspace
from rolemirror.sources.layouts import FULL_EXTRACTS
from rolemirror.sources.reports import ReportFolder
from rolemirror.sources.tables import Tables


class _AuditContext:
    """Inputs for the audit reports. Shared intermediate results are computed lazily."""

    def __init__(self, extracts: Tables, config: SyncConfig, expression: str) -> None:
        self.extracts = extracts
        self.config = config
        self.expression = expression
        self.source = extracts["source_centres"]
        self.staff = extracts["staff_directory"]
        self.accounts = extracts["target_accounts"]
        self.centres = extracts["target_centres"]
        self.people = identity.IdentityResolution(
            extracts, config, reuse_search=True, reuse_stages=True
        )

    @cached_property
    def diff(self) -> AccessDiff:
        return AccessDiff.from_resolution(self.people).materialized(
            reuse_additions=True
        )


AUDITS: Mapping[str, Callable[[_AuditContext], DataFrame]] = {
    "key_violations": lambda ctx: extract_audits.find_extract_key_violations(
        ctx.extracts, ctx.config
    ),
    "orphan_rows": lambda ctx: extract_audits.find_foreign_key_violations(ctx.extracts),
    "source_conflicts": lambda ctx: extract_audits.source_conflicts(ctx.people),
    "directory_dropped_rows": lambda ctx: directory.find_dropped_rows(ctx.staff),
    "missing_supervisors": lambda ctx: hierarchy.missing_supervisors(ctx.staff),
    "centre_master_diff": lambda ctx: extract_audits.centre_master_diff(
        roster.cost_centre_dim(ctx.source, ctx.config), ctx.centres
    ),
    "missing_delegates": lambda ctx: missing_delegates(ctx.accounts, ctx.config),
    "closed_user_assignments": lambda ctx: extract_audits.closed_user_assignments(
        ctx.extracts["target_assignments"], ctx.accounts, ctx.config
    ),
    "unexpected_usernames": lambda ctx: ctx.people.search.unexpected_usernames(),
    "still_unmatched": lambda ctx: identity.still_unmatched(ctx.people.users),
    "shared_emails": lambda ctx: identity.shared_emails(ctx.people.users),
    "near_miss_assignments": lambda ctx: sync_audits.near_miss_assignments(ctx.diff),
    "dual_role_holders": lambda ctx: sync_audits.dual_role_holders(ctx.diff),
    "uncovered_centres": lambda ctx: sync_audits.uncovered_centres(
        ctx.diff, ctx.source
    ),
    "unclonable_accounts": lambda ctx: sync_audits.unclonable_accounts(ctx.diff),
    "upload_preflight": lambda ctx: sync_audits.upload_preflight(ctx.diff, ctx.centres),
    "stage_row_counts": lambda ctx: sync_audits.stage_row_counts(ctx.people, ctx.diff),
    "search_text_columns": lambda ctx: search_text_columns(
        ctx.accounts, ctx.expression
    ),
}


def open_audit_reports(spark: SparkSession, output_dir: str) -> ReportFolder:
    """Return the audit report folder under ``output_dir``."""
    return ReportFolder(spark, posixpath.join(output_dir, "audit"))


def run_weekly_audit(
    spark: SparkSession,
    week_dir: str,
    directory_file: str,
    expression: str,
    output_dir: str,
    config: SyncConfig = DEFAULTS,
    *,
    reports: Collection[str] = tuple(AUDITS),
    file_names: Mapping[str, str] | None = None,
) -> dict[str, list[str]]:
    """Audit a week's extracts, overwrite the selected ``reports`` and return their column names.

    Extract paths are resolved as in ``run_weekly_sync``. In a report, ``line_no`` is the record's
    position in its extract. ``expression`` is the case-insensitive regex that
    ``search_text_columns`` applies to the accounts.

    Raises:
        ExtractError: If a file, a column or a record can't be read.
        RegexError: If the expression is invalid. Both errors are raised before writing any output.
    """
    if unknown_reports := set(reports) - set(AUDITS):
        raise ValueError(f"there is no report {', '.join(sorted(unknown_reports))}")
    validate_regex(spark, expression)
    paths = resolve_extract_paths(week_dir, directory_file, file_names)
    extracts = open_extracts(spark, paths, config, FULL_EXTRACTS)
    with temporary_workspace(spark):
        ctx = _AuditContext(read_extracts(spark, extracts, config), config, expression)
        findings = {name: AUDITS[name](ctx) for name in reports}
        folder = open_audit_reports(spark, output_dir)
        map_concurrently(
            spark, lambda name: folder.write(name, findings[name]), findings
        )
    return {name: df.columns for name, df in findings.items()}
