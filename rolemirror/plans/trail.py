"""Audit trail linking each decision to keep, grant or revoke access to its input records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct, when

from rolemirror.functions.people import build_role_username
from rolemirror.operators.joins import inner_join, left_lookup
from rolemirror.operators.rows import union_all, union_labelled
from rolemirror.plans import roster
from rolemirror.plans.access import GRANT_KEY
from rolemirror.plans.directory import get_entry_line_numbers
from rolemirror.plans.identity import IdentityResolution


def get_email_lineage(resolution: IdentityResolution) -> DataFrame:
    """Return each resolved user's ``email``, ``matched_by`` method and source line number.

    ``identity_line_no`` refers to the directory or, for name matches, to the accounts extract.
    """
    directory_matches = resolution.enriched.join(
        get_entry_line_numbers(resolution.extracts["staff_directory"]), "user_id"
    )
    sources = {
        "directory": directory_matches,
        "name": resolution.search.applied_matches(),
    }
    resolved = union_labelled(sources, "matched_by").filter("email IS NOT NULL")
    return resolved.selectExpr(
        "user_id", "email", "matched_by", "line_no AS identity_line_no"
    )


def audit_trail(resolution: IdentityResolution) -> DataFrame:
    """Return one row per (cost centre, username) pair in the desired state or the target.

    ``action`` is ``keep``, ``add`` or ``delete``, before deletion guards are applied.
    ``target_line_no`` identifies the first target record with the pair. Desired pairs carry the
    ``source_line_no`` and ``user_id`` of their first mention, plus that user's lineage from
    ``get_email_lineage``. For other pairs, ``source_line_no`` is the cost centre's first line,
    which does not list the holder, or null if the centre is no longer in the weekly file. Pairs
    with a null key are included but are never part of the desired state.
    """
    config = resolution.config
    extracts = resolution.extracts
    mentions = inner_join(
        resolution.mentions, get_email_lineage(resolution), ["user_id"]
    )
    lineage = struct("line_no", "list_pos", "user_id", "matched_by", "identity_line_no")
    desired_grants = mentions.select(
        "cost_centre_code",
        build_role_username(config).alias("username"),
        lineage.alias("reason"),
    )
    current_grants = extracts["target_assignments"].selectExpr(
        *GRANT_KEY, "line_no AS target_line_no"
    )
    # Union and aggregate instead of a full join: it is null-safe and deduplicates before the shuffle.
    pairs = union_all([desired_grants, current_grants]).groupBy(*GRANT_KEY)
    pairs = pairs.agg(
        *(F.min(name).alias(name) for name in ("reason", "target_line_no"))
    )

    centres = roster.filter_lines_with_code(extracts["source_centres"], config).groupBy(
        "cost_centre_code"
    )
    centres = centres.agg(F.min("line_no").alias("centre_line_no"))
    action = when(isnull("reason"), "delete").when(isnull("target_line_no"), "add")
    return left_lookup(pairs, centres, ["cost_centre_code"]).select(
        *GRANT_KEY,
        action.otherwise("keep").alias("action"),
        "target_line_no",
        coalesce("reason.line_no", "centre_line_no").alias("source_line_no"),
        *("reason.user_id", "reason.matched_by", "reason.identity_line_no"),
    )
