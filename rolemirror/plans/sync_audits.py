"""Audits of the sync output, for review before its files are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rolemirror.functions.people import has_managed_role, is_account_open, target_label
from rolemirror.functions.text import loosened, pad_code
from rolemirror.operators.joins import anti_join, flag_present, left_lookup, semi_join
from rolemirror.operators.pair_join import pair_join
from rolemirror.operators.rows import keep_first, keep_last, row_counts, union_labelled
from rolemirror.plans import roster
from rolemirror.plans.access import GRANT_KEY, AccessDiff
from rolemirror.plans.directory import deduplicate_staff
from rolemirror.plans.identity import IdentityResolution
from rolemirror.plans.provisioning import select_template_profiles


def clonable_emails(diff: AccessDiff) -> DataFrame:
    """Return emails that need a new role account and already have another target account."""
    emails = diff.missing_upload_accounts.select("email").distinct()
    return semi_join(emails, diff.extracts["target_accounts"], ["email"])


def unclonable_accounts(diff: AccessDiff) -> DataFrame:
    """Return required accounts that the account upload skips because they have no template."""
    accounts = diff.extracts["target_accounts"]
    required = diff.to_add.groupBy("username", "email", "role").agg(
        count_distinct("cost_centre_code").alias("waiting_centres")
    )
    missing = anti_join(required, accounts, ["username"])
    profiles = select_template_profiles(diff.extracts["target_profiles"], diff.config)
    skipped = anti_join(missing, profiles, ["email"])
    return flag_present(skipped, accounts, ["email"], "is_known").selectExpr(
        "username", "email", "role", "NOT is_known AS is_new_person", "waiting_centres"
    )


def surplus_role_accounts(diff: AccessDiff) -> DataFrame:
    """Return open account rows with a managed role that no desired assignment requires."""
    accounts = diff.extracts["target_accounts"]
    open_accounts = accounts.filter(
        has_managed_role(diff.config) & is_account_open(diff.config)
    )
    surplus = anti_join(
        open_accounts.filter("username IS NOT NULL"),
        diff.required_accounts,
        ["username"],
    )
    return surplus.select("line_no", "username", "email", "role")


def unconfirmed_name_matches(
    resolution: IdentityResolution, reviews: DataFrame
) -> DataFrame:
    """Return users granted access through an unconfirmed name match, with assignment counts.

    ``verdict`` is ``rejected`` if the latest review decision for the user and email rejects the
    match, and ``undecided`` if there is no decision.
    """
    decided_reviews = reviews.filter("confirmed IS NOT NULL")
    latest_reviews = keep_last(
        decided_reviews, ["user_id", "email"], "reviewed_at", "review_id"
    )
    assignment_counts = resolution.bridge.groupBy("user_id").agg(
        count("*").alias("assignments")
    )
    verdict = when(isnull("confirmed"), "undecided").otherwise("rejected")
    return (
        resolution.users.filter("matched_by = 'name'")
        .join(
            latest_reviews.select("user_id", "email", "confirmed"),
            ["user_id", "email"],
            "left",
        )
        .filter("confirmed IS NOT TRUE")
        .join(assignment_counts, "user_id")
        .select("user_id", "fullname", "email", verdict.alias("verdict"), "assignments")
    )


def revocation_shares(diff: AccessDiff, target_centres: DataFrame) -> DataFrame:
    """Compute the share of each company's managed assignments absent from the desired state.

    A share near 1 suggests that the weekly file omits the company or was truncated.
    """
    managed = diff.extracts["target_assignments"].filter(has_managed_role(diff.config))
    current_grants = managed.select(*GRANT_KEY).dropna().distinct()
    flagged = flag_present(current_grants, diff.resolved, GRANT_KEY, "is_wanted")
    centres = keep_first(target_centres, ["cost_centre_code"], "line_no")
    return (
        left_lookup(flagged, centres, ["cost_centre_code"])
        .groupBy("company_code")
        .agg(count("*").alias("held"), count_if(~col("is_wanted")).alias("unwanted"))
        .withColumn("unwanted_share", col("unwanted") / col("held"))
    )


def revocation_totals(diff: AccessDiff) -> DataFrame:
    """Return one row counting managed assignments currently ``held`` and due to be ``revoked``.

    Counts distinct (code, username) pairs. Deletions blocked by a guard do not count as revoked.
    """
    sides = {"held": diff.extracts["target_assignments"], "revoked": diff.to_delete}
    managed = union_labelled(sides, "side").filter(has_managed_role(diff.config))
    pairs = managed.select("side", *GRANT_KEY).dropna().distinct()
    return pairs.agg(*(count_if(col("side") == side).alias(side) for side in sides))


def upload_preflight(diff: AccessDiff, target_centres: DataFrame) -> DataFrame:
    """Return additions that the target will reject even after the account upload is loaded."""
    profiles = select_template_profiles(diff.extracts["target_profiles"], diff.config)
    pairs = diff.to_add.select(*GRANT_KEY, "email").distinct()
    pairs = flag_present(pairs, target_centres, ["cost_centre_code"], "has_centre")
    pairs = flag_present(
        pairs, diff.extracts["target_accounts"], ["username"], "has_account"
    )
    pairs = flag_present(pairs, profiles, ["email"], "gets_account")
    return pairs.selectExpr(
        *GRANT_KEY,
        "NOT has_centre AS centre_missing",
        "NOT (has_account OR gets_account) AS account_missing",
    ).filter("centre_missing OR account_missing")


def near_miss_assignments(diff: AccessDiff) -> DataFrame:
    """Join deletions to additions whose keys differ only in padding, case or spaces."""
    normalised_keys = [
        pad_code(loosened("cost_centre_code"), diff.config.code_width).alias("code"),
        loosened("username").alias("account"),
    ]

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        rename_map = {
            "cost_centre_code": f"{side}_code",
            "username": f"{side}_username",
        }
        return df.select("*", *normalised_keys).withColumnsRenamed(rename_map)

    deletions = prepare_join_side(
        diff.to_delete.select("line_no", *GRANT_KEY), "target"
    )
    additions = prepare_join_side(diff.to_add.select(*GRANT_KEY).distinct(), "wanted")
    return pair_join(deletions, additions, "code", "account").drop("code", "account")


def dual_role_holders(diff: AccessDiff) -> DataFrame:
    """Find emails that would hold multiple roles in one cost centre, with a user ID per role."""
    holder_ids = [
        F.min(when(col("role") == role.name, col("user_id"))).alias(f"{role.name}_id")
        for role in diff.config.roles
    ]
    has_multiple_roles = (F.min("role") != F.max("role")).alias("has_several")
    holders = diff.resolved.groupBy("cost_centre_code", "email").agg(
        *holder_ids, has_multiple_roles
    )
    return holders.filter("has_several").drop("has_several")


def uncovered_centres(diff: AccessDiff, source: DataFrame) -> DataFrame:
    """Find cost centre roles unassigned after the sync, with listed and current holder counts."""
    join_keys = ["cost_centre_code", "role"]
    codes = (
        roster.filter_lines_with_code(source, diff.config)
        .select("cost_centre_code")
        .distinct()
    )
    centre_roles = codes.withColumn(
        "role", explode(lit([role.name for role in diff.config.roles]))
    )
    assignment_counts = diff.assignments.groupBy(*join_keys).agg(
        count("*").alias("named_people"), count("email").alias("resolved")
    )
    holder_counts = (
        diff.extracts["target_assignments"]
        .groupBy("cost_centre_code", col("role").alias("label"))
        .agg(count_distinct("username").alias("current_holders"))
    )
    return (
        centre_roles.join(assignment_counts, join_keys, "left")
        .filter("coalesce(resolved, 0) = 0")
        .withColumn("label", target_label(diff.config))
        .join(holder_counts, ["cost_centre_code", "label"], "left")
        .select(*join_keys, "named_people", "current_holders")
        .fillna(0)
    )


def entity_sync_coverage(diff: AccessDiff, source: DataFrame) -> DataFrame:
    """Count the assignments per entity that are desired, resolved, and still to be added."""
    current_grants = diff.extracts["target_assignments"]
    flagged = flag_present(diff.with_usernames, current_grants, GRANT_KEY, "is_granted")
    centre_counts = flagged.groupBy("cost_centre_code").agg(
        count("*").alias("assignments"),
        count("email").alias("resolved"),
        count_if(isnotnull("email") & ~col("is_granted")).alias("to_add"),
    )
    totals = [F.sum(name).alias(name) for name in ("assignments", "resolved", "to_add")]
    return (
        roster.first_centre_lines(source, diff.config)
        .join(centre_counts, "cost_centre_code", "left")
        .groupBy("entity")
        .agg(count("*").alias("centres"), *totals)
        .fillna(0)
        .withColumn("in_sync_share", expr("try_divide(resolved - to_add, assignments)"))
    )


def stage_row_counts(resolution: IdentityResolution, diff: AccessDiff) -> DataFrame:
    """Count the rows at each pipeline stage to show where records are dropped."""
    directory = resolution.extracts["staff_directory"]
    staff = deduplicate_staff(directory)
    stages = {
        "mentions": resolution.mentions,
        "directory_rows": directory,
        "directory_deduped": staff,
        "directory_matching": semi_join(staff, resolution.enriched, ["user_id"]),
        "required_accounts": diff.required_accounts,
        "existing_accounts": diff.existing_accounts,
        "accounts_to_create": diff.accounts_to_create,
    }
    # The summary counts user-account pairs without generating them.
    search_counts = resolution.search.summary().selectExpr(
        "unmatched AS unmatched_people", "candidate_pairs AS name_match_candidates"
    )
    return row_counts(stages, "stage").unionByName(
        search_counts.unpivot([], None, "stage", "row_count")
    )
