"""Data quality checks on the raw extracts, for issues a run would silently resolve or fail on."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    equal_null,
    isnull,
    lit,
    when,
)

from rolemirror.config import Role, SyncConfig
from rolemirror.functions.people import has_managed_role, is_account_open
from rolemirror.operators.constraints import key_violations, orphan_rows
from rolemirror.operators.joins import anti_join, semi_join
from rolemirror.operators.rows import keep_first, union_labelled
from rolemirror.plans import roster
from rolemirror.plans.identity import IdentityResolution


def find_extract_key_violations(
    extracts: Mapping[str, DataFrame], config: SyncConfig
) -> DataFrame:
    """Return duplicate or missing values in the keys that the sync expects to identify a row."""

    def find_violations(df: DataFrame, keys: Sequence[str], primary: bool) -> DataFrame:
        key_exprs = [
            f"{key} AS key_{position}" for position, key in enumerate(keys, start=1)
        ]
        return key_violations(df, keys, primary=primary).selectExpr(
            *key_exprs, "row_count"
        )

    source = roster.pad_numeric_codes(extracts["source_centres"], config)
    link_keys = ["cost_centre_code", "username", "role"]
    violations_by_rule = {
        "source_code": find_violations(source, ["cost_centre_code"], primary=True),
        "account_username": find_violations(
            extracts["target_accounts"], ["username"], primary=True
        ),
        "directory_hr_id": find_violations(
            extracts["staff_directory"], ["hr_id"], primary=False
        ),
        "assignment_link": find_violations(
            extracts["target_assignments"], link_keys, primary=False
        ),
    }
    return union_labelled(violations_by_rule, "rule_name").select(
        "rule_name", "key_1", "key_2", "key_3", "row_count"
    )


def find_foreign_key_violations(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return target rows that reference a cost centre or account missing from the target."""

    def find_orphans(
        child_df: DataFrame, foreign_key: str, parent_keys: DataFrame
    ) -> DataFrame:
        references = child_df.select("line_no", col(foreign_key).alias("missing_key"))
        return orphan_rows(references, parent_keys.toDF("missing_key"), ["missing_key"])

    accounts = extracts["target_accounts"]
    grants = extracts["target_assignments"]
    profiles = extracts["target_profiles"]
    centres = extracts["target_centres"]
    usernames = accounts.select("username")
    codes = centres.select("cost_centre_code")
    violations_by_rule = {
        "assignment_centre": find_orphans(grants, "cost_centre_code", codes),
        "assignment_user": find_orphans(grants, "username", usernames),
        "account_delegate": find_orphans(accounts, "delegate_username", usernames),
        "profile_supervisor": find_orphans(
            profiles, "primary_supervisor_username", usernames
        ),
    }
    return union_labelled(violations_by_rule, "rule_name").select(
        "rule_name", "line_no", "missing_key"
    )


def source_conflicts(resolution: IdentityResolution) -> DataFrame:
    """Return cost centres and people with several names in the weekly file, and the name kept."""

    def find_conflicts(variants_df: DataFrame, retained_df: DataFrame) -> DataFrame:
        names = variants_df.select(*retained_df.columns).toDF("key_value", "name")
        counts = names.groupBy("key_value").agg(
            count_distinct("name").alias("variants")
        )
        return counts.filter("variants > 1").join(
            retained_df.toDF("key_value", "kept_name"), "key_value"
        )

    source = resolution.extracts["source_centres"]
    config = resolution.config
    lines = roster.filter_lines_with_code(source, config)
    conflicts_by_kind = {
        "centre": find_conflicts(lines, roster.cost_centre_dim(source, config)),
        "person": find_conflicts(resolution.mentions, resolution.named),
    }
    return union_labelled(conflicts_by_kind, "kind")


def centre_master_diff(
    source_centres: DataFrame, target_centres: DataFrame
) -> DataFrame:
    """Return cost centres that exist only in the source or the target, or whose names differ."""
    centres_with_code = target_centres.filter("cost_centre_code IS NOT NULL")
    target = keep_first(centres_with_code, ["cost_centre_code"], "line_no").selectExpr(
        "cost_centre_code", "cost_centre AS target_name", "true AS in_target"
    )
    source = source_centres.selectExpr(
        "cost_centre_code", "name AS source_name", "true AS in_source"
    )
    difference = (
        when(isnull("in_target"), "only_source")
        .when(isnull("in_source"), "only_target")
        .when(~equal_null("source_name", "target_name"), "name_differs")
    )
    return (
        source.join(target, "cost_centre_code", "full")
        .select(
            "cost_centre_code",
            difference.alias("difference"),
            "source_name",
            "target_name",
        )
        .filter("difference IS NOT NULL")
    )


def closed_user_assignments(
    grants: DataFrame, accounts: DataFrame, config: SyncConfig
) -> DataFrame:
    """Return target assignments whose account is closed in every row for that username."""
    statuses = accounts.groupBy("username").agg(
        bool_or(is_account_open(config)).alias("is_open")
    )
    closed_grants = semi_join(grants, statuses.filter("NOT is_open"), ["username"])
    return closed_grants.select(
        "line_no", "cost_centre_code", "cost_centre", "username", "role"
    )


def role_account_violations(
    accounts: DataFrame, profiles: DataFrame, config: SyncConfig
) -> DataFrame:
    """Return open accounts and profiles that violate a role account rule, once per ``rule_name``.

    - ``wrong_username``: the username is not the email followed by the role's suffix;
    - ``wrong_role``: the username has a role's suffix, but the account doesn't have that role;
    - ``no_main_account``: the owner has no open main account;
    - ``wrong_display_name``: the profile's display name lacks the role's display suffix.
    """
    username = col("username")
    email = col("email")
    role_label = col("role")

    def matches_any_role(predicate: Callable[[Role], Column]) -> Column:
        return reduce(or_, map(predicate, config.roles))

    def has_wrong_username(role: Role) -> Column:
        is_valid = username == concat(email, lit(role.username_suffix))
        return (role_label == role.target_label) & ~is_valid.eqNullSafe(True)

    def has_wrong_role(role: Role) -> Column:
        return username.endswith(role.username_suffix) & ~role_label.eqNullSafe(
            role.target_label
        )

    def has_wrong_display_name(role: Role) -> Column:
        is_valid = col("display_name").contains(role.display_suffix.strip())
        return (role_label == role.target_label) & ~is_valid.eqNullSafe(True)

    accounts = accounts.filter(is_account_open(config))
    profiles = profiles.filter(is_account_open(config))
    main_username = concat(email, lit(config.main_suffix))
    role_accounts = accounts.filter(has_managed_role(config)).withColumn(
        "main", main_username
    )
    usernames = accounts.select(username.alias("main"))
    violations_by_rule = {
        "wrong_username": accounts.filter(matches_any_role(has_wrong_username)),
        "wrong_role": accounts.filter(matches_any_role(has_wrong_role)),
        "no_main_account": anti_join(role_accounts, usernames, ["main"]),
        "wrong_display_name": profiles.filter(matches_any_role(has_wrong_display_name)),
    }
    return union_labelled(violations_by_rule, "rule_name").select(
        "rule_name", "line_no", username, email, role_label
    )
