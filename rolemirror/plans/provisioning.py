"""Build the uploads that create role accounts and delegate them to their owner's main account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, isnull, lit

from rolemirror.config import SyncConfig
from rolemirror.functions.people import (
    has_managed_role,
    is_account_open,
    lookup_role_value,
    target_label,
)
from rolemirror.operators.joins import anti_join, flag_present, inner_join
from rolemirror.operators.rows import keep_first

# Maps profile columns to their names in the account upload schema.
UPLOAD_NAMES = {
    "user_title": "title",
    "role": "role_name",
    "primary_bu_code": "primary_business_unit",
    "signature_authority": "sa_eur",
}


def select_template_profiles(profiles: DataFrame, config: SyncConfig) -> DataFrame:
    """Select profiles to clone: all, or the first open one per email with ``one_per_username``."""
    if config.one_per_username:
        return keep_first(
            profiles.filter(is_account_open(config)), ["email"], "line_no"
        )
    return profiles


def clone_profiles(
    missing_accounts: DataFrame, profiles: DataFrame, config: SyncConfig
) -> DataFrame:
    """Clone the templates matching each missing account's email, using its username and role.

    Accounts without a matching template are dropped.
    """
    clones = inner_join(
        select_template_profiles(profiles, config).drop("username", "role"),
        missing_accounts,
        ["email"],
    )
    display_name = concat(
        "display_name", lookup_role_value(config, lambda role: role.display_suffix)
    )
    return clones.withColumns(
        {"display_name": display_name, "role": target_label(config)}
    )


def add_upload_constants(profiles: DataFrame, config: SyncConfig) -> DataFrame:
    """Add the constant columns of the account upload."""
    constants = {name: lit(value) for name, value in config.upload_constants.items()}
    return profiles.withColumns(constants)


def account_upload(clones: DataFrame, config: SyncConfig) -> DataFrame:
    """Build the account upload from cloned profiles by renaming columns and adding constants."""
    return add_upload_constants(clones.withColumnsRenamed(UPLOAD_NAMES), config)


def missing_delegates(accounts: DataFrame, config: SyncConfig) -> DataFrame:
    """Return account rows that have a managed role but no delegate."""
    undelegated = accounts.filter(
        has_managed_role(config) & isnull("delegate_username")
    )
    return undelegated.select("line_no", "username", "email", "role", "user_status")


def delegations_to_add(accounts: DataFrame, config: SyncConfig) -> DataFrame:
    """Return open role accounts that are not yet delegated to their owner's main account.

    ``main_exists`` flags whether the main account is in the target, a prerequisite for the upload.
    """
    main_username = concat("email", lit(config.main_suffix)).alias("delegate_username")
    role_accounts = accounts.filter(has_managed_role(config) & is_account_open(config))
    desired = role_accounts.select("username", main_username).dropna().distinct()
    missing = anti_join(desired, accounts, ["username", "delegate_username"])
    existing_usernames = accounts.selectExpr("username AS delegate_username")
    flagged = flag_present(
        missing, existing_usernames, ["delegate_username"], "main_exists"
    )
    return flagged.select("username", "delegate_username", "main_exists")
