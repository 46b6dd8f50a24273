"""Compare the access required by the weekly file with the access granted in the target."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rolemirror.config import SyncConfig
from rolemirror.functions.people import (
    has_managed_role,
    build_role_username,
    target_label,
)
from rolemirror.functions.text import concat_or_null
from rolemirror.operators.joins import anti_join, flag_present, left_lookup, semi_join
from rolemirror.plans import provisioning
from rolemirror.plans.identity import IdentityResolution
from rolemirror.runtime.workspace import materialize

# Composite key of an assignment in the target. The role is implied by the username.
GRANT_KEY = ("cost_centre_code", "username")


def composite_keys(grants: DataFrame) -> DataFrame:
    """Add ``cc_username``, the key that identifies an assignment in the target's deletion upload."""
    return grants.withColumn("cc_username", concat_or_null("_", *GRANT_KEY))


@dataclass(frozen=True)
class AccessDiff:
    """Missing and excess access in the target. Each result is planned lazily on first use.

    Attributes:
        bridge: The required assignments.
        users: The assigned users, with their emails where resolved.
        extracts: Must contain ``target_accounts``, ``target_assignments`` and ``target_profiles``.
        config: The sync configuration.
        stored: A materialized copy of ``assignments``, set by ``materialized``.
        reuse_additions: Materialize ``to_add``, for callers that also need the account upload.
    """

    bridge: DataFrame
    users: DataFrame
    extracts: Mapping[str, DataFrame]
    config: SyncConfig
    stored: DataFrame | None = None
    reuse_additions: bool = False

    @classmethod
    def from_resolution(cls, resolution: IdentityResolution) -> AccessDiff:
        """Build the diff between the weekly file and the target from a resolution's extracts."""
        return cls(
            resolution.bridge, resolution.users, resolution.extracts, resolution.config
        )

    def materialized(self, reuse_additions: bool = False) -> AccessDiff:
        """Return a copy with ``assignments`` materialized, so several results can reuse it."""
        materialized_df = materialize(self.assignments, "assignments")
        return replace(self, stored=materialized_df, reuse_additions=reuse_additions)

    @cached_property
    def assignments(self) -> DataFrame:
        """All assignments, enriched with user details."""
        if self.stored is not None:
            return self.stored
        return left_lookup(self.bridge, self.users, ["user_id"])

    @cached_property
    def with_usernames(self) -> DataFrame:
        """All assignments with their required ``username``, null if the user has no email."""
        return self.assignments.withColumn("username", build_role_username(self.config))

    @cached_property
    def resolved(self) -> DataFrame:
        """The desired state: assignments whose user has an email."""
        return self.with_usernames.filter("email IS NOT NULL")

    @cached_property
    def unresolved(self) -> DataFrame:
        """Assignments that can't be sent to the target because the user has no email."""
        return self.assignments.filter("email IS NULL")

    @cached_property
    def required_accounts(self) -> DataFrame:
        """Role accounts required by the desired state."""
        user_roles = self.stored
        if user_roles is None:
            # Cost centres don't matter here, and without them there are far fewer rows to join.
            roles = self.bridge.select("user_id", "role").distinct()
            user_roles = roles.join(self.users, "user_id")
        return self._accounts_of(user_roles.filter("email IS NOT NULL"))

    @cached_property
    def existing_accounts(self) -> DataFrame:
        """Target account rows with a required username, regardless of role or status."""
        return semi_join(
            self.extracts["target_accounts"], self.required_accounts, ["username"]
        )

    @cached_property
    def accounts_to_create(self) -> DataFrame:
        """Required accounts missing from the target."""
        return self._not_in_target(self.required_accounts)

    @cached_property
    def to_add(self) -> DataFrame:
        """Desired assignments missing from the target, whether or not their account exists."""
        missing = anti_join(
            self.resolved, self.extracts["target_assignments"], GRANT_KEY
        )
        additions = missing.drop("fullname", "lastname", "firstname", "hr_id")
        return (
            materialize(additions, "additions") if self.reuse_additions else additions
        )

    @cached_property
    def missing_upload_accounts(self) -> DataFrame:
        """Accounts that must be created before ``to_add`` can be uploaded."""
        return self._not_in_target(self._accounts_of(self.to_add))

    @cached_property
    def account_upload(self) -> DataFrame:
        """Upload records that create ``missing_upload_accounts``."""
        profiles = self.extracts["target_profiles"]
        clones = provisioning.clone_profiles(
            self.missing_upload_accounts, profiles, self.config
        )
        return provisioning.account_upload(clones, self.config)

    @cached_property
    def unwanted(self) -> DataFrame:
        """Target assignment rows that are not in the desired state, regardless of role."""
        grants = self.extracts["target_assignments"]
        return composite_keys(anti_join(grants, self.resolved, GRANT_KEY))

    @cached_property
    def deletion_decisions(self) -> DataFrame:
        """``unwanted`` with a ``decision`` column: ``delete``, or the guard that blocks deletion."""
        df, decision = self.unwanted, lit("delete")
        if self.config.hold_unresolved:
            unresolved_df = self.unresolved.withColumn(
                "role", target_label(self.config)
            )
            df = flag_present(
                df, unresolved_df, ["cost_centre_code", "role"], "_is_held"
            )
            decision = when(col("_is_held"), "hold_unresolved").otherwise(decision)
        if self.config.managed_roles_only:
            decision = when(has_managed_role(self.config), decision).otherwise(
                "unmanaged_role"
            )
        return df.withColumn("decision", decision).drop("_is_held")

    @cached_property
    def to_delete(self) -> DataFrame:
        """Rows of ``unwanted`` whose deletion is not blocked by a guard."""
        return self.deletion_decisions.filter("decision = 'delete'").drop("decision")

    def _accounts_of(self, user_roles: DataFrame) -> DataFrame:
        accounts = user_roles.select("email", "role").distinct()
        return accounts.withColumn("username", build_role_username(self.config))

    def _not_in_target(self, accounts: DataFrame) -> DataFrame:
        """Return the accounts whose username is missing from the target.

        Both sides are deduplicated, so the join needs no skew handling or additional shuffle.
        """
        existing = self.extracts["target_accounts"].select("username").distinct()
        return accounts.join(existing, "username", "left_anti")
