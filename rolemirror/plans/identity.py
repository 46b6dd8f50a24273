"""Resolve users in the weekly file to emails by user ID, falling back to name matching."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, equal_null, isnull, lit, when

from rolemirror.config import SyncConfig
from rolemirror.functions.text import loosened
from rolemirror.operators.joins import inner_join
from rolemirror.operators.keyed import update_columns
from rolemirror.operators.rows import keep_last
from rolemirror.plans import roster
from rolemirror.plans.directory import enrich_from_directory
from rolemirror.plans.name_search import NameSearch, main_accounts
from rolemirror.runtime.workspace import materialize


def filter_missing_email(users: DataFrame) -> DataFrame:
    """Return users whose email is null."""
    return users.filter("email IS NULL")


def still_unmatched(users: DataFrame) -> DataFrame:
    """Return the attributes of users who have no email after all matching steps."""
    return filter_missing_email(users).drop("email", "matched_by")


def unmatched_people(users: DataFrame) -> DataFrame:
    """Return users without an email, formatted for the manual follow-up report."""
    return filter_missing_email(users).selectExpr(
        "user_id AS code", "fullname AS user_fullname"
    )


def search_unmatched(
    users: DataFrame, accounts: DataFrame, config: SyncConfig, reuse: bool = False
) -> NameSearch:
    """Search the target's open main accounts by name for users without an email."""
    return NameSearch(
        filter_missing_email(users), main_accounts(accounts, config), config, reuse
    )


def apply_name_matches(enriched: DataFrame, search: NameSearch) -> DataFrame:
    """Replace rows without an email with the name search results and add ``matched_by``."""
    directory_matches = enriched.filter("email IS NOT NULL").withColumn(
        "matched_by", lit("directory")
    )
    match_method = when(isnull("email"), "none").otherwise("name")
    return directory_matches.unionByName(
        search.resolved_people().withColumn("matched_by", match_method)
    )


class IdentityResolution:
    """Lazily planned pipeline stages that resolve users in the weekly file to emails.

    Args:
        extracts: Must contain ``source_centres``, ``staff_directory`` and ``target_accounts``.
        config: Sync configuration.
        reuse_search: Materialize the name matches, for callers that derive several outputs.
        reuse_stages: Also materialize ``mentions``, ``named`` and ``users``, so the weekly file's
            lists are exploded only once regardless of the number of outputs.
    """

    def __init__(
        self,
        extracts: Mapping[str, DataFrame],
        config: SyncConfig,
        reuse_search: bool = False,
        reuse_stages: bool = False,
    ) -> None:
        self.extracts = extracts
        self.config = config
        self._reuse_search = reuse_search
        self._reuse_stages = reuse_stages

    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self._reuse_stages else df

    @cached_property
    def mentions(self) -> DataFrame:
        """Weekly file entries that have both a cost centre and a user ID."""
        valid_mentions = roster.get_valid_mentions(
            self.extracts["source_centres"], self.config
        )
        projected = valid_mentions.select(
            *roster.ASSIGNMENT_KEY, "fullname", "line_no", "list_pos"
        )
        return (
            materialize(projected, "mentions") if self._reuse_stages else valid_mentions
        )

    @cached_property
    def bridge(self) -> DataFrame:
        """Bridge table of the assignments in the weekly file."""
        return roster.assignment_bridge(self.mentions)

    @cached_property
    def named(self) -> DataFrame:
        """Dimension table of the users in the weekly file."""
        return self._stage(roster.people_dim(self.mentions, self.config), "named")

    @cached_property
    def enriched(self) -> DataFrame:
        """Users with directory attributes, materialized because the name search rereads them."""
        enriched = enrich_from_directory(self.named, self.extracts["staff_directory"])
        return materialize(enriched, "enriched")

    @cached_property
    def search(self) -> NameSearch:
        """Name search for users who have no email after the directory lookup."""
        accounts = self.extracts["target_accounts"]
        return search_unmatched(
            self.enriched, accounts, self.config, self._reuse_search
        )

    @cached_property
    def users(self) -> DataFrame:
        """All users after the directory lookup and name matching."""
        return self._stage(apply_name_matches(self.enriched, self.search), "users")


def confirmed_matches(reviews: DataFrame) -> DataFrame:
    """Return each user's latest confirmed match that has an email and was not later overturned."""
    order_by = ("reviewed_at", "review_id")
    decided_reviews = reviews.dropna(subset=["user_id", "username", "confirmed"])
    latest_reviews = keep_last(decided_reviews, ["user_id", "username"], *order_by)
    confirmed = latest_reviews.filter("confirmed AND email IS NOT NULL")
    return keep_last(confirmed, ["user_id"], *order_by).select(
        "user_id", "email", "review_id"
    )


def apply_confirmed_matches(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply manually confirmed matches, overriding the name search but not directory matches."""
    directory_matches = users.filter("matched_by = 'directory'")
    updates = confirmed_matches(reviews).join(directory_matches, "user_id", "left_anti")
    return update_columns(
        users.withColumn("review_id", lit(None).cast("bigint")),
        updates.withColumn("matched_by", lit("review")),
        ["user_id"],
    )


def identity_changes(previous_users: DataFrame, users: DataFrame) -> DataFrame:
    """Return users who were added or removed, or whose email changed, since a previous run."""
    old = previous_users.selectExpr(
        "user_id", "email AS old_email", "true AS was_there"
    )
    new = users.selectExpr("user_id", "email AS new_email", "true AS is_there")
    change_type = (
        when(isnull("was_there"), "added")
        .when(isnull("is_there"), "removed")
        .when(equal_null("old_email", "new_email"), None)
        .when(isnull("old_email"), "resolved")
        .when(isnull("new_email"), "lost")
        .otherwise("email_changed")
    )
    return (
        old.join(new, "user_id", "full")
        .select("user_id", change_type.alias("change_type"), "old_email", "new_email")
        .filter("change_type IS NOT NULL")
    )


def shared_emails(users: DataFrame) -> DataFrame:
    """Find users sharing a normalised email, indicating a bad match or one person with two IDs."""
    resolved_users = users.filter("email IS NOT NULL").withColumn(
        "mailbox", loosened("email")
    )
    duplicates = (
        resolved_users.groupBy("mailbox")
        .agg(count("*").alias("people"))
        .filter("people > 1")
    )
    affected_users = inner_join(resolved_users, duplicates, ["mailbox"])
    return affected_users.select("user_id", "mailbox", "matched_by", "people")
