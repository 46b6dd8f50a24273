"""Match users to target accounts by name when the directory has no email for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from rolemirror.config import SyncConfig
from rolemirror.functions.people import (
    has_main_suffix,
    is_account_open,
    build_email_name_pattern,
)
from rolemirror.functions.text import fold_case
from rolemirror.operators.joins import inner_join, left_lookup
from rolemirror.operators.pair_join import pair_join
from rolemirror.operators.substring_join import substring_join
from rolemirror.runtime.workspace import materialize

# Account columns searched for names. The first usually contains the second as a substring.
SEARCHED_COLUMNS = ("username", "email", "first_name", "last_name", "employee_id")
# Maps each user attribute to its source column in the matched account.
_DETAIL_SOURCES = {
    "lastname": "last_name",
    "firstname": "first_name",
    "email": "email",
    "hr_id": "employee_id",
}


def main_accounts(accounts: DataFrame, config: SyncConfig) -> DataFrame:
    """Return the accounts eligible for matching: main accounts that are not closed."""
    return accounts.filter((col("role") == config.main_role) & is_account_open(config))


def name_patterns(people: DataFrame, config: SyncConfig) -> DataFrame:
    """Add the ``name_pattern`` column used to search for each user."""
    return people.withColumn(
        "name_pattern", build_email_name_pattern("fullname", config)
    )


class NameSearch:
    """Case-insensitive search for accounts that contain users' name patterns.

    Users with the same pattern share one search. Only ``candidates`` builds user-account pairs;
    other results are aggregated per pattern first, so the cost of a common name scales with the
    sum of its users and accounts rather than their product.

    Args:
        people: Rows of the users table to search for, preferably materialized.
        accounts: Account rows to search.
        config: Sync configuration that defines the naming conventions.
        reuse: Materialize the matches, for callers that derive several outputs from the search.
    """

    def __init__(
        self,
        people: DataFrame,
        accounts: DataFrame,
        config: SyncConfig,
        reuse: bool = False,
    ) -> None:
        self._config = config
        self._people = name_patterns(people, config).withColumn(
            "needle", fold_case("name_pattern")
        )
        self._accounts = accounts.select("line_no", *SEARCHED_COLUMNS)
        matches = substring_join(
            self._people, accounts, "line_no", SEARCHED_COLUMNS, wildcards=True
        )
        self._hits = materialize(matches, "name-hits") if reuse else matches

    def candidates(self) -> DataFrame:
        """Return one row per user and matching account row."""
        return self._paired(self._with_accounts(self._hits))

    def unexpected_usernames(self) -> DataFrame:
        """Return candidates whose username lacks the main account suffix."""
        unexpected = self._with_accounts(self._hits).filter(
            ~has_main_suffix(self._config)
        )
        return self._paired(unexpected).select(
            "user_id", "name_pattern", "email", "username"
        )

    def resolved_people(self) -> DataFrame:
        """Return users with their attributes overwritten by their last candidate in file order.

        Users without a candidate are unchanged. With ``unique_matches_only``, users whose
        candidates have multiple distinct emails are also unchanged.
        """
        return self.applied_matches().drop("line_no")

    def applied_matches(self) -> DataFrame:
        """Return ``resolved_people`` with the ``line_no`` of each user's selected account row."""
        matches = self._hits
        if self._config.unique_matches_only:
            unambiguous = (
                self._emails().filter("candidate_emails = 1").select("needle", "email")
            )
            matches = inner_join(
                self._with_accounts(matches), unambiguous, ["needle", "email"]
            )
        last_matches = self._with_accounts(
            matches.groupBy("needle").agg(F.max("line_no").alias("line_no"))
        )
        rename_map = {
            column: f"new_{attribute}" for attribute, column in _DETAIL_SOURCES.items()
        }
        attribute_exprs = [
            f"if(line_no IS NULL, {name}, new_{name}) AS {name}"
            for name in _DETAIL_SOURCES
        ]
        joined = left_lookup(
            self._people, last_matches.withColumnsRenamed(rename_map), ["needle"]
        )
        return joined.selectExpr("user_id", "fullname", *attribute_exprs, "line_no")

    def ambiguity(self) -> DataFrame:
        """Return each user's distinct candidate email count, match outcome and email, if unique."""
        email_count = coalesce("candidate_emails", lit(0))
        outcome = when(email_count == 0, "no_match").when(email_count == 1, "resolved")
        return left_lookup(
            self._people.drop("email"), self._emails(), ["needle"]
        ).select(
            "user_id",
            email_count.alias("candidate_emails"),
            outcome.otherwise("ambiguous").alias("outcome"),
            when(email_count == 1, col("email")).alias("email"),
        )

    def summary(self) -> DataFrame:
        """Return one row counting users searched, candidate pairs, and matched/remaining users."""
        return self._totals(self._hits)

    def checked_summary(self) -> DataFrame:
        """Return ``summary`` with an additional count of ``unexpected_usernames``."""
        matches = self._with_accounts(self._hits)
        return self._totals(
            matches, unexpected_usernames=~has_main_suffix(self._config)
        )

    def _totals(self, matches: DataFrame, **conditions: Column) -> DataFrame:
        """Count candidate pairs, overall and per condition, by summing per-user match counts."""
        conditions = {"candidate_pairs": lit(True), **conditions}
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        pair_total, *other_totals = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in conditions
        )
        return left_lookup(
            self._people, matches.groupBy("needle").agg(*counts), ["needle"]
        ).agg(
            count("*").alias("unmatched"),
            pair_total,
            count("candidate_pairs").alias("matched_people"),
            count_if(isnull("candidate_pairs")).alias("remaining"),
            *other_totals,
        )

    def _with_accounts(self, matches: DataFrame) -> DataFrame:
        return matches.join(self._accounts, "line_no")

    def _paired(self, matches: DataFrame) -> DataFrame:
        people = self._people.select("user_id", "fullname", "name_pattern", "needle")
        return pair_join(matches, people, "needle").drop("needle")

    def _emails(self) -> DataFrame:
        emails = (
            self._with_accounts(self._hits)
            .select("needle", "email")
            .dropna()
            .distinct()
        )
        return emails.groupBy("needle").agg(
            count("*").alias("candidate_emails"), F.min("email").alias("email")
        )
