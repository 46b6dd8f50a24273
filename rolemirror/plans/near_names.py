"""Fuzzy name matching to suggest candidates for manual review and find similar account names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, lower

from rolemirror.config import SyncConfig
from rolemirror.functions.people import normalize_name, extract_surname
from rolemirror.functions.text import remove_suffix, fold_case, concat_or_null
from rolemirror.operators.edit_distance_join import EditIndex
from rolemirror.operators.joins import inner_join
from rolemirror.operators.pair_join import pair_join, self_join_pairs
from rolemirror.operators.rows import keep_first, union_all
from rolemirror.operators.similarity_join import similar_pairs
from rolemirror.operators.substring_join import substring_join
from rolemirror.plans.name_search import SEARCHED_COLUMNS, main_accounts
from rolemirror.runtime.workspace import materialize


class AccountNameIndex:
    """Index of open main account names for lookups within an edit distance of ``max_distance``.

    The index depends only on accounts, so it can be built while other matching steps are running.
    """

    def __init__(
        self, accounts: DataFrame, config: SyncConfig, max_distance: int = 2
    ) -> None:
        self._config = config
        account_key = normalize_name(concat("first_name", "last_name"))
        self._offered = main_accounts(accounts, config).select(
            "line_no", "username", "email", account_key.alias("account_key")
        )
        self._index = EditIndex(self._offered, "account_key", max_distance)

    def matches(self, people: DataFrame) -> DataFrame:
        """Join users to every account whose name is within the maximum edit distance.

        Case and spaces are ignored. ``is_closest`` flags each user's minimum-distance matches.
        """
        person_key = normalize_name(
            remove_suffix("fullname", self._config.contractor_suffix)
        )
        search_keys = people.select("user_id", person_key.alias("person_key"))
        fuzzy_matches = materialize(
            self._index.near(search_keys, "person_key"), "near-spellings"
        )
        min_distances = fuzzy_matches.groupBy("person_key").agg(
            F.min("distance").alias("least")
        )
        candidates = pair_join(
            inner_join(fuzzy_matches, min_distances, ["person_key"]),
            self._offered,
            "account_key",
        )
        return pair_join(candidates, search_keys, "person_key").selectExpr(
            "user_id",
            "line_no",
            "username",
            "email",
            "distance",
            "distance = least AS is_closest",
        )


def surname_search(
    people: DataFrame, accounts: DataFrame, config: SyncConfig, min_length: int = 4
) -> DataFrame:
    """Join users to every account that contains their surname, regardless of role or status.

    Surnames shorter than ``min_length`` are skipped because they produce too many false positives.
    """
    surnames = (
        people.select("user_id", extract_surname("fullname", config).alias("surname"))
        .filter(length("surname") >= min_length)
        .withColumn("needle", fold_case("surname"))
    )
    matches = substring_join(
        surnames, accounts, "line_no", SEARCHED_COLUMNS, wildcards=False
    )
    account_details = accounts.select("line_no", "username", "role", "user_status")
    pairs = pair_join(matches.join(account_details, "line_no"), surnames, "needle")
    return pairs.select("user_id", "surname", *account_details.columns)


def similar_account_names(accounts: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of target emails whose owners have identical or similar names.

    Names are deduplicated before comparison and emails joined back, so duplicates add no comparisons.
    """
    name = concat_or_null(" ", lower("first_name"), lower("last_name")).alias("name")
    account_names = accounts.select(
        lower("email").alias("email"), name, "line_no"
    ).dropna()
    owners = materialize(
        keep_first(account_names, ["email"], "line_no").drop("line_no"), "owners"
    )

    pairs = similar_pairs(owners, "name", threshold).filter("text_a <> text_b")
    for email_col, text_col in (("email_a", "text_a"), ("email_b", "text_b")):
        pairs = pair_join(pairs, owners.toDF(email_col, text_col), text_col)
    # Names too short to form a trigram never match, even when identical.
    exact_matches = self_join_pairs(owners.filter("length(name) >= 3"), "name", "email")
    return union_all(
        [pairs, exact_matches.withColumn("similarity", lit(1.0))]
    ).selectExpr(
        "least(email_a, email_b) AS email_a",
        "greatest(email_a, email_b) AS email_b",
        "similarity",
    )
