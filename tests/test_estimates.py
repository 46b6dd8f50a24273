"""Test approximate aggregates against exact results, and models against held-out labels."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, pmod, when

from rolemirror.config import DEFAULTS
from rolemirror.models.confirmation import ConfirmationModel
from rolemirror.models.linkage import LinkageModel, link_records
from rolemirror.queries import learning, organisation
from rolemirror.sources.dataset import SCHEMAS, Dataset
from tests.support import to_multiset, create_df, run_sql_file


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.1"


def area_under_roc(labelled_scores):
    positives = np.array([score for score, label in labelled_scores if label is True])[
        :, None
    ]
    negatives = np.array([score for score, label in labelled_scores if label is False])
    assert min(len(positives), len(negatives)) >= 10
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_approx_people_per_entity_is_within_five_percent(spark, sample):
    exact = {row[:2]: row[2] for row in run_sql_file(sample, "people_per_entity")}
    estimates = organisation.approx_people_per_entity(spark, str(sample)).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(exact)
    assert all(
        row.people == pytest.approx(exact[row[:2]], rel=0.05, abs=2)
        for row in estimates
    )


def test_approx_workload_quantiles_are_within_rank_tolerance(spark, sample):
    loads = defaultdict(list)
    for role, load in sorted(run_sql_file(sample, "account_loads").elements()):
        loads[role].append(load)
    rows = organisation.approx_workload_quantiles(spark, str(sample)).collect()
    assert sorted(row.role for row in rows) == list(loads)
    for row in rows:
        exact = loads[row.role]
        assert (row.holders, row.max_load) == (len(exact), exact[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [
                rank for rank, load in enumerate(exact, start=1) if load == estimate
            ]
            assert (
                min(abs(r - quantile * len(exact)) for r in ranks)
                <= 0.005 * len(exact) + 1
            )


def test_confirmation_model_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, sample, tmp_path
):
    scores_df = learning.match_confirmation_model(spark, str(sample), str(tmp_path))
    reviews_df = Dataset(spark, str(sample))["match_reviews"]
    holdout_df = reviews_df.filter(col("reviewed_at") >= learning.CUTOFF)
    labelled_df = scores_df.join(holdout_df, "review_id").select(
        "probability", "confirmed"
    )
    auc = area_under_roc(labelled_df.collect())
    assert auc >= 0.9

    report = json.loads((tmp_path / "reports" / "confirmation_model.json").read_text())
    assert report["area_under_roc"] == pytest.approx(auc)
    rescored_df = ConfirmationModel.load(report["model"], DEFAULTS).score(holdout_df)
    assert to_multiset(rescored_df, "review_id", "probability") == to_multiset(
        scores_df, "review_id", "probability"
    )


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    reviews_df = Dataset(spark, str(awkward_dir))["match_reviews"]
    flipped_label = col("confirmed") == (col("reviewed_at") < learning.CUTOFF)
    relabelled_df = reviews_df.withColumn("confirmed", flipped_label).repartition(3)
    relabelled_df.write.parquet(str(tmp_path / "match_reviews.parquet"))
    scores = learning.match_confirmation_model(spark, str(awkward_dir)).collect()
    assert to_multiset(
        learning.match_confirmation_model(spark, str(tmp_path))
    ) == to_multiset(scores)
    assert all(0 <= row.probability <= 1 for row in scores)


def test_ranks_all_candidates_and_scores_true_matches_higher(spark, sample):
    labels = {row[:2]: row[2] for row in run_sql_file(sample, "labelled_candidates")}
    ranked = learning.rank_name_candidates(spark, str(sample)).collect()
    assert to_multiset(row[:2] for row in ranked) == to_multiset(labels)
    assert area_under_roc([(row.score, labels[row[:2]]) for row in ranked]) >= 0.85

    rank_by_user = Counter()
    for row in sorted(ranked, key=lambda row: (row.score, row.line_no), reverse=True):
        rank_by_user[row.user_id] += 1
        assert row.candidate_rank == rank_by_user[row.user_id]


def test_linkage_precision_and_recall_with_one_third_of_emails_masked(spark, sample):
    dataset = Dataset(spark, str(sample))
    directory_df = dataset["staff_directory"]
    accounts_df = dataset["target_accounts"]
    is_masked = pmod(F.hash("line_no"), lit(3)) == 0
    masked_df = accounts_df.withColumn("email", when(~is_masked, col("email")))
    links_df, model = link_records(directory_df, masked_df)

    staff_emails = dict(
        directory_df.select("line_no", lower("email")).dropna().collect()
    )
    masked_emails = dict(
        accounts_df.filter(is_masked)
        .select("line_no", lower("email"))
        .dropna()
        .collect()
    )
    is_correct = [
        masked_emails[link.account_line_no] == staff_emails[link.directory_line_no]
        for link in links_df.collect()
        if link.account_line_no in masked_emails
        and link.directory_line_no in staff_emails
    ]
    known_emails = set(staff_emails.values())
    assert sum(is_correct) / len(is_correct) >= 0.95
    assert (
        sum(is_correct) / sum(email in known_emails for email in masked_emails.values())
        >= 0.9
    )
    weights = model.weights()
    assert weights["email"]["agreement"] > weights["first_name"]["agreement"] > 0


def test_linkage_matches_all_pairs_model_and_selects_best_match_per_account(spark):
    first_names = ["ann", "bo", "cy", None]
    last_names = ["ash", "birch", "cole", "dale", "elm"]
    people = [
        (f"{n % 27}@x", f"u{n}", first_names[n % 4], last_names[n % 5])
        for n in range(30)
    ]
    accounts = [
        tuple(
            None if (n + field) % 5 == 0 else value
            for field, value in enumerate(person)
        )
        for n, person in enumerate(people + people[:7])
    ]

    def create_table_df(name, columns, rows):
        records = [dict(zip(columns, row), line_no=n) for n, row in enumerate(rows)]
        return create_df(spark, SCHEMAS[name], records)

    def get_agreement_pattern(person, account):
        fields = list(zip([1, 2, 4, 8], person, account))
        null_mask = sum(bit for bit, *values in fields if None in values)
        return null_mask, sum(
            bit for bit, left, right in fields if left and left == right
        )

    links_df, model = link_records(
        create_table_df(
            "staff_directory", ["email", "user_id", "firstname", "lastname"], people
        ),
        create_table_df(
            "target_accounts",
            ["email", "employee_id", "first_name", "last_name"],
            accounts,
        ),
    )
    pattern_counts = Counter(
        get_agreement_pattern(*pair) for pair in product(people, accounts)
    )
    probabilities = LinkageModel.fit(pattern_counts).chances()
    assert model.chances() == pytest.approx(probabilities)
    odds = LinkageModel.fit(pattern_counts).odds()
    expected = {}
    for line_no, account in enumerate(accounts):
        patterns = [get_agreement_pattern(person, account) for person in people]
        candidate_odds = [
            odds[null_mask, match_mask]
            for null_mask, match_mask in patterns
            if match_mask
        ]
        if max(candidate_odds) > 1:
            expected[line_no] = max(candidate_odds) / (1 + sum(candidate_odds))
    assert dict(
        links_df.select("account_line_no", "probability").collect()
    ) == pytest.approx(expected)


def test_name_only_match_splits_probability_between_people_with_same_name(spark):
    def make_person(person_id, name):
        return f"{person_id}@x", f"u{person_id}", f"{name}first", f"{name}last"

    # Synthetic staff: two people share a name, and one was rehired and appears twice.
    unique_people = [
        make_person(n, "".join(letters))
        for n, letters in enumerate(product("abcdef", repeat=2))
    ]
    same_name_people = [make_person(90, "twin"), (None, *make_person(91, "twin")[1:])]
    staff = [
        *unique_people,
        *same_name_people,
        make_person(92, "back"),
        make_person(92, "back"),
    ]
    account_holders = [
        *unique_people,
        *((None, None, *make_person(0, name)[2:]) for name in ("twin", "back")),
    ]
    directory = [
        dict(
            zip(("email", "user_id", "firstname", "lastname"), row),
            line_no=n,
            hr_id=f"h{n}",
        )
        for n, row in enumerate(staff)
    ]
    accounts = [
        dict(zip(("email", "employee_id", "first_name", "last_name"), row), line_no=n)
        for n, row in enumerate(account_holders)
    ]
    links_df, _ = link_records(
        create_df(spark, SCHEMAS["staff_directory"], directory),
        create_df(spark, SCHEMAS["target_accounts"], accounts),
    )
    *unambiguous, tied, rehired = links_df.orderBy("account_line_no").collect()
    assert (tied.rivals, tied.is_name_only_tie) == (1, True)
    assert tied.probability <= 0.5
    for link in (*unambiguous, rehired):
        assert link.probability > 0.9 and not link.rivals and not link.is_name_only_tie
