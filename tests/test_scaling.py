"""Tests for the physical plan properties that keep jobs fast on large and skewed data."""

from __future__ import annotations

import random
import re
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, spark_partition_id, xxhash64

from rolemirror.operators import edit_distance_join, joins, similarity_join
from rolemirror.operators.pair_join import pair_join, self_join_pairs
from rolemirror.operators.partitions import repartition_by_key
from rolemirror.operators.rows import keep_first
from rolemirror.operators.substring_join import substring_join
from rolemirror.plans.extract_audits import source_conflicts
from rolemirror.plans.identity import IdentityResolution
from rolemirror.queries.catalog import QUERIES
from rolemirror.runtime.session import session_settings
from rolemirror.sources.dataset import Dataset
from tests.support import (
    to_multiset,
    get_final_plan,
    create_df,
    run_sql_file,
    write_dataset,
)

# Simulate cluster-scale data: disable auto-broadcast and lower partition size thresholds to 10 KB.
SMALL_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key."""
    with session_settings(spark, SMALL_SCALE_CONF):
        yield spark.range(0, 30_000, 1, 8).selectExpr(
            "string(if(id % 3 = 0, 0, id)) AS key",
            "id",
            "sha2(string(id), 256) AS payload",
        )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    "join", [joins.inner_join, joins.left_lookup, joins.semi_join, joins.anti_join]
)
def test_uses_skew_join_when_one_side_is_aggregated_on_join_key(skewed, join):
    dimension_df = skewed.groupBy("key").agg(F.count("*").alias("rows"))
    assert "skew=true" in get_final_plan(join(skewed, dimension_df, ["key"]))


def test_pair_join_is_balanced_and_complete_with_skew_on_both_sides(skewed):
    left_df = skewed.filter("id < 900").select("key", "id")
    right_df = left_df.toDF("key", "partner")
    pairs_df = pair_join(left_df, right_df, "key", per_slice=16)
    assert max_partition_share(pairs_df) < 1 / 8
    assert to_multiset(pairs_df) == to_multiset(left_df.join(right_df, "key"))


def test_skewed_self_join_is_balanced_and_emits_each_pair_once(skewed):
    df = skewed.filter("id < 900").select("key", "id")
    pairs_df = self_join_pairs(df, "key", "id", per_slice=16)
    assert max_partition_share(pairs_df) < 1 / 8
    expected_df = (
        df.join(df.toDF("key", "partner"), "key").filter("id < partner").drop("key")
    )
    assert to_multiset(
        pairs_df.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)")
    ) == to_multiset(expected_df)


@pytest.fixture
def meetings(spark, monkeypatch):
    """Capture the unfiltered candidate pairs that string joins generate by matching signatures."""
    candidate_dfs = []

    def pair_join_spy(*args):
        candidate_dfs.append(pair_join(*args))
        return candidate_dfs[-1]

    for module in (edit_distance_join, similarity_join):
        monkeypatch.setattr(module, "pair_join", pair_join_spy)
    with session_settings(spark, SMALL_SCALE_CONF):
        yield candidate_dfs


def test_edit_distance_join_is_balanced_and_complete_with_skewed_signature(
    spark, meetings
):
    letters = [chr(0x4E00 + offset) for offset in range(45)]
    names_df = create_df(
        spark, "a", [("x" + "".join(suffix),) for suffix in product(letters, repeat=2)]
    )
    pairs_df = edit_distance_join.edit_distance_join(
        names_df, "a", names_df.toDF("b"), "b", 2
    )
    expected_df = names_df.join(names_df.toDF("b")).selectExpr(
        "a", "b", "levenshtein(a, b) AS distance"
    )
    checksum_exprs = F.count("*"), bit_xor(xxhash64("a", "b", "distance"))
    assert (
        pairs_df.agg(*checksum_exprs).first()
        == expected_df.filter("distance <= 2").agg(*checksum_exprs).first()
    )
    assert max_partition_share(*meetings) < 1 / 8


def test_similarity_join_is_balanced_and_complete_with_skewed_signature(
    spark, meetings
):
    names = [f"john smi{chr(0x4E00 + offset)}" for offset in range(2000)]
    pairs_df = similarity_join.similar_pairs(
        create_df(spark, "name", zip(names)), "name", 0.75
    )
    actual = pairs_df.selectExpr(
        "least(text_a, text_b)", "greatest(text_a, text_b)"
    ).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == [
        *combinations_with_replacement(names, 2)
    ]
    assert max_partition_share(*meetings) < 1 / 8


def test_candidates_per_name_stay_bounded_when_no_trigram_is_rare(spark, monkeypatch):
    rng = random.Random(1)
    candidate_dfs = []
    generate_candidates = similarity_join._meetings

    def candidates_spy(*args):
        candidate_dfs.append(generate_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity_join, "_meetings", candidates_spy)
    names_df = create_df(
        spark, "name", [("".join(rng.choices("abcd", k=14)),) for _ in range(4000)]
    )
    results = []
    for frequency_threshold in (16, 4000):
        monkeypatch.setattr(similarity_join, "_CROWD", frequency_threshold)
        results.append(
            to_multiset(similarity_join.similar_pairs(names_df, "name", 0.7))
        )
    assert results[0] == results[1]
    assert candidate_dfs[0].count() < candidate_dfs[1].count() / 2


def test_trigram_comparison_is_not_pushed_into_join_condition(spark):
    names_df = create_df(spark, "name", [("john smith",), ("john smithe",)])
    plan = get_final_plan(similarity_join.similar_pairs(names_df, "name", 0.7))
    assert "array_intersect" in plan
    assert not re.search("Join.*array_intersect", plan)


@pytest.mark.parametrize(
    "name",
    [
        "name_match_candidates",
        "fuzzy_name_matches",
        "surname_search",
        "similar_account_names",
    ],
)
def test_name_matching_finds_all_pairs_with_many_duplicate_names(spark, tmp_path, name):
    lines = [
        {"line_no": n, "cost_centre_code": "1", "cfos": f"{first_name} Smith (u{n})"}
        for n, first_name in enumerate(["John", "Jon"] * 140)
    ]
    base_account = {"first_name": "John", "last_name": "Smith", "role": "Manager"}
    accounts = [
        base_account | {"line_no": n, "email": f"john.smith{n}@x.example"}
        for n in range(270)
    ]
    write_dataset(tmp_path, {"source_centres": lines, "target_accounts": accounts})
    assert to_multiset(QUERIES[name](spark, str(tmp_path))) == run_sql_file(
        tmp_path, name
    )


def test_keep_first_partially_deduplicates_before_shuffle(skewed):
    plan = get_final_plan(keep_first(skewed, ["key"], "id"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_repartition_preserves_partition_count_after_aggregation_on_same_key(skewed):
    assert (
        repartition_by_key(
            skewed.select("key").distinct(), "key"
        ).rdd.getNumPartitions()
        == 32
    )


def test_patterns_over_size_limit_are_not_broadcast(skewed):
    patterns_df = skewed.limit(50).selectExpr("substring(payload, 1, 20) AS needle")
    texts_df = skewed.filter("id < 300")
    matches_df = substring_join(
        patterns_df,
        texts_df,
        "id",
        ["payload"],
        wildcards=False,
        max_broadcast_bytes=100,
    )
    assert "Broadcast" not in get_final_plan(matches_df)


def test_shuffled_substring_join_uses_skew_join_for_common_token(skewed):
    texts_df = skewed.filter("id < 6000").selectExpr(
        "id", "left(payload, 12) || '@example' AS email"
    )
    patterns_df = texts_df.filter("id < 20").selectExpr("email AS needle")
    matches_df = substring_join(
        patterns_df, texts_df, "id", ["email"], wildcards=False, max_broadcast_bytes=0
    )
    assert re.search(
        r"Join\(skew=true\) \[_key_hash#\d+L, word#", get_final_plan(matches_df)
    )
    assert to_multiset(matches_df, "id") == to_multiset(zip(range(20)))


@pytest.mark.parametrize(
    "name",
    [
        "missing_upload_accounts",
        "fuzzy_name_matches",
        "surname_search",
        "similar_account_names",
    ],
)
def test_name_matching_uses_only_equi_joins_and_stays_in_jvm(spark, awkward_dir, name):
    plan = get_final_plan(QUERIES[name](spark, str(awkward_dir)))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_reused_stages_explode_weekly_lists_once(spark, awkward_dir):
    dataset = Dataset(spark, str(awkward_dir))
    resolution = IdentityResolution(dataset, dataset.config, reuse_stages=True)
    results = {
        "source_conflicts": source_conflicts(resolution),
        "assignment_bridge": resolution.bridge,
    }
    for name, df in results.items():
        assert "posexplode" not in get_final_plan(df)
        assert to_multiset(df) == run_sql_file(awkward_dir, name)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_final_plan(QUERIES["cost_centre_dim"](spark, str(awkward_dir)))
    assert "PushedFilters: [IsNotNull(cost_centre_code)]" in plan
    assert (
        "ReadSchema: struct<line_no:bigint,cost_centre_code:string,name:string>" in plan
    )
