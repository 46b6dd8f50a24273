from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rolemirror.operators import constraints, joins, keyed, rows
from rolemirror.operators.ranking import rank_descending
from tests.support import to_multiset, create_df

values = st.sampled_from([None, "", "x", "y"])
tables = st.dictionaries(st.sampled_from("abcd"), st.tuples(values, values))
changes = st.lists(st.tuples(st.sampled_from("cdef"), values, values), max_size=8)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def to_rows(table):
    return [(key, *row) for key, row in table.items()]


def to_dataframes(spark, table, incoming):
    numbered_rows = [(*row, line_no) for line_no, row in enumerate(incoming)]
    return (
        create_df(spark, "key, kept, detail", to_rows(table)),
        create_df(spark, "key, kept, detail, line_no bigint", reversed(numbered_rows)),
    )


@few_examples
@given(table=tables, incoming=changes)
def test_insert_if_absent_matches_row_by_row_insert(spark, table, incoming):
    expected = dict(table)
    for key, *row in incoming:
        expected.setdefault(key, row)
    merged_df = keyed.insert_if_absent(
        *to_dataframes(spark, table, incoming), ["key"], "line_no"
    )
    assert to_multiset(merged_df) == to_multiset(
        (*row, row[0] not in table) for row in to_rows(expected)
    )


@few_examples
@given(table=tables, incoming=changes)
def test_upsert_matches_row_by_row_merge_and_is_idempotent(spark, table, incoming):
    expected = dict(table)
    for key, insert_only_value, detail in incoming:
        expected[key] = (expected.get(key, [insert_only_value])[0], detail)
    merged_df, incoming_df = to_dataframes(spark, table, incoming)
    for _ in range(2):
        merged_df = keyed.upsert_columns(
            merged_df, incoming_df, ["key"], ["detail"], "line_no"
        ).drop("outcome")
        assert to_multiset(merged_df) == to_multiset(to_rows(expected))


def test_update_overwrites_with_null_and_ignores_unmatched_keys(spark):
    target_df = create_df(
        spark, "key, name, email", [("a", "A", "a@x"), ("b", "B", "b@x")]
    )
    updates_df = create_df(spark, "key, email", [("a", None), ("c", "c@x")])
    result_df = keyed.update_columns(target_df, updates_df, ["key"])
    assert to_multiset(result_df) == to_multiset([("a", "A", None), ("b", "B", "b@x")])


def test_deletes_affect_only_children_of_deleted_parents(spark):
    parents_df = create_df(spark, "key", ["a", "b"])
    deletes_df = create_df(spark, "key", ["a", "a"])
    children_df = create_df(spark, "key", ["a", "a", "b", "z", [None]])
    remaining_parents_df, remaining_children_df = keyed.delete_cascade(
        parents_df, children_df, deletes_df, ["key"]
    )
    assert (to_multiset(remaining_parents_df), to_multiset(remaining_children_df)) == (
        to_multiset(["b"]),
        to_multiset(["b", "z", [None]]),
    )
    remaining_parents_df, updated_children_df = keyed.delete_set_null(
        parents_df, children_df, deletes_df, ["key"]
    )
    assert to_multiset(remaining_parents_df) == to_multiset(["b"])
    assert to_multiset(updated_children_df) == to_multiset(
        [(None, True)] * 2 + [("b", False), ("z", False), (None, False)]
    )


def test_null_violates_primary_key_but_not_unique_constraint(spark):
    df = create_df(
        spark, "a, b", ["xy", "xy", "xz", ("x", None), (None, "y"), (None, "y")]
    )
    unique_violations = to_multiset([("x", "y", 2)])
    assert (
        to_multiset(constraints.key_violations(df, ["a", "b"], primary=False))
        == unique_violations
    )
    primary_violations = unique_violations + to_multiset(
        [("x", None, 1), (None, "y", 2)]
    )
    assert (
        to_multiset(constraints.key_violations(df, ["a", "b"], primary=True))
        == primary_violations
    )


def test_composite_join_keys_are_compared_per_column(spark):
    left_df = create_df(
        spark, "a, b", [("A_B", "C"), ("A", None), ("A", "B"), ("A", "B")]
    )
    right_df = create_df(
        spark, "a, b", [("A", "B_C"), ("A", None), ("A", "B"), ("A", "B")]
    )
    assert to_multiset(joins.anti_join(left_df, right_df, ["a", "b"])) == to_multiset(
        [("A_B", "C"), ("A", None)]
    )
    assert to_multiset(joins.semi_join(left_df, right_df, ["a", "b"])) == to_multiset(
        [("A", "B")] * 2
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="int and bigint"):
        joins.inner_join(
            create_df(spark, "key int", []), create_df(spark, "key bigint", []), ["key"]
        )


def test_keep_first_and_keep_last_use_order_column_and_group_null_keys(spark):
    df = create_df(
        spark, "key, line_no int", [("a", 2), (None, 4), ("a", 1), (None, 3)]
    )
    assert to_multiset(rows.keep_first(df, ["key"], "line_no")) == to_multiset(
        [("a", 1), (None, 3)]
    )
    assert to_multiset(rows.keep_last(df, ["key"], "line_no")) == to_multiset(
        [("a", 2), (None, 4)]
    )


def test_text_search_skips_non_string_columns_and_can_be_case_sensitive(spark):
    df = create_df(
        spark, "n int, a, b", [(1, "Šar", None), (2, None, "šar"), (3, "sar", None)]
    )
    assert to_multiset(rows.search_text_columns(df, "š|3"), "n") == to_multiset(
        [[1], [2]]
    )
    assert to_multiset(
        rows.search_text_columns(df, "š", match_case=True), "n"
    ) == to_multiset([[2]])


def test_blockwise_ranking_matches_per_group_sort(spark):
    choice = random.Random(1).choice
    records = [
        (choice("aab"), choice([0.1, 0.5, 0.9]), row_id) for row_id in range(-20, 100)
    ]
    expected = [
        (*row, rank)
        for group in "ab"
        for rank, row in enumerate(
            sorted((r for r in records if r[0] == group), reverse=True), 1
        )
    ]
    scored_df = create_df(spark, "person, score double, id bigint", records)
    assert to_multiset(
        rank_descending(scored_df, "person", "score", "id", "n", block_bits=3)
    ) == to_multiset(expected)
