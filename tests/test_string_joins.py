"""Compare the three string joins with brute-force results on random small-alphabet strings."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations_with_replacement, product

import pytest

from rolemirror.operators import similarity_join
from rolemirror.operators.edit_distance_join import edit_distance_join
from rolemirror.operators.similarity_join import similar_pairs
from rolemirror.operators.substring_join import MAX_BROADCAST_BYTES, substring_join
from tests.support import to_multiset, create_df


def random_text(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def apply_random_edits(rng, text, alphabet, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        inserted = random_text(rng, alphabet, rng.randrange(2))
        text = text[:position] + inserted + text[position + rng.randrange(2) :]
    return text


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("wildcards", [True, False])
def test_substring_join_matches_regex_search(spark, wildcards, max_broadcast_bytes):
    rng = random.Random(3)
    alphabet = "aaaabbbBÉé𠮷.\n1*"
    texts = [random_text(rng, alphabet, rng.randrange(30)) for _ in range(80)]
    texts += [random_text(rng, alphabet, 3000) + "tail.end"]
    rows = [
        (row_id, rng.choice([text, None]), text, rng.choice(texts))
        for row_id, text in enumerate(texts)
    ]
    substrings = [
        text[rng.randrange(9) :][: rng.randrange(14)].lower() for text in texts
    ]
    needles = {*substrings, "...", "1.1", "", "tail.end"}
    needles |= {apply_random_edits(rng, substring, ".", 2) for substring in substrings}

    def occurs_in(needle, text):
        pattern = (
            re.escape(needle).replace(r"\.", ".") if wildcards else re.escape(needle)
        )
        return text is not None and re.search(pattern, text.lower())

    matches_df = substring_join(
        create_df(
            spark, "needle", [(needle,) for needle in [*needles, *substrings, None]]
        ),
        create_df(spark, "id int, a, b, c", rows),
        "id",
        ["a", "b", "c"],
        wildcards=wildcards,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert to_multiset(matches_df) == to_multiset(
        (needle, row_id)
        for needle, (row_id, *fields) in product(needles, rows)
        if any(occurs_in(needle, field) for field in fields)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_misses_no_pair(spark, max_distance):
    rng, alphabet = random.Random(4), "abcéж😀"
    base_texts = [random_text(rng, alphabet, length) for length in [*range(1, 20), 70]]
    left, right = (
        {
            apply_random_edits(rng, base, alphabet, num_edits)
            for base in base_texts
            for num_edits in (0, 1, 2, 2, 3, 4)
        }
        for _ in range(2)
    )
    pairs_df = edit_distance_join(
        create_df(spark, "a", [(key,) for key in [*left, *left, None, ""]]),
        "a",
        create_df(spark, "b", [(key,) for key in [*right, None, ""]]),
        "b",
        max_distance,
    )
    distances = (
        (a, b, edit_distance(a, b)) for a, b in product(left - {""}, right - {""})
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in distances if pair[2] <= max_distance
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similarity_join_misses_no_pair(spark, threshold):
    rng, alphabet = random.Random(5), "abcdeé \n😀"
    base_texts = [
        random_text(rng, alphabet, n) for n in [*range(2, 24), 62, 66, 70, 90, 96, 300]
    ]
    texts = {
        apply_random_edits(rng, base, alphabet, num_edits)
        for base in base_texts
        for num_edits in (0, 1, 1, 2, 5)
    }
    texts |= {base[: len(base) * 3 // 4] for base in base_texts} | {
        "aaa",
        "aaaa",
        "aaab",
    }
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    expected = [
        (a, b, float(similarity))
        for a, b in combinations_with_replacement(
            sorted(filter(trigrams.get, texts)), 2
        )
        if (
            similarity := Fraction(
                len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b])
            )
        )
        >= Fraction(str(threshold))
    ]
    names_df = create_df(spark, "name", [(text,) for text in [*texts, *texts, None]])
    pairs = similar_pairs(names_df, "name", threshold).collect()
    assert to_multiset(
        (*sorted([a, b]), similarity) for a, b, similarity in pairs
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_similarity_join_misses_no_pair_on_skewed_signatures(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity_join, "_CROWD", 1)
    test_similarity_join_misses_no_pair(spark, threshold)
