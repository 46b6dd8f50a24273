"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import pytest

from rolemirror.llm import queries
from rolemirror.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(shingle_sets: dict[int, frozenset], percent: int = 75) -> list[tuple]:
    edges = []
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        sizes = len(left), len(right)
        if left and 100 * min(sizes) >= percent * max(sizes):
            overlap = len(left & right)
            if 100 * overlap >= percent * (sum(sizes) - overlap):
                edges.append((left_id, right_id, overlap / (sum(sizes) - overlap)))
    return edges


def components(shingle_sets: dict[int, frozenset], percent: int = 75) -> list[tuple]:
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for left_id, right_id, _ in links(shingle_sets, percent):
        low, high = sorted((find_root(left_id), find_root(right_id)))
        parent[high] = low
    return [
        (doc_id, len(shingle_set), find_root(doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]


def generate_overlapping_texts(rng) -> list[str | None]:
    """Generate exact duplicates, chains of edits, and texts dominated by a shared passage."""
    texts = [
        None,
        "",
        " ",
        "",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a\tb c  d",
        "a b c d e",
    ]
    for size in (12, 30, 60, 200):
        text = original = generate_text(rng, size)
        for _ in range(12):
            text = apply_random_edits(rng, text, 1)
            texts += [
                original,
                text,
                apply_random_edits(rng, original, rng.randint(1, 6)),
            ]
    passage = generate_text(rng, 60)
    texts += [f"{passage} {generate_text(rng, rng.randint(6, 24))}" for _ in range(60)]
    texts += [
        " ".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(200)
    ]
    long_text = generate_text(rng, 50_000)
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 60)])
def test_edges_and_components_are_exact(spark, rng, width, percent):
    texts = generate_overlapping_texts(rng)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(make_documents(spark, enumerate(texts)), width, percent)
    assert to_multiset(join.components()) == to_multiset(
        components(shingle_sets, percent)
    )

    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    assert to_multiset(join.membership()) == to_multiset(
        (i, canonical_ids.get(shingle_set, i))
        for i, shingle_set in shingle_sets.items()
    )
    assert to_multiset(join.links()) == to_multiset(
        links({i: shingle_set for shingle_set, i in canonical_ids.items()}, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    docs = make_documents(
        spark, [(0, " ".join(words[:7])), (1, " ".join(words[:8])), (2, "w0 w1")]
    )
    assert to_multiset(JaccardJoin(docs).links()) == {(0, 1, 0.75): 1}


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, rng, monkeypatch):
    original = generate_text(rng, 150)
    pair_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    texts = [apply_random_edits(rng, original, 2) for _ in range(3000)] + [original]
    result = JaccardJoin(make_documents(spark, enumerate(texts))).components()
    assert to_multiset(result, "component_id") == {(0,): len(texts)}
    assert sum(pair_counts) <= 5 * len(texts)


def test_deduplication_keeps_one_row_per_component(spark, rng):
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, a),
        (2, apply_random_edits(rng, a, 1)),
        (None, a),
        (3, b),
        (3, b),
        (7, None),
        (8, None),
        (9, c),
    ]
    docs = make_documents(spark, rows)
    expected = [(5, 2), (2, 2), (None, 2), (3, 3), (3, 3), (7, 7), (8, 8), (9, 9)]
    assert to_multiset(
        JaccardJoin(docs).components(), "doc_id", "component_id"
    ) == to_multiset(expected)
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("doc_id <> 5").distinct()
    )


def test_empty_input(spark):
    assert JaccardJoin(make_documents(spark, [])).components().count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    shingle_sets = {
        i: shingles(text)
        for i, text in read_sample_rows(sample, "documents", "doc_id", "text")
    }
    assert to_multiset(
        queries.near_duplicate_components(spark, str(sample))
    ) == to_multiset(components(shingle_sets))
