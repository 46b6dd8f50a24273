"""Test the K²-treap against a dense grid, and lexical search against brute-force scoring."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rolemirror.llm import queries
from rolemirror.llm.k2_treap import ColumnSearch, K2Treap
from rolemirror.llm.lexical_search import build_index, search
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, create_df

ITEMS_SCHEMA = "item_id bigint, text"
POINTS_STRATEGY = st.dictionaries(
    st.tuples(st.integers(0, 20), st.integers(0, 40)),
    st.integers(1, 5),
    min_size=1,
    max_size=150,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_ranking(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_documents = len(doc_terms)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    length_norms = [
        10 + 90 * term_freqs.total() * n_documents // n_terms
        for _, term_freqs in doc_terms
    ]
    terms_by_item = {}
    for item_id, text in items:
        terms_by_item.setdefault(item_id, set()).update(tokenize(text))

    def score_term(term: str, tf: int, length_norm: int) -> int:
        idf = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (10**9 * tf // (1000 * tf + 8 * length_norm))

    result = []
    for item_id, query_terms in terms_by_item.items():
        hits = [
            (
                doc_id,
                sum(
                    score_term(term, term_freqs[term], length_norm)
                    for term in query_terms & term_freqs.keys()
                ),
            )
            for (doc_id, term_freqs), length_norm in zip(doc_terms, length_norms)
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        result += [
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1]
        ]
    return result


def build_treap(points: dict) -> K2Treap:
    return K2Treap.of(*np.array([*points]).T, np.array([*points.values()]))


@settings(deadline=None)
@given(POINTS_STRATEGY)
def test_treap_round_trips_points_and_satisfies_heap_property(points):
    tree, decoded = build_treap(points), []
    regions = [(0, 0, 1 << tree.height, 0)]
    for node, (top, left, size, parent_value) in enumerate(regions):
        value, half = parent_value - tree.drops[node], size // 2
        decoded.append(((top + tree.rows[node], left + tree.columns[node]), value))
        nonempty_quadrants = (
            quadrant for quadrant in range(4) if tree.quarters[node] >> quadrant & 1
        )
        regions += [
            (top + q // 2 * half, left + q % 2 * half, half, value)
            for q in nonempty_quadrants
        ]
    assert sorted(decoded) == sorted(points.items())
    assert (tree.drops[1:] >= 0).all()


@settings(deadline=None)
@given(
    POINTS_STRATEGY, st.integers(0, 99), st.integers(1, 4), st.sampled_from([1, 3, 64])
)
def test_column_search_matches_dense_top_k(points, seed, k, batch_size):
    tree = build_treap(points)
    grid = np.zeros((1 << tree.height,) * 2, int)
    grid[tuple(zip(*points))] = [*points.values()]
    weights = np.random.default_rng(seed).choice([0, 0, 1, 3], (4, len(grid)))
    column_search = ColumnSearch(
        tree, *weights.nonzero(), weights[weights > 0], batch_size
    )
    assert to_multiset(zip(*column_search.best(np.zeros((4, k), int)))) == to_multiset(
        (query, column, scores[column])
        for query, scores in enumerate(weights @ grid)
        for column in np.argsort(-scores, kind="stable")[:k]
        if scores[column]
    )


def test_prunes_ranges_that_cannot_reach_top_k(monkeypatch):
    points = {(row, column): 1 for row in range(4) for column in range(4096)} | {
        (2, 777): 50
    }
    original_halved = ColumnSearch._halved
    split_range_starts = []

    def spy_halved(column_search, ranges, paths):
        split_range_starts.extend(ranges.first)
        return original_halved(column_search, ranges, paths)

    monkeypatch.setattr(ColumnSearch, "_halved", spy_halved)
    column_search = ColumnSearch(
        build_treap(points), np.zeros(2, int), np.array([1, 2]), np.ones(2, int), 1
    )
    assert to_multiset(zip(*column_search.best(np.zeros((1, 1), int)))) == to_multiset(
        [(0, 777, 51)]
    )
    assert len(split_range_starts) == 12


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 23, 1 << 23), (900, 50_000)]
)
def test_rankings_are_exact_with_ties_and_edge_cases(
    spark, rng, shard_bytes, block_bytes
):
    words = generate_text(rng, 60).split() + ["É", "é", "A1", "x_y", "😀\xa0"]
    texts = [" ,".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", "?!", generate_text(rng, 100_000), *[texts[0]] * 25]
    docs = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[0]),
        (None, texts[2]),
        (-5, texts[0]),
    ]
    rng.shuffle(docs)
    items = [*enumerate([*texts[:20], None, "", "unheard", texts[153][:30_000]])]
    items += [(3, "É x"), (None, "a1 Y")]
    index = build_index(make_documents(spark, docs), shard_bytes=shard_bytes)
    actual = search(
        index, create_df(spark, ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    assert to_multiset(actual) == to_multiset(expected_ranking(docs, items))


def test_empty_inputs(spark):
    rows = [(0, "word")]
    for docs, items in (([], rows), (rows, []), ([(0, None)], rows)):
        assert (
            search(
                build_index(make_documents(spark, docs)),
                create_df(spark, ITEMS_SCHEMA, items),
            ).count()
            == 0
        )


def test_sample_corpus_matches_reference(spark, sample):
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = expected_ranking(
        docs, read_sample_rows(sample, "benchmark", "item_id", "text")
    )
    assert expected and to_multiset(
        queries.benchmark_search(spark, str(sample))
    ) == to_multiset(expected)
