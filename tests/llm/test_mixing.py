"""Test that raking meets the target marginals and sampling follows the fitted probabilities."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rolemirror.llm import queries
from rolemirror.llm.corpus import (
    MIX_DIMENSIONS,
    compute_document_features,
    sample_documents,
    compute_target_shares,
    compute_sampling_weights,
)
from rolemirror.llm.mixing import (
    REST,
    fit_mixture,
    fit_probabilities,
    compute_smoothed_shares,
    collect_smoothed_targets,
    is_sampled,
    add_nested_shares,
    compute_achieved_shares,
    compute_token_totals,
    with_probability,
)
from rolemirror.llm.tokenizer import Tokenizer
from rolemirror.llm.topics import ClusteringConfig
from tests.llm.corpora import make_documents, generate_text, read_sample_rows
from tests.support import to_multiset, create_df

SCHEMA = "doc_id bigint, source, lang, topic, n_tokens bigint"


def totals_of(docs, columns=MIX_DIMENSIONS):
    return compute_token_totals(docs, columns, col("n_tokens"))


def compute_token_shares(docs, column: str, weight) -> dict:
    totals = dict(docs.groupBy(column).agg(F.sum(col("n_tokens") * weight)).collect())
    return {
        value: tokens / sum(totals.values())
        for value, tokens in totals.items()
        if tokens
    }


def test_sample_meets_all_target_marginals(spark, rng):
    rows = []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None], [6, 2, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, source, lang, rng.choice("abc"), rng.randint(1, 500)))
    docs = create_df(spark, SCHEMA, rows)
    targets = {
        "source": {"web": 0.5, "books": 0.3, REST: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"a": 0.4, "b": 0.6},
    }
    mixture = fit_mixture(totals_of(docs), targets, fraction=0.25)
    assert mixture.gap < 1e-6
    assert mixture.expected_tokens == pytest.approx(0.25 * sum(row[-1] for row in rows))
    in_sample = is_sampled(col("doc_id"), mixture.probability())
    for column, target_shares in targets.items():
        assert compute_token_shares(
            docs, column, mixture.probability()
        ) == pytest.approx(target_shares)
        assert compute_token_shares(
            docs, column, in_sample.cast("int")
        ) == pytest.approx(target_shares, abs=0.02)
    assert to_multiset(docs.filter(in_sample)) == to_multiset(
        docs.repartition(5).filter(in_sample)
    )


def test_rare_value_limits_sample_size_and_missing_value_is_ignored(spark):
    docs = create_df(
        spark, SCHEMA, [(0, "big", "en", "a", 900), (1, "small", "en", "a", 100)]
    )
    mixture = fit_mixture(
        totals_of(docs), {"source": {"big": 1, "small": 1, "absent": 1}}
    )
    assert mixture.expected_tokens == pytest.approx(200)
    actual = dict(docs.select("source", mixture.probability()).collect())
    assert actual == pytest.approx({"big": 1 / 9, "small": 1})


def test_conflicting_targets_report_gap(spark):
    docs = create_df(
        spark, SCHEMA, [(0, "x", "en", "a", 500), (1, "y", "de", "a", 500)]
    )
    targets = {"source": {"x": 0.8, "y": 0.2}, "lang": {"en": 0.2, "de": 0.8}}
    mixture = fit_mixture(totals_of(docs), targets, fraction=0.5)
    assert mixture.gap > 0.25
    assert all(0 <= p <= 1 for (p,) in docs.select(mixture.probability()).collect())


def test_smoothed_targets_include_rare_values_and_cap_boost(spark):
    token_counts = {
        "hot": 8000,
        "mid": 1600,
        "low": 300,
        **{f"tiny{i}": 1 for i in range(100)},
    }
    docs = create_df(spark, "source, n_tokens bigint", token_counts.items())
    targets = collect_smoothed_targets(totals_of(docs, ["source"]), max_boost=2)
    scale = (1 - 0.06 - 0.02) / (0.8**0.5 + 0.16**0.5)
    expected = {"hot": 0.8**0.5 * scale, "mid": 0.4 * scale, "low": 0.06}
    expected |= {f"tiny{i}": 0.02 / 100 for i in range(100)}
    assert targets == {"source": pytest.approx(expected)}


def test_downsamples_dominant_source_among_many_small_sources(spark):
    small_sources = [None, *(f"small{i}" for i in range(399))]
    rows = [
        (i, "word " * 10, "en", source)
        for i, source in enumerate(["hot"] * 200 + small_sources)
    ]
    weighted_docs = compute_sampling_weights(
        make_documents(spark, rows, ", lang, source")
    )
    achieved_shares = compute_token_shares(weighted_docs, "source", col("probability"))
    assert achieved_shares["hot"] == pytest.approx(1 / 6)
    actual = dict(weighted_docs.select("source", "probability").collect())
    assert actual == pytest.approx({"hot": 0.35, **dict.fromkeys(small_sources, 0.875)})


@pytest.mark.parametrize(
    "rows",
    [
        [
            ("x", "en", 900),
            ("x", None, 300),
            (None, "en", 310),
            (None, None, 100),
            ("y", "en", 0),
        ],
        [("hot", "en", 200), *((f"small{i}", "de", 1) for i in range(400))],
        [("x", "en", 0)],
    ],
    ids=["nulls", "contradictory", "no tokens"],
)
def test_dataframe_raking_matches_fit_mixture(spark, rows):
    totals = totals_of(
        create_df(spark, "source, lang, n_tokens bigint", rows), ["source", "lang"]
    )
    mixture = fit_mixture(totals, collect_smoothed_targets(totals), fraction=0.5)
    expected = {
        row[:2]: row[-1] for row in totals.select("*", mixture.probability()).collect()
    }
    target_shares = compute_smoothed_shares(totals)
    for local_cells in (0, len(rows)):
        actual = fit_probabilities(
            totals, target_shares, fraction=0.5, local_cells=local_cells
        )
        assert {row[:2]: row.probability for row in actual.collect()} == pytest.approx(
            expected
        )


def reference_proportional_fit(
    cells: dict[tuple, int], targets: dict[tuple, float], budget: float
) -> dict:
    """Run standard iterative proportional fitting with one factor per (dimension, value)."""
    factors = dict.fromkeys(targets, 1.0)

    def compute_probability(cell: tuple) -> float:
        source, lang, topic = (factors[key] for key in zip(MIX_DIMENSIONS, cell))
        return min(1.0, source * lang * topic)

    for axis, column in [*enumerate(MIX_DIMENSIONS)] * 600:
        marginals = Counter()
        for cell, n_tokens in cells.items():
            marginals[column, cell[axis]] += n_tokens * compute_probability(cell)
        for key, n_tokens in marginals.items():
            factors[key] *= budget * targets[key] / n_tokens
    return {cell: compute_probability(cell) for cell in cells}


def test_distributed_and_in_memory_raking_match_reference(spark, rng):
    sources = [None, *(f"source{i}" for i in range(30))]
    cells = {
        (source, lang, topic): rng.randint(10, 100)
        * (1 if source else 20)
        * (1 if lang else 3)
        for source in sources
        for lang in (None, "en", "de")
        for topic in rng.sample("abcd", 3)
    }
    totals = totals_of(
        create_df(spark, SCHEMA, [(0, *cell, n) for cell, n in cells.items()])
    )
    target_shares = compute_smoothed_shares(totals)
    distributed, in_memory = (
        fit_probabilities(totals, target_shares, local_cells=n) for n in (100, 1000)
    )
    assert to_multiset(distributed) == to_multiset(in_memory)
    targets = {(row.dimension, row.value): row.share for row in target_shares.collect()}
    expected = reference_proportional_fit(cells, targets, 0.7 * sum(cells.values()))
    assert 1.0 in expected.values()
    assert {row[:3]: row.probability for row in distributed.collect()} == pytest.approx(
        expected
    )
    assert (
        compute_achieved_shares(distributed, target_shares)
        .filter("gap > 1e-8")
        .isEmpty()
    )


def test_topic_shares_are_smoothed_within_each_language(spark):
    token_counts = [
        ("en", "a", 640),
        ("en", "b", 160),
        ("en", "c", 0),
        (None, "c", 100),
        (None, "d", 100),
    ]
    totals = totals_of(
        create_df(spark, "lang, topic, n_tokens bigint", token_counts),
        ["lang", "topic"],
    )
    language_shares = compute_smoothed_shares(totals.drop("topic"), max_boost=9)
    for max_boost, rare_share in ((9, 1 / 3), (1.5, 0.3)):
        actual = add_nested_shares(
            totals, language_shares, "topic", "lang", max_boost=max_boost
        )
        expected = {
            "a": 2 / 3 * (1 - rare_share),
            "b": 2 / 3 * rare_share,
            "c": 1 / 6,
            "d": 1 / 6,
        }
        expected |= {"en": 2 / 3, None: 1 / 3}
        assert dict(actual.select("value", "share").collect()) == pytest.approx(
            expected
        )


def test_topics_are_clustered_in_any_script_and_token_counts_match_tokenizer(
    spark, rng
):
    topic_keywords = [
        "goal coach team match",
        "bank price loan market",
        "桥 河 水 路",
        "кот пёс лес дом",
    ]
    vocabularies = [
        keywords.split() + "the of and to".split() for keywords in topic_keywords
    ]
    rows = [
        (i, " ".join(rng.choices(vocabularies[i % 4], k=40)), "xx", "s")
        for i in range(200)
    ]
    docs = make_documents(spark, rows, ", lang, source")
    tokenizer = Tokenizer.load()
    features, repartitioned_features = (
        compute_document_features(
            df, tokenizer, ClusteringConfig(n_topics=4, n_starters=40, n_rounds=1)
        )
        for df in (docs, docs.repartition(3))
    )
    assert to_multiset(features) == to_multiset(repartitioned_features)
    pairs = to_multiset(features.selectExpr("topic", "doc_id % 4"))
    assert len(pairs) == len(dict(pairs.keys())) == 4
    encode = tokenizer.encoding().encode_ordinary
    assert to_multiset(features, "doc_id", "n_tokens") == to_multiset(
        (r[0], len(encode(r[1]))) for r in rows
    )


def test_reports_gap_when_each_source_has_one_language(spark, caplog):
    lang_source_pairs = [("en", "big")] * 4 + [("de", source) for source in "abcd"]
    rows = [
        (doc_id, "word word", *pair) for doc_id, pair in enumerate(lang_source_pairs)
    ]
    weighted_docs = compute_sampling_weights(
        make_documents(spark, rows, ", lang, source")
    )
    assert compute_token_shares(
        weighted_docs, "lang", col("probability")
    ) == pytest.approx({"en": 0.375, "de": 0.625})
    assert weighted_docs.first().gap == pytest.approx(0.125)
    assert "missed by 0.125" in caplog.text


def test_edge_case_rows_and_empty_input(spark, rng):
    rows = [
        (i, generate_text(rng, 50), *rng.choices(["a", "b", None], k=2))
        for i in range(40)
    ]
    rows += [rows[0], (None, "no id", "en", "a"), (50, None, "xx", "b")]
    rows += [(51, generate_text(rng, 100_000), "en", "a")]
    docs = make_documents(spark, rows, ", lang, source")
    weighted_docs = compute_sampling_weights(docs)
    assert to_multiset(weighted_docs, "doc_id", "source", "lang") == to_multiset(
        docs, "doc_id", "source", "lang"
    )
    assert weighted_docs.filter(
        "probability BETWEEN 0 AND 1 AND sampled IS NOT NULL"
    ).count() == len(rows)
    sampled_ids = {row.doc_id for row in weighted_docs.collect() if row.sampled}
    assert to_multiset(sample_documents(docs)) == to_multiset(
        row for row in docs.collect() if row.doc_id in sampled_ids
    )
    assert sample_documents(docs.limit(0)).count() == 0
    assert to_multiset(
        compute_sampling_weights(docs.filter("text IS NULL")), "probability"
    ) == {(0,): 1}


def test_with_probability_handles_column_name_collisions(spark):
    docs = create_df(
        spark, "lang, probability, key, row, found, _values", [(None, *"abcde")]
    )
    probabilities = create_df(
        spark, "lang, n_tokens bigint, probability double", [(None, 9, 0.5), ("", 9, 1)]
    )
    assert to_multiset(with_probability(docs, probabilities)) == to_multiset(
        [(None, *"bcde", 0.5)]
    )


def test_sample_corpus_meets_targets_using_tokenizer_counts(spark, sample):
    weighted_docs = queries.source_mixture(spark, str(sample))
    encode = Tokenizer.load().encoding().encode_ordinary
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    assert to_multiset(weighted_docs, "doc_id", "n_tokens") == to_multiset(
        (i, len(encode(text))) for i, text in texts
    )
    assert max(to_multiset(weighted_docs, "topic").values()) < 0.6 * len(texts)
    weight = col("probability")
    targets = compute_target_shares(totals_of(weighted_docs)).collect()
    achieved_shares = {
        (c, str(v)): s
        for c in MIX_DIMENSIONS
        for v, s in compute_token_shares(weighted_docs, c, weight).items()
    }
    assert achieved_shares == pytest.approx(
        {(t.dimension, t.value): t.share for t in targets}, abs=1e-4
    )
    assert weighted_docs.first().gap < 1e-4
