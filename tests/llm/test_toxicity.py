"""Tests for the toxicity classifier, including held-out evaluation. Synthetic insults are invented words."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from functools import reduce
from statistics import mean

import numpy as np
import pytest

from rolemirror.llm import queries
from rolemirror.llm.toxicity import ToxicityTrainingConfig, fit_toxicity, score_toxicity
from tests.llm.corpora import make_documents, generate_text, read_sample_rows
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_documents(spark, rng, n_docs: int = 200):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(n_docs)]
    texts = [
        (i, f"{generate_text(rng, 30)} {'zwyxqk' * toxic} {generate_text(rng, 30)}")
        for i, toxic in labels
    ]
    return (
        make_documents(spark, [*texts, texts[0], (None, "no id"), (n_docs, None)]),
        labels,
    )


def ngram_counts(text: str) -> Counter:
    """Count the hashed character 3- to 6-grams of the distinct words in a text."""
    words = {f" {word} " for word in re.findall(r"[^\W_]+", text.lower())}
    ngrams = (
        w[start : start + n]
        for w in words
        for n in range(3, 7)
        for start in range(len(w) - n + 1)
    )
    return Counter(
        reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0) >> 10
        for ngram in ngrams
    )


def test_ratios_weights_and_scores_match_numpy_reference_across_text_lengths(
    spark, rng
):
    is_toxic = np.arange(80) % 4 == 0
    texts = [
        f"{generate_text(rng, rng.choice([9, 40, 900]))} {'Zwyxqk, vjq!' * t}"
        for t in is_toxic.tolist()
    ]
    docs = make_documents(spark, enumerate(texts))
    labels = create_df(spark, LABELS_SCHEMA, enumerate(is_toxic.astype(int).tolist()))
    config = ToxicityTrainingConfig(max_iterations=300)
    model = fit_toxicity(docs, labels, config)

    counts_by_doc = [*map(ngram_counts, texts)]
    counts_by_class = [Counter(), Counter()]
    for counts, label in zip(counts_by_doc, is_toxic.tolist()):
        counts_by_class[label].update(counts)
    ngrams = np.array([*(counts_by_class[0] | counts_by_class[1])])
    frequencies = np.array(
        [[counts[ngram] for ngram in ngrams.tolist()] for counts in counts_by_class]
    )
    totals = frequencies.sum(axis=1, keepdims=True)
    contingency_table = np.array([frequencies, totals - frequencies])
    expected_frequencies = (
        contingency_table.sum(axis=1, keepdims=True) * totals / totals.sum()
    )
    g_statistics = 2 * (
        contingency_table * np.log(contingency_table.clip(1) / expected_frequencies)
    ).sum(axis=(0, 1))
    (log_ratios,) = np.diff(np.log((frequencies + 1) / (totals + 2)), axis=0)
    is_selected = (g_statistics >= config.min_evidence) & (
        np.abs(log_ratios) >= config.min_ratio
    )
    expected_ratios = dict(zip(ngrams[is_selected].tolist(), log_ratios[is_selected]))
    assert dict(zip(model.ngrams, model.ratios)) == pytest.approx(expected_ratios)

    counts = np.array(
        [[doc_counts[ngram] for ngram in model.ngrams] for doc_counts in counts_by_doc]
    )
    features = (counts > 0) * (1 + np.log(counts.clip(1))) * model.ratios
    weights = np.divide(model.weights, model.ratios)
    scores = 1 / (1 + np.exp(-features @ weights - model.bias))
    assert dict(score_toxicity(docs, model).collect()) == pytest.approx(
        dict(enumerate(scores))
    )
    # At the optimum, the L1 subgradient cancels the gradient of the L2-regularized loss.
    gradient = (scores - is_toxic) * np.where(
        is_toxic, 3, 1
    ) @ features + config.penalty * weights
    l1_subgradient = (
        np.where(weights, np.sign(weights), -gradient.clip(-1, 1)) * config.sparsity
    )
    assert gradient + l1_subgradient == pytest.approx(0, abs=0.1)

    capped_model = fit_toxicity(
        docs, labels, ToxicityTrainingConfig(max_features=5, max_iterations=1)
    )
    assert (len(capped_model.ngrams), capped_model.n_left_out, model.n_left_out) == (
        5,
        len(expected_ratios) - 5,
        0,
    )


def test_detects_single_toxic_word_at_any_position(spark, rng):
    docs, labels = make_labelled_documents(spark, rng)
    edge_case_labels = [(None, 1), (200, 0), (1, None), (2, 7), (0, 0), (999, 1)]
    model = fit_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )
    long_text = generate_text(rng, 300_000)
    texts = [
        None,
        "",
        generate_text(rng, 60),
        long_text,
        "ZWYXQK!",
        "you zwyxqks",
        f"{long_text} zwyxqk",
    ]
    rows = [*enumerate(texts), (4, "ZWYXQK!"), (None, "")]
    scored_df = score_toxicity(make_documents(spark, rows), model)
    predictions = to_multiset(
        scored_df.selectExpr("doc_id", "score >= 0.5", "score BETWEEN 0 AND 1")
    )
    assert predictions == to_multiset(
        (i, i in (4, 5, 6), True) for i in [*range(7), 4, None]
    )


def test_generalizes_to_unseen_word_forms_and_ignores_repeated_words(spark, rng):
    word_forms = " ".join(f"zwyx{suffix}" for suffix in "abcdefgh")
    toxic_text = f"{word_forms} {generate_text(rng, 50)}"
    clean_texts = [generate_text(rng, 60) for _ in range(7)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id == 0)) for doc_id in range(8)]
    )
    baseline_model, repeated_word_model = (
        fit_toxicity(
            make_documents(
                spark, enumerate([toxic_text + " vjqvjq" * n_repeats, *clean_texts])
            ),
            labels,
        )
        for n_repeats in (1, 50)
    )
    assert (
        repeated_word_model.ngrams == baseline_model.ngrams
        and repeated_word_model.weights == pytest.approx(baseline_model.weights)
    )
    scored_df = score_toxicity(
        make_documents(spark, enumerate(["", "zwyxum"])), repeated_word_model
    )
    empty_score, unseen_form_score = (row.score for row in sorted(scored_df.collect()))
    assert empty_score < unseen_form_score


def test_examples_without_words_yield_no_features(spark, rng):
    labels = create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)])
    for clean_text in ("?!", generate_text(rng, 60)):
        assert (
            fit_toxicity(
                make_documents(spark, [(0, None), (1, clean_text)]), labels
            ).ngrams
            == ()
        )


def test_score_is_smoothed_prior_when_a_class_is_missing(spark, rng):
    docs, _ = make_labelled_documents(spark, rng, 10)
    for labels, prior in (([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)):
        model = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
        scores = [row.score for row in score_toxicity(docs, model).collect()]
        assert scores == pytest.approx([prior] * 13)
    empty_df = make_documents(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
        ).count()
        == 0
    )


def test_max_examples_limits_training_sample(spark, rng):
    docs, _ = make_labelled_documents(spark, rng, 50)
    labels = create_df(spark, LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(1, 50)])
    assert fit_toxicity(
        docs, labels, ToxicityTrainingConfig(max_examples=9)
    ).bias == math.log(1 / 10)


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    """Return (label, score) pairs for the labelled held-out documents in each sample dataset."""

    def score_held_out(folder):
        labels = dict(read_sample_rows(folder, "labels", "doc_id", "toxic"))
        rows = queries.toxicity_scores(spark, str(folder)).collect()
        assert all(
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
        )
        assert all(row.predicted == (row.score >= 0.5) for row in rows)
        return [
            (labels[r.doc_id], r.score)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]

    return {scale: score_held_out(data_root / scale) for scale in ("sf0.01", "sf0.1")}


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_held_out_f1_meets_threshold(held_out, scale, least_f1):
    confusion_matrix = to_multiset(
        (label, score >= 0.5) for label, score in held_out[scale]
    )
    n_true_positives = confusion_matrix[1, True]
    n_misclassified = confusion_matrix[0, True] + confusion_matrix[1, False]
    assert 2 * n_true_positives / (2 * n_true_positives + n_misclassified) >= least_f1


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_held_out_auc_meets_threshold(held_out, scale, least_auc):
    clean_scores, toxic_scores = (
        [s for label, s in held_out[scale] if label == target_class]
        for target_class in (0, 1)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in toxic_scores for b in clean_scores)
        >= least_auc
    )
