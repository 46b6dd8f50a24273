"""Test the GRU against a token-by-token reference and evaluate the model on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rolemirror.llm import gru, language_model, queries
from rolemirror.llm.gru import END_SYMBOL, GruNetwork, NetworkShape
from rolemirror.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from rolemirror.runtime.session import session_settings
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset

MODEL_SHAPE = NetworkShape(3, (0, 1, 4, 7))
SMALL_TRAINING_CONFIG = TrainingConfig(
    n_common_words=6, min_count=2, n_endings=13, n_rounds=2
)


def reference_log_probs(
    shape: NetworkShape, parameters: np.ndarray, stream
) -> list[float]:
    """Compute each symbol's log-probability directly from the GRU equations."""
    weights = shape.matrices(parameters.astype(float))
    log_probs = []

    def log_softmax(layer: str, rows: slice) -> np.ndarray:
        logits = (
            weights[f"{layer}_weights"][rows] @ state
            + weights[f"{layer}_biases"][rows, 0]
        )
        return logits - np.logaddexp.reduce(logits)

    for prev_symbol, symbol in zip([END_SYMBOL, *stream], stream):
        if prev_symbol == END_SYMBOL:
            state = np.zeros(shape.width)
        input_proj = (
            weights["input_weights"] @ weights["embeddings"][prev_symbol]
            + weights["gate_biases"][:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        state_proj = (weights["state_weights"] @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(shape.class_bounds, symbol, side="right") - 1
        low, high = shape.class_bounds[class_id : class_id + 2]
        in_class_log_prob = log_softmax("symbol", slice(low, high))[symbol - low]
        log_probs.append(
            log_softmax("class", slice(None))[class_id] + in_class_log_prob
        )
    return log_probs


def tokens(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def expected_unigram_row(text: str | None, counts: Counter, total: int) -> tuple:
    token_counts = [counts[token] for token in tokens(text)]
    score = sum(
        math.log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
    )
    return (
        len(token_counts),
        np.count_nonzero(token_counts),
        pytest.approx(score, rel=1e-9),
    )


@pytest.fixture
def parameters():
    size = len(MODEL_SHAPE.first_parameters(np.ones(7), seed=0))
    return np.random.default_rng(1).normal(size=size)


def test_windowing_and_batching_preserve_probabilities(parameters, monkeypatch):
    rng = np.random.default_rng(2)
    stream = np.concatenate(
        [[*rng.integers(1, 7, n), END_SYMBOL] for n in (0, 300, 1, 0, 40, 7, 90)]
    )
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 10)
    actual = GruNetwork(MODEL_SHAPE, parameters).log_probabilities(stream)
    assert actual == pytest.approx(reference_log_probs(MODEL_SHAPE, parameters, stream))


def test_large_weights_do_not_overflow(parameters):
    large_params = parameters.astype(np.float32)
    stream = np.array([3, 5, 1, 6, 2, END_SYMBOL])
    for name in ("class_weights", "symbol_weights"):
        MODEL_SHAPE.matrices(large_params)[name] *= 500
    actual = GruNetwork(MODEL_SHAPE, large_params).log_probabilities(stream)
    assert actual == pytest.approx(
        reference_log_probs(MODEL_SHAPE, large_params, stream), abs=1e-2
    )


def test_next_symbol_probabilities_sum_to_one(parameters):
    streams = (np.array([3, 5, symbol, END_SYMBOL]) for symbol in range(7))
    log_probs = [
        GruNetwork(MODEL_SHAPE, parameters).log_probabilities(stream)[2]
        for stream in streams
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(parameters):
    batch = np.array(
        [[1, 5, 2, END_SYMBOL, 6, 6, 3, END_SYMBOL], [4, 4, 1, 2, 5, 3, END_SYMBOL, 2]]
    )
    loss_mask = np.arange(8)[:, None] < [8, 7]
    inputs = np.insert(batch[:, :-1], 0, END_SYMBOL, axis=1).T
    actual, _ = GruNetwork(MODEL_SHAPE, parameters).gradient(
        inputs, batch.T, loss_mask, np.zeros((3, 2))
    )

    def loss(vector: np.ndarray) -> float:
        return -sum(reference_log_probs(MODEL_SHAPE, vector, batch.ravel()[:-1]))

    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_training_learns_dependencies_across_windows():
    shape = NetworkShape(8, (0, 2, 4))
    first_symbols = np.random.default_rng(3).integers(2, 4, 3000)
    network = GruNetwork(shape, shape.first_parameters(np.ones(4), seed=0))
    stream = np.concatenate(
        [[symbol, 1, 1, 1, 1, symbol, END_SYMBOL] for symbol in first_symbols]
    )
    network.train(stream, window=8, n_updates=400, rate=0.03)
    match_log_prob, mismatch_log_prob = (
        network.log_probabilities(np.array([2, 1, 1, 1, 1, s, END_SYMBOL]))[5]
        for s in (2, 3)
    )
    assert math.exp(match_log_prob) > 0.9 and math.exp(mismatch_log_prob) < 0.05


def test_edge_case_scores_match_python_reference(spark, rng, monkeypatch):
    texts = [
        None,
        "",
        "A\ta\xa0É\n",
        "a",
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(40)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "the end")]
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 500)
    model = fit_language_model(make_documents(spark, rows), SMALL_TRAINING_CONFIG)
    counts = Counter(token for _, text in rows for token in tokens(text))
    assert dict(model.word_counts.collect()) | {None: model.n_documents} == counts
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        refit_model = fit_language_model(
            make_documents(spark, rows[::-1]).repartition(5), SMALL_TRAINING_CONFIG
        )
    assert refit_model.parameters.tolist() == model.parameters.tolist()

    def encode_words(words: list[str]) -> list[int]:
        return [*model.symbols.of(pa.array(words, pa.string())), END_SYMBOL]

    vocabulary = [word for word in counts if word]
    symbol_totals = Counter(model.symbols.numbers[-13:])
    for token, symbol in zip([*vocabulary, None], encode_words(vocabulary)):
        symbol_totals[symbol] += counts[token] + 1

    rows += [(50, "never seen"), (51, generate_text(rng, 20_000))]
    scored = score_documents(make_documents(spark, rows), model).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        stream = encode_words(tokens(text)[:-1])
        emission_log_prob = sum(
            math.log10((counts[t] + 1) / symbol_totals[s])
            for t, s in zip(tokens(text), stream)
        )
        sequence_log_prob = sum(
            reference_log_probs(model.shape, model.parameters, stream)
        ) / math.log(10)
        score = pytest.approx(sequence_log_prob + emission_log_prob, rel=1e-5)
        assert row[1:] == (*expected_unigram_row(text, counts, counts.total()), score)


def test_empty_input(spark):
    model = fit_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).count() == 0
    (row,) = score_documents(make_documents(spark, [(0, "two words")]), model).collect()
    assert row[:4] == (0, 3, 0, 0.0) and -math.inf < row.score < 0


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(spark, sample):
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out_ids for token in tokens(texts[i])
    )
    rows = queries.language_model_scores(spark, str(sample)).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = expected_unigram_row(texts[row.doc_id], counts, total)
        assert (row.n_tokens, row.n_known, row.base_score) == expected
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out_ids, total)
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert 10**gain > 1.8
