"""Toxicity: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). Each feature is an n-gram's
sublinear term frequency times its log-count ratio, which weakens L2 regularization for n-grams that
naive Bayes already finds predictive. Counting, fitting and scoring all run on the executors.

N-grams are counted over the distinct words of the full text, using the same function for fitting
and scoring. A stem that appears in many forms is therefore learned from few examples, while
repeating a word has no effect.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolemirror.llm.batches import iter_records, slice_batches, to_batch
from rolemirror.llm.columns import select_id_and_text
from rolemirror.llm.phases import checkpoint_rows

logger = logging.getLogger(__name__)

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_NGRAM_LENGTH = 6
_SEPARATOR_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents to train on. Larger inputs are sampled by
            id hash. The cap lets the labels be broadcast, so only labelled texts are shuffled.
        max_features: Maximum number of n-grams in the model. The most discriminative are kept.
        min_evidence: Minimum G statistic of an n-gram. The default is the 1% significance level.
        min_ratio: Minimum absolute log-count ratio of an n-gram. With many examples, even the most
            common n-grams become significant; they would fill the vectors but get almost no weight.
        smoothing: Additive smoothing applied to each count in the log-count ratios.
        penalty: L2 penalty, relative to the loss summed over all examples.
        sparsity: L1 penalty, on the same scale. It zeroes the weights of spurious n-grams, which
            would otherwise accumulate over a very long text.
        max_iterations: Maximum number of optimizer iterations.
    """

    max_examples: int = 200_000
    max_features: int = 4096
    min_evidence: float = 6.63
    min_ratio: float = 1.0
    smoothing: float = 1.0
    penalty: float = 30.0
    sparsity: float = 1.0
    max_iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier.

    Attributes:
        ngrams: Hashes of the selected n-grams.
        ratios: Log-count ratio of each n-gram.
        weights: Log-odds contribution of a single occurrence of each n-gram.
        bias: Log-odds of a text that contains none of the selected n-grams.
        n_left_out: Number of qualifying n-grams dropped by the ``max_features`` limit.
    """

    ngrams: tuple[int, ...]
    ratios: tuple[float, ...]
    weights: tuple[float, ...]
    bias: float
    n_left_out: int = 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Class weights are balanced, however rare the toxic class is. Texts are deduplicated, since every
    word of a duplicated text would otherwise look discriminative. Other labels and null ids are
    ignored, and an id or text with conflicting labels is treated as toxic. If a class has no
    examples, or no n-gram is significant, every text scores the smoothed fraction of toxic examples.
    """
    sampled_labels = _sample_labels(labels, config.max_examples)
    labelled = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    examples = checkpoint_rows(
        labelled.groupBy("text").agg(F.max("label").alias("label")), "examples"
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    baseline_model = ToxicityModel((), (), (), math.log((n_toxic + 1) / (n_clean + 1)))
    if not (n_toxic and n_clean):
        return baseline_model
    candidates = _log_count_ratios(examples, config)
    top_ngrams = (
        candidates.orderBy(desc("evidence"), "ngram")
        .limit(config.max_features)
        .collect()
    )
    if not top_ngrams:
        return baseline_model
    if n_dropped := candidates.count() - len(top_ngrams):
        logger.warning(
            "max_features leaves out the %d least telling n-grams", n_dropped
        )

    ngrams, ratios, _ = zip(*top_ngrams)
    class_weight = when(col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    total_penalty = config.penalty + config.sparsity
    lr_model = LogisticRegression(
        regParam=total_penalty / (2 * n_clean),
        elasticNetParam=config.sparsity / total_penalty,
        maxIter=config.max_iterations,
        standardization=False,
        weightCol="weight",
    ).fit(
        _scaled_features(examples, ngrams, np.array(ratios)).withColumn(
            "weight", class_weight
        )
    )
    weights = tuple((lr_model.coefficients.toArray() * ratios).tolist())
    return ToxicityModel(ngrams, ratios, weights, lr_model.intercept, n_dropped)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a full-text ``score`` from 0 to 1; above 0.5 is toxic.

    Features are extracted as in training, regardless of text length. A null or empty text is scored
    from the bias alone. Duplicate rows and null ids are scored like any other row, and empty input
    returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(model.ngrams)
        weights = np.array(model.weights)
        for batch in slice_batches(batches):
            features = map(vocabulary.frequencies, batch["text"].to_pylist())
            dot_products = [
                weights[indices] @ frequencies for indices, frequencies in features
            ]
            scores = np.exp(-np.logaddexp(0, -(np.array(dot_products) + model.bias)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``label`` for the ``sample_size`` ids with the smallest hashes."""
    valid_labels = (
        labels.selectExpr("cast(doc_id AS long)", "cast(toxic AS double) AS label")
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter with a safety margin, or every partition would send its top N to the final sort.
    candidates = valid_labels.where(
        sample_key * valid_labels.count() <= 2 * sample_size + 100
    )
    return candidates.orderBy(sample_key, "doc_id").limit(sample_size)


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash the character n-grams of each distinct lowercased word, padded with spaces."""
    words = set(text.lower().encode().translate(_SEPARATOR_TO_SPACE).decode().split())
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    hashes = (code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]) * _HASH_MULTIPLIER
    is_word_char = code_points != ord(" ")
    within_word = np.ones(len(hashes), bool)
    ngrams = []
    for length in range(3, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        ngrams.append(hashes[within_word])
    return np.concatenate(ngrams) >> (32 - _HASH_BITS)


class _Vocabulary:
    """Maps a text's n-gram hashes to the model's feature indices."""

    def __init__(self, ngrams: tuple[int, ...]) -> None:
        self.size = len(ngrams)
        self.numbers = np.full(
            1 << _HASH_BITS, self.size, np.min_scalar_type(self.size)
        )
        self.numbers[list(ngrams)] = np.arange(self.size)

    def frequencies(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the features in ``text`` and ``1 + log(count)`` for each."""
        counts = np.bincount(
            self.numbers.take(_hash_ngrams(text)), minlength=self.size + 1
        )
        indices = np.flatnonzero(counts[:-1] > 0)
        return indices, 1 + np.log(counts[indices])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each n-gram in a partition's clean and toxic examples."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in slice_batches(batches):
        for label, text in iter_records(batch, "label", "text"):
            np.add.at(counts[int(label)], _hash_ngrams(text), np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"ngram": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _log_count_ratios(examples: DataFrame, config: ToxicityTrainingConfig) -> DataFrame:
    """Return each discriminative ``ngram`` with its ``ratio`` and ``evidence``.

    ``ratio`` is the toxic-to-clean log-count ratio, and ``evidence`` is the G statistic.
    """
    sum_exprs = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "ngram long, clean int, toxic int"
    )
    counts = checkpoint_rows(
        partial_counts.groupBy("ngram").agg(*sum_exprs), "ngram-counts"
    )
    n_clean, n_toxic = counts.agg(*sum_exprs).fillna(0).first()
    toxic = col("toxic")
    clean = col("clean")
    smoothing = config.smoothing

    def log_likelihood(count: Column, total: int) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0) for n in (count, total - count)
        )

    def log_rate(count: Column, total: int) -> Column:
        return log((count + smoothing) / (total + 2 * smoothing))

    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    ratio = log_rate(toxic, n_toxic) - log_rate(clean, n_clean)
    return (
        counts.select("ngram", ratio.alias("ratio"), g_statistic.alias("evidence"))
        .where(col("evidence") >= config.min_evidence)
        .where(F.abs("ratio") >= config.min_ratio)
    )


def _scaled_features(
    examples: DataFrame, ngrams: tuple[int, ...], scales: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and its scaled sparse ``features`` vector."""
    schema = StructType().add("label", "double").add("features", VectorUDT())
    output_schema = to_arrow_schema(schema)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(ngrams)
        for batch in slice_batches(batches):
            vectors = (
                VectorUDT().serialize(
                    SparseVector(len(scales), indices, scales[indices] * frequencies)
                )
                for indices, frequencies in map(
                    vocabulary.frequencies, batch["text"].to_pylist()
                )
            )
            yield to_batch(zip(batch["label"].to_pylist(), vectors), output_schema)

    # Checkpoint the vectors: the optimizer reads them repeatedly, and they are far smaller than the
    # source texts.
    return checkpoint_rows(
        examples.mapInArrow(extract_features, schema).hint("rebalance"), "features"
    )
