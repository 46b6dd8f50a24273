"""Unsupervised topic clustering with spherical k-means (Dhillon and Modha, 2001).

Each document is represented as a TF-IDF vector of its token ids, hashed into a fixed number of
features. This needs no word list and works for any script the tokenizer supports. Unlike Spark ML's
k-means, the result depends only on the documents and not on their partitioning, which reproducible
sampling requires.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from rolemirror.llm.packing import pack_ragged_array, sum_vectors, unpack_ragged_array

PROFILE_SCHEMA = "features binary, counts binary"

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_FIXED_POINT_SCALE = 1 << 20
_SUBLINEAR_TF = np.log(np.arange(256, dtype=np.float32).clip(1)) + 1


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for topic clustering.

    Attributes:
        n_topics: Maximum number of topics. Fewer are found if the documents are too similar.
        n_starters: Number of documents, sampled by hash, used to initialize the centroids.
        n_rounds: Number of k-means iterations over all documents after initialization.
    """

    n_topics: int = 8
    n_starters: int = 1024
    n_rounds: int = 3


def build_profiles(token_arrays: Sequence[np.ndarray]) -> dict[str, pa.Array]:
    """Build the ``PROFILE_SCHEMA`` columns from one non-empty array of token ids per document."""
    doc_indices = np.repeat(np.arange(len(token_arrays)), [*map(len, token_arrays)])
    pairs, counts = np.unique_counts(
        doc_indices << _FEATURE_BITS | np.concatenate(token_arrays) % _N_FEATURES
    )
    offsets = np.searchsorted(pairs, np.arange(len(token_arrays) + 1) << _FEATURE_BITS)
    return {
        "features": pack_ragged_array(
            (pairs & _N_FEATURES - 1).astype(np.uint16), offsets
        ),
        "counts": pack_ragged_array(
            counts.clip(max=len(_SUBLINEAR_TF) - 1).astype(np.uint8), offsets
        ),
    }


class _TfidfVectors:
    """L2-normalized TF-IDF vectors for a batch of profiles."""

    def __init__(self, profiles: pa.RecordBatch | pa.Table, idf: np.ndarray) -> None:
        features, self._bounds = unpack_ragged_array(profiles["features"], np.uint16)
        self._features, self._sizes = features.astype(np.intp), np.diff(self._bounds)
        values = _SUBLINEAR_TF.take(
            unpack_ragged_array(profiles["counts"], np.uint8)[0]
        )
        values *= idf.take(self._features)
        norms = np.sqrt(np.add.reduceat(values * values, self._bounds[:-1]))
        self._values = values / norms.clip(1e-9).repeat(self._sizes)

    def dense(self, index: int) -> np.ndarray:
        row_slice = slice(*self._bounds[index : index + 2])
        return np.bincount(
            self._features[row_slice], self._values[row_slice], _N_FEATURES
        ).astype(np.float32)

    def cosines(self, centroid: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            centroid.take(self._features) * self._values, self._bounds[:-1]
        )

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        return np.argmax([*map(self.cosines, centroids)], axis=0)

    def sums(self, centroids: np.ndarray) -> np.ndarray:
        """Sum the vectors assigned to each centroid into a flat array of fixed-point integers."""
        flat_indices = (self.nearest(centroids) << _FEATURE_BITS).repeat(
            self._sizes
        ) | self._features
        scaled_values = np.rint(self._values * _FIXED_POINT_SCALE)
        return np.bincount(flat_indices, scaled_values, centroids.size).astype(np.int64)


class TopicModel(NamedTuple):
    """The inverse document frequency of each feature and the centroid of each topic."""

    rarities: np.ndarray
    centres: np.ndarray

    def of(self, profiles: pa.RecordBatch) -> np.ndarray:
        """Return the index of each profile's nearest topic. Ties go to the lowest index."""
        return _TfidfVectors(profiles, self.rarities).nearest(self.centres)


def fit_topic_model(
    docs: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> TopicModel:
    """Cluster a materialized table with ``PROFILE_SCHEMA`` columns. Empty input gives one topic."""
    profiles = docs.select("features", "counts")
    n_docs = docs.count()
    if not n_docs:
        return TopicModel(
            np.zeros(_N_FEATURES, np.float32), np.zeros((1, _N_FEATURES), np.float32)
        )
    n_tasks = len(docs.inputFiles())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.bincount(
                unpack_ragged_array(batch["features"], np.uint16)[0], None, _N_FEATURES
            )

    doc_frequencies = sum_vectors(
        profiles.drop("counts"), count_features, _N_FEATURES, n_tasks
    )
    idf = np.log((n_docs + 1) / (doc_frequencies + 1)).astype(np.float32)

    def update_centroids(centroids: np.ndarray) -> np.ndarray:
        def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (_TfidfVectors(batch, idf).sums(centroids) for batch in batches)

        return _normalize_centroids(
            sum_vectors(profiles, sum_by_cluster, centroids.size, n_tasks)
        )

    sample_key = xxhash64("doc_id", "features") / 2.0**64 + 0.5
    min_key = docs.agg(F.min(sample_key)).first()[0]
    # Pre-filter with a safety margin, or every partition would send its top N to the final sort.
    candidates = docs.filter(sample_key <= min_key + 2 * config.n_starters / n_docs)
    init_sample = (
        candidates.orderBy(sample_key, "counts")
        .limit(config.n_starters)
        .select(profiles.columns)
    )
    centroids = _init_centroids(
        _TfidfVectors(init_sample.toArrow(), idf), config.n_topics
    )
    for _ in range(config.n_rounds):
        centroids = update_centroids(centroids)
    return TopicModel(idf, centroids)


def _init_centroids(
    vectors: _TfidfVectors, n_topics: int, n_trials: int = 8
) -> np.ndarray:
    """Initialize centroids with greedy k-means++.

    Each step samples a few vectors far from all centroids and adds the one that most reduces the
    total distance.
    """
    rng = np.random.default_rng(0)
    centroids = [vectors.dense(0)]
    distances = 1 - vectors.cosines(centroids[0]).astype(float)
    while len(centroids) < n_topics and distances.max() > 1e-3:
        probabilities = distances.clip(0) / distances.clip(0).sum()
        candidates = [
            *map(
                vectors.dense, rng.choice(len(probabilities), n_trials, p=probabilities)
            )
        ]
        new_distances = [
            np.minimum(distances, 1 - vectors.cosines(candidate))
            for candidate in candidates
        ]
        best_index = np.argmin(np.sum(new_distances, axis=1))
        centroids, distances = [*centroids, candidates[best_index]], new_distances[
            best_index
        ]
    centroids = np.array(centroids)
    for _ in range(n_trials):
        centroids = _normalize_centroids(vectors.sums(centroids))
    return centroids


def _normalize_centroids(cluster_sums: np.ndarray) -> np.ndarray:
    rows = cluster_sums.reshape(-1, _N_FEATURES)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )
