"""Compute 64-bit word shingle hashes for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rolemirror.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedHashes(NamedTuple):
    """A ragged array of hashes, stored as flat values with one length per text."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text's hashes."""
        return np.cumsum(self.lengths) - self.lengths

    def split(self) -> list[np.ndarray]:
        """Return a view of each text's hashes."""
        offsets = [0, *np.cumsum(self.lengths).tolist()]
        return [self.values[start:end] for start, end in pairwise(offsets)]


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> RaggedHashes:
    """Split on ASCII whitespace and hash the words, dropping any left empty by ``normalize``.

    Each distinct word in the batch is normalized and hashed only once.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = normalize(encoded.dictionary).cast(pa.binary())
    word_bytes = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    codes = encoded.indices.to_numpy()
    nonempty_indices = np.flatnonzero(
        (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    )
    return RaggedHashes(
        hashes[codes[nonempty_indices]],
        np.diff(np.searchsorted(nonempty_indices, word_lists.offsets.to_numpy())),
    )


def hash_shingles(words: RaggedHashes, width: int) -> RaggedHashes:
    """Hash each window of ``width`` words. Shorter texts yield one shingle, and empty texts none."""
    padding_offsets = np.arange(len(words.lengths)) * (width - 1)
    starts = words.starts + padding_offsets
    padded = np.zeros(
        len(words.values) + (len(padding_offsets) + 1) * (width - 1), np.uint64
    )
    padded[concat_ranges(starts, words.lengths)] = words.values
    window_hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    lengths = np.maximum(words.lengths - (width - 1), np.minimum(words.lengths, 1))
    return RaggedHashes(window_hashes[concat_ranges(starts, lengths)], lengths)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
