"""Vectorized word tokenization, with words dictionary-encoded against a shared vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rolemirror.llm.packing import unpack_ragged_array

WHITE_SPACE = b" \t\n\v\f\r"


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts, with ASCII letters lowercased.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of every word, concatenated across texts.
        lengths: The number of words in each text.
        follows_break: Whether each word is the first in its text or the first after a break.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    follows_break: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = b"", breaks: bytes = b""
) -> EncodedWords:
    """Split non-null texts on whitespace and on the ASCII ``separators`` and ``breaks``."""
    content, text_offsets = _concat_texts(texts)
    delimiters = WHITE_SPACE + separators + breaks
    starts, ends = _find_word_bounds(content, delimiters)
    word_offsets = pa.py_buffer(np.append(0, np.cumsum(ends - starts)).astype(np.int32))
    word_bytes = pa.py_buffer(content.translate(bytes(range(256)).lower(), delimiters))
    words = pa.StringArray.from_buffers(
        len(starts), word_offsets, word_bytes
    ).dictionary_encode()

    first_word_indices = np.searchsorted(starts, text_offsets)
    follows_break = np.zeros(len(starts) + 1, bool)
    follows_break[first_word_indices] = True
    if breaks:
        follows_break[
            np.searchsorted(starts, np.flatnonzero(_byte_mask(content, breaks)))
        ] = True
    codes = words.indices.to_numpy()
    return EncodedWords(
        words.dictionary, codes, np.diff(first_word_indices), follows_break[:-1]
    )


def count_words(texts: pa.Array, separators: bytes = b"") -> np.ndarray:
    """Count the words in each text, computing only the ``lengths`` of ``split_words``."""
    content, text_offsets = _concat_texts(texts)
    starts, _ = _find_word_bounds(content, WHITE_SPACE + separators)
    return np.diff(np.searchsorted(starts, text_offsets))


def hash_vocabulary(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across vocabularies."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets.

    A space is appended to each text so that words don't merge across texts.
    """
    content, offsets = unpack_ragged_array(
        pc.binary_join_element_wise(texts, "", " "), np.uint8
    )
    return content.tobytes(), offsets


def _byte_mask(content: bytes, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def _find_word_bounds(
    content: bytes, delimiters: bytes
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(_byte_mask(content, delimiters), prepend=True))
    return boundaries[::2], boundaries[1::2]
