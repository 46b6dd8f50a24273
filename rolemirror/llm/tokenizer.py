"""A serializable byte-level BPE tokenizer for use on executors."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from rolemirror.llm.batches import concat_ranges

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
# The GPT-2 family's pre-tokenization pattern, applied before BPE merges. Grouping the alternatives
# that need no lookahead lets them run as a single automaton.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# A very long word or whitespace run overflows the tokenizer's stack, so texts are encoded in chunks.
# Chunks end at a word boundary when possible, since splitting there does not change the tokens.
_WORD_END = r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[\t\r!-&(-/:-@\[-`{-~、。，！？])"
_TEXT_CHUNK_PATTERN = re.compile(
    rf".{{1,20000}}(?:\Z|{_WORD_END})|.{{20000}}", re.DOTALL
)


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a rank file (one base64 token and its id per line) and a split pattern.

    The end-of-text id is the highest token id plus one. The pattern must always split between a
    visible character and a following space, and between a letter or digit and any following symbol
    other than an apostrophe. All GPT-family patterns satisfy this.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a rank file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        """The token id appended to every document."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @property
    def dtype(self) -> str:
        """The narrowest little-endian integer dtype that fits every token id."""
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token bytes to token id."""
        fields = self.rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    def encoding(self) -> tiktoken.Encoding:
        """Build the encoding without special tokens, so no text can inject an end-of-text token."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks(),
            special_tokens={},
        )


class BatchEncoder:
    """Tokenizes a batch of texts, encoding each distinct word only once.

    The ids match the underlying tokenizer's, with one exception: a run of over 20,000 characters
    with no word boundary, such as a genome, is split every 20,000 characters. Up to about three
    tokens at each split may be merged differently, but they still decode to the same text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        ranks = tokenizer.ranks()
        self._encoding = tokenizer.encoding()
        self._dtype = tokenizer.dtype
        self._end_of_text = tokenizer.end_of_text
        self._token_sizes = np.zeros(self._end_of_text, np.int64)
        self._token_sizes[[*ranks.values()]] = [*map(len, ranks)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids followed by the end-of-text id. Texts must be non-null."""
        content, text_offsets = _concat_texts(texts)
        is_boundary = _word_boundary_mask(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()

        token_ids, token_offsets = self._encode_each(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(token_offsets)[word_indices]
        stream = token_ids[concat_ranges(token_offsets[word_indices], token_counts)]
        stream_offsets = np.append(0, np.cumsum(token_counts))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        eot_token = np.array([self._end_of_text], self._dtype)
        return [
            np.concatenate([stream[start:end], eot_token])
            for start, end in pairwise(stream_offsets)
        ]

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offsets into them.

        Adjacent words are encoded in a single call when the tokenizer would split them anyway.
        """
        content, offsets = _concat_texts(words)
        encoded_chunks = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for start, end in pairwise(offsets[~_word_boundary_mask(content)[offsets]])
            for chunk in _TEXT_CHUNK_PATTERN.findall(content[start:end].decode())
        ]
        token_ids = np.concatenate(encoded_chunks or [[]]).astype(self._dtype)
        return token_ids, np.searchsorted(
            np.cumsum(self._token_sizes[token_ids]), offsets, side="right"
        )


@lru_cache(maxsize=1)
def batch_encoder(tokenizer: Tokenizer) -> BatchEncoder:
    """Return a cached encoder for the tokenizer, shared by all tasks in a worker."""
    return BatchEncoder(tokenizer)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets into them."""
    content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    return content, np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))


def _word_boundary_mask(content: bytes) -> np.ndarray:
    """Flag the offsets, 0 to ``len(content)``, where a space follows a visible ASCII character."""
    values = np.frombuffer(b"\0" + content + b"\0", np.uint8)
    before, after = values[:-1], values[1:]
    return (ord("!") <= before) & (before <= ord("~")) & (after == ord(" "))
