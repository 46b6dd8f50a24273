"""Benchmark decontamination: size-partitioned MinHash containment search with exact verification.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if
the document contains the whole item. Size partitioning solves this, as in LSH Ensemble (Zhu et al.,
VLDB 2016). Items are partitioned by shingle count, and for each partition the documents are split
into overlapping windows of twice that length. Containment then implies a lower bound on the Jaccard
similarity with some window, independent of document length, and that bound determines how many hash
functions the partition needs. The corpus is only scanned, never shuffled.

An item shorter than the shingle width is treated as a single shingle and matched against all
n-grams of the same length. Every match is reported, but only a distinctive item (``is_telling``)
marks a document as contaminated: answers like "The" or "none of the above" often occur by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sha2

from rolemirror.llm.batches import collect_in_blocks, map_texts, concat_ranges
from rolemirror.llm.columns import select_id_and_text, text_or_empty
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.shingles import (
    RaggedHashes,
    hash_shingles,
    hash_words,
    sorted_unique,
)
from rolemirror.operators.pair_join import pair_join
from rolemirror.operators.rows import union_all

_LEAKS_SCHEMA = "doc_id long, digest string, containment double, n_words long"
# Approximate per-item overhead in the MinHash tables, regardless of item length.
_ITEM_BYTES = 512
# Matches one character of a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\p{Buginese}\p{Batak}]"
)
_WORD_BOUNDARY_PATTERN = rf"[^\pL\pM\pN]+|({_UNSPACED_SCRIPT_PATTERN})"


@dataclass(frozen=True)
class ContainmentSearch:
    """Leak detection thresholds and memory limits for the containment search.

    Attributes:
        width: Words per shingle. A word is a case-insensitive run of letters, marks and digits. In
            scripts without spaces, such as Chinese or Thai, each character is a word.
        threshold: Minimum fraction of an item's distinct shingles that a document must contain.
        miss_rate: Maximum false negative probability for a passage exactly at the threshold.
        block_bytes: Total size of the items indexed and sent to the tasks at once. A larger
            benchmark is searched block by block.
        sure_words: Items with at least this many words are always distinctive.
        least_words: Items with fewer words are never distinctive. Items between the two limits are
            distinctive if they are rare.
        rare_count: An item is rare if it occurs in at most this many documents.
        rare_share: An item is also rare if it occurs in at most this fraction of all documents.
    """

    width: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-6
    block_bytes: int = 32 << 20
    sure_words: int = 8
    least_words: int = 3
    rare_count: int = 10
    rare_share: float = 1e-6

    def __post_init__(self) -> None:
        if not (self.width > 0 and 0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(f"impossible search: {self}")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair whose exact ``containment`` meets the threshold.

    Each row also has the item's ``n_words``, its document frequency (``n_documents``) and whether
    it is distinctive (``is_telling``). ``benchmark`` needs an integer ``item_id`` and a ``text``
    column. An item shorter than a shingle must appear in full as consecutive words; an item with no
    words is matched on its raw symbols. Texts are never truncated. Null texts, blank texts and
    empty tables produce no matches. Null ids are reported as null. There is one output row per
    matching pair of input rows, so duplicate inputs produce duplicate outputs.
    """
    texts = select_id_and_text(docs)
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    items = items.withColumn("digest", sha2("text", 256))
    size_expr = f"octet_length(text) + {_ITEM_BYTES}"
    blocks = collect_in_blocks(
        items.drop("item_id").distinct(), "digest", size_expr, config.block_bytes
    )
    indexes = (_ItemIndex(block, config) for block in blocks)
    leaks = union_all(
        checkpoint_rows(map_texts(texts, index.leaks_in, _LEAKS_SCHEMA), "leaks")
        for index in indexes
    )
    doc_frequencies = leaks.groupBy("digest").agg(count("*").alias("n_documents"))
    matched_items = checkpoint_rows(
        items.drop("text").join(doc_frequencies, "digest"), "found-items"
    )
    n_words = col("n_words")
    is_rare = col("n_documents") <= max(
        config.rare_count, config.rare_share * docs.count()
    )
    is_distinctive = (n_words >= config.sure_words) | (
        (n_words >= config.least_words) & is_rare
    )
    return pair_join(leaks, matched_items, "digest").select(
        "doc_id",
        "item_id",
        "containment",
        "n_words",
        "n_documents",
        is_distinctive.alias("is_telling"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop every row whose ``doc_id`` matches a distinctive item, preserving all columns.

    All null ids are treated as the same id.
    """
    contaminated_ids = (
        find_leaks(docs, benchmark, config).filter("is_telling").select("doc_id")
    )
    # Checkpoint for accurate size statistics, so Spark avoids shuffling text when ids are few.
    contaminated_ids = checkpoint_rows(contaminated_ids.distinct(), "contaminated")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _hash_normalized_words(texts: pa.Array) -> RaggedHashes:
    """Hash each text's normalized words, splitting each distinct raw token only once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), _WORD_BOUNDARY_PATTERN, r" \1 "
    )
    word_hashes = _hash_raw_tokens(normalized)
    codes = encoded.indices.to_numpy()
    counts = word_hashes.lengths[codes]
    offsets = np.append(0, np.cumsum(counts))[tokens.offsets.to_numpy()]
    return RaggedHashes(
        word_hashes.values[concat_ranges(word_hashes.starts[codes], counts)],
        np.diff(offsets),
    )


def _hash_raw_tokens(texts: pa.Array) -> RaggedHashes:
    """Hash whitespace-delimited tokens without normalization."""
    return hash_words(texts, lambda tokens: tokens)


def _find_hash_matches(
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    item_hashes: np.ndarray,
    item_indices: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Return (document, item) index pairs with equal hashes. ``item_hashes`` must be sorted."""
    starts = np.searchsorted(item_hashes, hashes)
    hits = np.flatnonzero(item_hashes.take(starts, mode="clip") == hashes)
    counts = np.searchsorted(item_hashes, hashes[hits], side="right") - starts[hits]
    matched_items = item_indices[concat_ranges(starts[hits], counts)]
    return zip(np.repeat(doc_indices[hits], counts).tolist(), matched_items.tolist())


def _high_bits(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)


def _permute_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Permute 32-bit hashes by multiplying by an odd constant derived from ``seed``."""
    return hashes * np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)


class _SizePartition:
    """MinHash tables for items with more than ``limit / 2`` and at most ``limit`` shingles."""

    def __init__(
        self, limit: int, shingle_sets: dict[int, np.ndarray], config: ContainmentSearch
    ) -> None:
        shingles = RaggedHashes(
            np.concatenate([*shingle_sets.values()]),
            np.array([*map(len, shingle_sets.values())]),
        )
        min_size = shingles.lengths.min()
        min_overlap = config.threshold * min_size
        min_jaccard = min_overlap / (2 * limit + min_size - min_overlap)
        hashes = _high_bits(shingles.values)
        item_indices = np.array([*shingle_sets], np.int32)
        self.limit = limit
        self.tables = []
        for seed in range(
            math.ceil(math.log(config.miss_rate) / math.log(1 - min_jaccard))
        ):
            minhashes = np.minimum.reduceat(
                _permute_hashes(hashes, seed), shingles.starts
            )
            order = np.argsort(minhashes)
            self.tables.append((minhashes[order], item_indices[order]))

    def candidates(self, shingles: RaggedHashes) -> set[tuple[int, int]]:
        """Return (document, item) index pairs that share a MinHash value in any window.

        A window spans two adjacent strides, so any ``limit`` consecutive shingles fall within one.
        """
        n_strides = -(-shingles.lengths // self.limit)
        doc_indices = np.repeat(np.arange(len(n_strides)), n_strides)
        stride_positions = concat_ranges(np.zeros_like(n_strides), n_strides)
        starts = shingles.starts[doc_indices] + stride_positions * self.limit
        next_stride = np.arange(len(stride_positions)) + (
            stride_positions + 1 < n_strides[doc_indices]
        )
        hashes = _high_bits(shingles.values)
        pairs = set()
        for seed, (item_minhashes, item_indices) in enumerate(self.tables):
            stride_minhashes = np.minimum.reduceat(
                _permute_hashes(hashes, seed), starts
            )
            window_minhashes = np.minimum(
                stride_minhashes, stride_minhashes[next_stride]
            )
            pairs.update(
                _find_hash_matches(
                    window_minhashes, doc_indices, item_minhashes, item_indices
                )
            )
        return pairs


class _ExactMatchIndex:
    """Whole-item hashes of the items selected by ``item_mask``, grouped by word count."""

    def __init__(self, words: RaggedHashes, item_mask: np.ndarray) -> None:
        self.tables = {}
        for width in np.unique(words.lengths[item_mask & (words.lengths > 0)]).tolist():
            item_indices = np.flatnonzero(item_mask & (words.lengths == width))
            lengths = words.lengths[item_indices]
            item_words = RaggedHashes(
                words.values[concat_ranges(words.starts[item_indices], lengths)],
                lengths,
            )
            hashes = hash_shingles(item_words, width).values
            order = np.argsort(hashes)
            self.tables[width] = hashes[order], item_indices[order]

    def matches(self, words: RaggedHashes) -> set[tuple[int, int]]:
        """Return (document, item) index pairs where all the item's words appear consecutively."""
        pairs = set()
        for width, (item_hashes, item_indices) in self.tables.items():
            shingles = hash_shingles(words, width)
            doc_indices = np.repeat(np.arange(len(shingles.lengths)), shingles.lengths)
            pairs.update(
                _find_hash_matches(
                    shingles.values, doc_indices, item_hashes, item_indices
                )
            )
        return pairs


class _ItemIndex:
    """Index for one block of items: shingle sets, MinHash tables by size and exact-match tables."""

    def __init__(self, block: pa.Table, config: ContainmentSearch) -> None:
        texts = block["text"].combine_chunks()
        words = _hash_normalized_words(texts)
        self.search = config
        self.digests = block["digest"].to_pylist()
        self.n_words = words.lengths.tolist()
        self.sets = [
            sorted_unique(shingles)
            for shingles in hash_shingles(words, config.width).split()
        ]
        sets_by_size: dict[int, dict[int, np.ndarray]] = {}
        for item_idx in np.flatnonzero(words.lengths >= config.width).tolist():
            limit = 1 << (len(self.sets[item_idx]) - 1).bit_length()
            sets_by_size.setdefault(limit, {})[item_idx] = self.sets[item_idx]
        self.partitions = [
            _SizePartition(limit, shingle_sets, config)
            for limit, shingle_sets in sets_by_size.items()
        ]
        self.short = _ExactMatchIndex(words, words.lengths < config.width)
        self.wordless = _ExactMatchIndex(_hash_raw_tokens(texts), words.lengths == 0)

    def leaks_in(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield candidates verified against the full document, then exact short-item matches."""
        words = _hash_normalized_words(batch["text"])
        shingles = hash_shingles(words, self.search.width)
        candidates_by_doc: dict[int, list[int]] = {}
        for partition in self.partitions:
            for doc_idx, item_idx in partition.candidates(shingles):
                candidates_by_doc.setdefault(doc_idx, []).append(item_idx)
        doc_ids = batch["doc_id"].to_pylist()
        shingles_by_doc = shingles.split()
        for doc_idx, item_indices in candidates_by_doc.items():
            doc_shingles = set(shingles_by_doc[doc_idx].tolist())
            for item_idx in item_indices:
                item_shingles = self.sets[item_idx].tolist()
                containment = len(doc_shingles.intersection(item_shingles)) / len(
                    item_shingles
                )
                if containment >= self.search.threshold:
                    yield doc_ids[doc_idx], self.digests[
                        item_idx
                    ], containment, self.n_words[item_idx]
        exact_matches = self.short.matches(words)
        if self.wordless.tables:
            exact_matches |= self.wordless.matches(_hash_raw_tokens(batch["text"]))
        for doc_idx, item_idx in exact_matches:
            yield doc_ids[doc_idx], self.digests[item_idx], 1.0, self.n_words[item_idx]
