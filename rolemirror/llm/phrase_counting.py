"""Find all frequent phrases in a corpus by dynamic itemset counting (Brin et al., SIGMOD 1997).

The corpus is split into shards, which are scanned in a cycle. A phrase becomes a candidate and gets
a counter as soon as both its subphrases (dropping the last or the first word) reach the threshold,
without waiting for the pass to end. A single scan therefore counts phrases of several lengths, and
a counter is complete once it has covered every shard.

The counters are stored in hash buckets on the executors. A scan needs only two snapshots of a Bloom
filter of the phrases that have reached the threshold: the current one and the one from a cycle ago.
A phrase is counted if it is a candidate under the former but not the latter. False positives are
counted for a full cycle like any other candidate. The filter size can therefore be bounded: a
saturated filter increases runtime but never affects the results.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
)

from rolemirror.llm.batches import (
    group_round_robin,
    compute_group_count,
    cogroup_by_key,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from rolemirror.llm.coded_words import split_words, hash_vocabulary
from rolemirror.llm.columns import text_or_empty
from rolemirror.llm.packing import (
    iter_rows,
    pack_row,
    pack_ragged_array,
    unpack_array,
    unpack_ragged_array,
)
from rolemirror.llm.phases import large_row_settings, checkpoint_rows
from rolemirror.operators.partitions import row_index_in_partition

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_BLOCK_BYTES = 8 << 20
_WORDS_PER_BUCKET = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)

_BLOCKS_SCHEMA = (
    "words array<string>, hashes binary, codes binary, follows_break binary, "
    "langs array<string>, lengths array<long>"
)
# Each row packs many counters from one bucket. Counters emitted by a scan record their source
# ``block``. Each frequent phrase keeps one such block, its witness, to recover its text from.
_COUNTERS_SCHEMA = "bucket long, block long, phrases binary, counts binary, ages binary"
_FREQUENT_SCHEMA = "frequent binary, totals binary, witnesses binary"


@dataclass(frozen=True)
class PhraseCountConfig:
    """Phrase counting settings. ``n_shards`` and ``filter_bytes`` only affect performance.

    Attributes:
        min_count: Minimum number of occurrences for a phrase to be frequent.
        max_words: Maximum phrase length in words.
        n_shards: Number of scans per cycle. More shards start counting longer phrases sooner, but
            run more jobs.
        filter_bytes: Maximum size of the Bloom filter broadcast per scan. The filter works well up
            to about two frequent phrases per byte.
    """

    min_count: int = 100
    max_words: int = 5
    n_shards: int = 3
    filter_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words, self.n_shards) < 1
            or self.n_shards > 255
        ):
            raise ValueError(f"impossible counting: {self}")


class PhraseCounts(NamedTuple):
    """Frequent phrase counts for a corpus, per language.

    Attributes:
        phrases: The ``lang``, ``phrase`` and ``count`` of each frequent phrase, including unigrams.
        languages: Total ``n_words`` per ``lang``, including infrequent words.
        n_scans: Number of shard scans run. Level-wise counting would take one cycle per length.
    """

    phrases: DataFrame
    languages: DataFrame
    n_scans: int


def count_phrases(
    docs: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> PhraseCounts:
    """Count frequent phrases in the full ``text`` of every row, grouped by ``lang``.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span
    ``PHRASE_DELIMITERS``. Occurrences may overlap. Null text is treated as empty and a null
    language as ``UNKNOWN_LANGUAGE``. Rows are not deduplicated, and empty input returns no rows.
    Each text is processed by a single task, however long. Phrases are identified by 64-bit hashes.
    """
    spark = docs.sparkSession
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    shard = (spark_partition_id() + row_index_in_partition()) % config.n_shards
    encoded = texts.mapInArrow(_encode_blocks, _BLOCKS_SCHEMA)
    encoded = encoded.withColumns(
        {"block": monotonically_increasing_id(), "shard": shard}
    )
    with ExitStack() as cleanup_stack, large_row_settings(spark):
        blocks = checkpoint_rows(encoded, "word-blocks", cleanup_stack)
        doc_lengths = blocks.selectExpr("inline(arrays_zip(langs, lengths))").toDF(
            "lang", "n_words"
        )
        languages = checkpoint_rows(
            doc_lengths.groupBy("lang").agg(F.sum("n_words").alias("n_words")), "langs"
        )
        n_words = languages.agg(F.sum("n_words")).first()[0] or 0
        counters, n_scans = _ScanCycle(blocks, n_words, config).run(cleanup_stack)
        phrases = checkpoint_rows(
            _resolve_phrase_text(counters, blocks, config), "phrases"
        )
    return PhraseCounts(phrases, languages, n_scans)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize and encode the texts once, for reuse by all scans."""
    for batch in slice_batches(batches, _BLOCK_BYTES):
        words = split_words(batch["text"], breaks=PHRASE_DELIMITERS)
        yield pack_row(
            words=words.vocabulary,
            hashes=hash_vocabulary(words.vocabulary),
            codes=words.codes,
            follows_break=np.packbits(words.follows_break),
            langs=batch["lang"],
            lengths=pa.array(words.lengths),
        )


class _BloomFilter(NamedTuple):
    """A Bloom filter with one row of ``cells`` per bucket. A phrase sets three bits in one cell."""

    cells: np.ndarray

    @classmethod
    def of_bucket(cls, phrases: np.ndarray, width: int) -> _BloomFilter:
        bloom_filter = cls(np.zeros((1, width), np.uint64))
        np.bitwise_or.at(bloom_filter.cells.ravel(), *bloom_filter._bits(phrases))
        return bloom_filter

    def has(self, phrases: np.ndarray) -> np.ndarray:
        cell_indices, masks = self._bits(phrases)
        return self.cells.take(cell_indices) & masks == masks

    def _bits(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_buckets, width = self.cells.shape
        cell_indices = _assign_buckets(phrases, n_buckets) * width + _assign_buckets(
            phrases * _HASH_MULTIPLIER, width
        )
        first, second, third = (
            np.uint64(1) << (phrases >> shift & 63) for shift in (1, 7, 13)
        )
        return cell_indices, first | second | third


def _assign_buckets(phrases: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket phrases into equal hash ranges, so that sorting by hash also sorts by bucket."""
    return (
        (phrases >> _HALF_HASH_BITS) * np.uint64(n_buckets) >> _HALF_HASH_BITS
    ).view(np.int64)


class _Block:
    """Word hashes for a block of documents, salted by language.

    The low bit of a phrase hash is set if the phrase is too long to be a subphrase.
    """

    def __init__(self, row: Mapping[str, pa.Scalar], max_words: int) -> None:
        self._max_words = max_words
        self.codes = unpack_array(row["codes"], np.int32)
        self.lengths = row["lengths"].values.to_numpy()
        salts = np.repeat(
            hash_vocabulary(row["langs"].values) * _HASH_MULTIPLIER, self.lengths
        )
        self.words = (unpack_array(row["hashes"], np.uint64)[self.codes] ^ salts) << 1
        follows_break = np.unpackbits(
            unpack_array(row["follows_break"], np.uint8), count=len(salts)
        )
        self._goes_on = np.append(follows_break == 0, False)

    def longer(
        self, length: int, positions: np.ndarray, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend phrases by one word by merging adjacent pairs; return left indices and hashes."""
        is_extendable = (positions[1:] == positions[:-1] + 1) & self._goes_on[
            positions[:-1] + length
        ]
        prefix_indices = np.flatnonzero(is_extendable)
        mixed = phrases[prefix_indices] * _HASH_MULTIPLIER
        is_max_length = length + 1 == self._max_words
        prefix_hashes = (mixed ^ mixed >> _HALF_HASH_BITS) >> 1 << 1 | is_max_length
        return (
            prefix_indices,
            prefix_hashes + self.words[positions[prefix_indices] + length],
        )

    def active(
        self, current_filter: _BloomFilter, prev_cycle_filter: _BloomFilter | None
    ) -> np.ndarray:
        """Return a hash per occurrence of each phrase that became a candidate in the last cycle."""
        positions = np.arange(len(self.words))
        phrases = self.words
        is_counted = np.full(len(positions), prev_cycle_filter is not None)
        candidates = [phrases[~is_counted]]
        for length in range(1, self._max_words):
            hits = np.flatnonzero(current_filter.has(phrases))
            positions = positions[hits]
            phrases = phrases[hits]
            was_frequent = is_counted[hits]
            if prev_cycle_filter is not None:
                was_frequent &= prev_cycle_filter.has(phrases)
            prefix_indices, phrases = self.longer(length, positions, phrases)
            positions = positions[prefix_indices]
            is_counted = was_frequent[prefix_indices] & was_frequent[prefix_indices + 1]
            candidates.append(phrases[~is_counted])
        return np.concatenate(candidates)


class _ScanCycle:
    """Scans the shards in round-robin order, updating the counter buckets after each scan."""

    def __init__(
        self, blocks: DataFrame, n_words: int, config: PhraseCountConfig
    ) -> None:
        self._blocks = blocks.drop("words")
        self._counting = config
        self._n_buckets = compute_group_count(blocks, n_words, _WORDS_PER_BUCKET)
        max_phrases = config.max_words * n_words // config.min_count
        self._width = max(
            min(max_phrases, config.filter_bytes) // (8 * self._n_buckets), 1
        )

    def run(self, cleanup_stack: ExitStack) -> tuple[DataFrame, int]:
        """Scan until a full cycle adds no candidates; return the buckets and the scan count."""
        sc = self._blocks.sparkSession.sparkContext
        n_shards = self._counting.n_shards
        cells = np.zeros((self._n_buckets, self._width), np.uint64)
        filters = deque([None] * n_shards + [sc.broadcast(cells)], n_shards + 1)
        buckets, checkpoint_stack = None, ExitStack()
        for n_scans in count():
            if filters[0] is filters[-1]:
                return buckets, n_scans
            counters = self._scanned(n_scans % n_shards, filters[-1], filters[0])
            if buckets is not None:
                counters = counters.unionByName(
                    buckets.drop("cells"), allowMissingColumns=True
                )
            with checkpoint_stack:
                checkpoint_stack = cleanup_stack.enter_context(ExitStack())
                buckets = checkpoint_rows(
                    self._merged(counters), "counters", checkpoint_stack
                )
            filter_rows = buckets.select("bucket", "cells").toArrow()
            new_cells, (flat_cells, _) = np.zeros_like(cells), unpack_ragged_array(
                filter_rows["cells"], np.uint64
            )
            new_cells[filter_rows["bucket"].to_numpy()] = flat_cells.reshape(
                -1, self._width
            )
            is_unchanged = np.array_equal(new_cells, cells)
            cells = new_cells
            filters.append(filters[-1] if is_unchanged else sc.broadcast(cells))

    def _scanned(
        self, shard: int, current_filter: Broadcast, prev_cycle_filter: Broadcast | None
    ) -> DataFrame:
        """Count the active candidate phrases in each block of one shard, by bucket."""
        n_buckets = self._n_buckets
        max_words = self._counting.max_words

        def count_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = _BloomFilter(
                current_filter.value
            ), prev_cycle_filter and _BloomFilter(prev_cycle_filter.value)
            for row in iter_rows(batches):
                phrases, counts = np.unique_counts(
                    _Block(row, max_words).active(*filters)
                )
                buckets = _assign_buckets(phrases, n_buckets)
                starts = find_run_starts(buckets)
                offsets = np.append(starts, len(phrases))
                yield pa.record_batch(
                    {
                        "bucket": buckets[starts],
                        "block": np.full(len(starts), row["block"].as_py()),
                        "phrases": pack_ragged_array(phrases, offsets),
                        "counts": pack_ragged_array(counts.astype(np.uint32), offsets),
                        "ages": pack_ragged_array(
                            np.zeros(len(phrases), np.uint8), offsets
                        ),
                    }
                )

        shard_blocks = self._blocks.filter(col("shard") == shard)
        empty_frequent_columns = dict.fromkeys(
            ("frequent", "totals", "witnesses"), lit(b"")
        )
        return shard_blocks.mapInArrow(count_candidates, _COUNTERS_SCHEMA).withColumns(
            empty_frequent_columns
        )

    def _merged(self, counters: DataFrame) -> DataFrame:
        """Aggregate to one row per bucket: pending counters, frequent phrases and filter cells."""
        config, width = self._counting, self._width
        groups = group_round_robin(
            counters.withColumn("bucket", expr("int(bucket)")), "bucket"
        )
        return groups.applyInArrow(
            lambda table: _merge_bucket_counts(table, config, width),
            f"{_COUNTERS_SCHEMA}, {_FREQUENT_SCHEMA}, cells binary",
        )


def _merge_bucket_counts(
    table: pa.Table, config: PhraseCountConfig, width: int
) -> pa.Table:
    """Merge a scan's counts into a bucket, pruning phrases still infrequent after a full cycle."""

    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return unpack_ragged_array(table[name], dtype)[0]

    candidates, offsets = unpack_ragged_array(table["phrases"], np.uint64)
    phrases = np.append(candidates, unpack_column("frequent", np.uint64))
    order = np.argsort(phrases)
    starts = find_run_starts(phrases[order])

    def reduce_by_phrase(
        ufunc: np.ufunc, candidate_values: np.ndarray, frequent_values: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(
            np.append(candidate_values, frequent_values)[order], starts
        )

    block_ids = np.repeat(table["block"].to_numpy(), np.diff(offsets))
    zero_ages = np.zeros(len(phrases) - len(candidates), np.uint8)
    counts = reduce_by_phrase(
        np.add, unpack_column("counts", np.uint32), unpack_column("totals", np.int64)
    )
    # Rank the blocks differently for each phrase, so that witnesses are not skewed to one block.
    masks = (phrases[order] >> 1).view(np.int64)
    masked_ids = (
        np.append(block_ids, unpack_column("witnesses", np.int64))[order] ^ masks
    )
    witnesses = np.maximum.reduceat(masked_ids, starts) ^ masks[starts]
    ages = reduce_by_phrase(np.maximum, unpack_column("ages", np.uint8), zero_ages) + 1
    phrases = phrases[order[starts]]
    is_frequent = counts >= config.min_count
    is_pending = ~is_frequent & (ages < config.n_shards)
    row = pack_row(
        bucket=table["bucket"][0].as_py(),
        block=-1,
        phrases=phrases[is_pending],
        counts=counts[is_pending].astype(np.uint32),
        ages=ages[is_pending],
        frequent=phrases[is_frequent],
        totals=counts[is_frequent],
        witnesses=witnesses[is_frequent],
        cells=_BloomFilter.of_bucket(
            phrases[is_frequent & (phrases & 1 == 0)], width
        ).cells,
    )
    return pa.Table.from_batches([row])


def _resolve_phrase_text(
    buckets: DataFrame, blocks: DataFrame, config: PhraseCountConfig
) -> DataFrame:
    """Recover each frequent phrase's language and text by cogrouping it with its witness block."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield pa.record_batch(
                [unpack_array(value, np.int64) for value in row.values()], [*row]
            )

    def decode_phrases(phrase_counts: pa.Table, witness_block: pa.Table) -> pa.Table:
        (row,) = iter_rows(witness_block.to_batches())
        return pa.Table.from_batches(
            _decode_block_phrases(phrase_counts, row, config.max_words)
        )

    frequent = buckets.selectExpr(
        "witnesses AS block", "frequent AS hash", "totals AS count"
    )
    frequent = frequent.mapInArrow(unpack, "block long, hash long, count long")
    cogrouped = cogroup_by_key(frequent, blocks, "block")
    return cogrouped.applyInArrow(
        decode_phrases, "lang string, phrase string, count long"
    )


def _decode_block_phrases(
    phrase_counts: pa.Table, row: Mapping[str, pa.Scalar], max_words: int
) -> Iterator[pa.RecordBatch]:
    block = _Block(row, max_words)
    target_hashes = phrase_counts["hash"].combine_chunks()
    positions = np.arange(len(block.words))
    phrases = block.words
    for length in range(1, max_words + 1):
        target_indices = (
            pc.index_in(phrases.view(np.int64), target_hashes).fill_null(-1).to_numpy()
        )
        matched_indices, first_occurrences = np.unique(
            target_indices[target_indices >= 0], return_index=True
        )
        starts = positions[target_indices >= 0][first_occurrences]
        words = row["words"].values.take(
            block.codes[concat_ranges(starts, np.full_like(starts, length))]
        )
        word_lists = pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * length, words
        )
        doc_indices = np.searchsorted(np.cumsum(block.lengths), starts, side="right")
        yield pa.record_batch(
            {
                "lang": row["langs"].values.take(doc_indices),
                "phrase": pc.binary_join(word_lists, " "),
                "count": phrase_counts["count"].to_numpy()[matched_indices],
            }
        )
        prefix_indices, phrases = block.longer(length, positions, phrases)
        positions = positions[prefix_indices]
