"""Build each document's shingle set, sorted by ascending document frequency across the corpus.

One row per shingle would shuffle many times the corpus size. Instead, documents are partitioned
into blocks and shingles into buckets. Each block sends one packed array of counts to each bucket
and receives one packed array of totals. Counts are pre-aggregated per block, so even a shingle that
occurs in every document does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from rolemirror.llm.batches import (
    arrow_schema,
    group_round_robin,
    compute_group_count,
    slice_batches,
    to_table,
)
from rolemirror.llm.columns import select_id_and_text
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.shingles import (
    RaggedHashes,
    hash_shingles,
    hash_words,
    sorted_unique,
)

# Bytes of input text per group, which bounds each task's memory usage.
_BLOCK_BYTES = 6 << 20
_BUCKET_BYTES = 16 << 20

_COUNTS_SCHEMA = "bucket int, block int, keys binary, counts binary"
_TOTALS_SCHEMA = "block int, bucket int, magnitudes binary"
_SETS_SCHEMA = "doc_id long, size long, digest binary, shared array<long>"


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return each row's ``doc_id`` and its shingle set's ``size`` and ``digest`` (null if empty).

    ``shared`` lists the shingles that also occur in other rows, in one global order: by the integer
    log2 of their count, then by hash. It is null if less than ``min_shared_percent`` of the set is
    shared, since such a set cannot reach that similarity with any other.
    """
    texts_df = select_id_and_text(docs)
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = compute_group_count(docs, total_bytes, _BLOCK_BYTES)
    n_buckets = compute_group_count(docs, total_bytes, _BUCKET_BYTES)
    counts_schema, totals_schema, sets_schema = map(
        arrow_schema, (_COUNTS_SCHEMA, _TOTALS_SCHEMA, _SETS_SCHEMA)
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return to_table(_count_block_shingles(block, width, n_buckets), counts_schema)

    def aggregate_counts(bucket: pa.Table) -> pa.Table:
        return to_table(_aggregate_bucket_counts(bucket), totals_schema)

    def sort_shingles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return to_table(
            _build_ordered_sets(block, totals, width, min_shared_percent), sets_schema
        )

    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = group_round_robin(texts_df.withColumn("block", block_id), "block")
    counts_df = blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals_df = group_round_robin(counts_df, "bucket").applyInArrow(
        aggregate_counts, _TOTALS_SCHEMA
    )
    sets_df = blocks.cogroup(group_round_robin(totals_df, "block")).applyInArrow(
        sort_shingles, _SETS_SCHEMA
    )
    return checkpoint_rows(sets_df, "shingle-sets")


def _sets(block: pa.Table, width: int) -> RaggedHashes:
    shingle_sets = [
        sorted_unique(shingles)
        for batch in slice_batches(block.to_batches())
        for shingles in hash_shingles(
            hash_words(batch["text"], pc.ascii_lower), width
        ).split()
    ]
    return RaggedHashes(
        np.concatenate(shingle_sets), np.array([*map(len, shingle_sets)])
    )


def _unpack_arrays(arrays: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(arrays.to_pylist()), dtype)


def _count_block_shingles(
    block: pa.Table, width: int, n_buckets: int
) -> Iterator[tuple]:
    """Count a block's shingles, bucketed by their high bits and keyed by their low 32 bits.

    Shingles that collide on both are counted together. This can only overestimate a frequency,
    which makes filtering slightly less selective but never drops a matching pair.
    """
    shingles, counts = np.unique(_sets(block, width).values, return_counts=True)
    bucket_ids = (
        (shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int64)
    keys = shingles.astype(np.uint32)
    counts = counts.astype(np.uint32)
    block_id = block["block"][0].as_py()
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)]
    ):
        yield int(bucket_ids[start]), block_id, keys[start:end].tobytes(), counts[
            start:end
        ].tobytes()


def _aggregate_bucket_counts(bucket: pa.Table) -> Iterator[tuple]:
    """Sum counts by key and yield the integer log2 totals for each block, in its key order."""
    _, inverse = np.unique(
        _unpack_arrays(bucket["keys"], np.uint32), return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_arrays(bucket["counts"], np.uint32))
    lengths = pc.binary_length(bucket["keys"]).to_numpy() // np.uint32().itemsize
    log_counts_by_block = RaggedHashes(
        np.log2(totals).astype(np.uint8)[inverse], lengths
    ).split()
    bucket_id = bucket["bucket"][0].as_py()
    for block_id, log_counts in zip(bucket["block"].to_pylist(), log_counts_by_block):
        yield block_id, bucket_id, log_counts.tobytes()


def _build_ordered_sets(
    block: pa.Table, totals: pa.Table, width: int, min_shared_percent: int
) -> Iterator[tuple]:
    shingle_sets = _sets(block, width)
    _, inverse = np.unique(shingle_sets.values, return_inverse=True)
    block_log_counts = _unpack_arrays(totals.sort_by("bucket")["magnitudes"], np.uint8)
    log_counts_by_doc = RaggedHashes(
        block_log_counts[inverse], shingle_sets.lengths
    ).split()
    for doc_id, shingles, log_counts in zip(
        block["doc_id"].to_pylist(), shingle_sets.split(), log_counts_by_doc
    ):
        size = len(shingles)
        n_shared = np.count_nonzero(log_counts)
        digest = xxhash.xxh3_128_digest(shingles) if size else None
        shared_shingles = None
        if size and 100 * n_shared >= min_shared_percent * size:
            shared_shingles = shingles[
                np.argsort(log_counts, kind="stable")[-n_shared:]
            ].view(np.int64)
        yield doc_id, size, digest, shared_shingles
