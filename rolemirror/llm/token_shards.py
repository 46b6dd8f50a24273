"""Write pre-shuffled token shards so that training can read them sequentially.

1. Documents are ordered by a keyed hash, tokenized, and concatenated into one stream.
2. The stream is split into fixed-length sequences.
3. A keyed Feistel permutation assigns each sequence a slot.
4. Each range of slots forms one partition, which streams its sequences into one shard file.

The output bytes depend only on the documents, the vocabulary and the layout, not on partitioning.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from rolemirror.llm.batches import (
    arrow_schema,
    concat_ranges,
    iter_records,
    slice_batches,
    to_batch,
)
from rolemirror.llm.columns import select_id_and_text
from rolemirror.llm.feistel import FeistelPermutation
from rolemirror.llm.packing import pack_ragged_array, unpack_ragged_array
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.shard_files import (
    INDEX_FOLDER,
    MANIFEST_FILE,
    Manifest,
    shard_name,
    shard_writer,
)
from rolemirror.llm.tokenizer import Tokenizer, batch_encoder
from rolemirror.operators.partitions import get_num_shuffle_partitions
from rolemirror.operators.rows import union_all
from rolemirror.runtime import filesystem
from rolemirror.runtime.workspace import temporary_workspace

_TOKENIZED_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"
_PIECES_SCHEMA = "slot long, sequence long, start long, doc_id long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, sequence long, shard string, byte_offset long, n_tokens long, "
    "doc_ids array<long>, sha256 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """Settings for splitting and ordering the token stream.

    Attributes:
        sequence_length: Number of tokens per sequence.
        sequences_per_shard: Number of slots per shard file, and therefore per task.
        key: Shuffle seed. Use a different one for each epoch.
        waves: Number of jobs used to write the shards. Only one job's share of the tokens is held
            in shuffle files at a time.
    """

    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    key: str = "epoch-0"
    waves: int = 2

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.sequences_per_shard, self.waves) < 1:
            raise ValueError(f"impossible layout: {self}")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write the shards, their index and the manifest into a new folder, and return the index.

    The index has one row per sequence: its ``slot``, its position in the stream (``sequence``), its
    ``shard`` file and ``byte_offset``, its ``n_tokens`` excluding padding, its source ``doc_ids``
    in order, and the ``sha256`` of its bytes. Executors write the shards directly, so ``folder``
    must be on a shared file system that Arrow can open.

    Every row is written in full, including duplicates and rows with a null id. A null or empty text
    produces only an end-of-text token. Empty input produces a manifest and no shards. All temporary
    tables are cleaned up.
    """
    spark = docs.sparkSession
    if filesystem.list_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = filesystem.qualify_path(spark, folder)
    index_folder = posixpath.join(folder, INDEX_FOLDER)
    with temporary_workspace(spark):
        manifest, index = _write_shards_in_batches(docs, folder, tokenizer, layout)
        index.write.parquet(index_folder)
    manifest_json = json.dumps(asdict(manifest), indent=2)
    filesystem.write_text_atomically(
        spark, posixpath.join(folder, MANIFEST_FILE), manifest_json
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_folder)


def _write_shards_in_batches(
    docs: DataFrame, folder: str, tokenizer: Tokenizer, layout: ShardLayout
) -> tuple[Manifest, DataFrame]:
    """Write all shard files and return their manifest and index."""
    stream, n_tokens = _build_token_stream(docs, tokenizer, layout.key)
    manifest = Manifest(
        n_tokens=n_tokens,
        sequence_length=layout.sequence_length,
        sequences_per_shard=layout.sequences_per_shard,
        dtype=tokenizer.dtype,
        end_of_text=tokenizer.end_of_text,
        key=layout.key,
        vocabulary_sha256=hashlib.sha256(tokenizer.rank_file).hexdigest(),
    )
    shards = range(max(manifest.n_shards, 1))
    batch_size = -(-len(shards) // layout.waves)
    index_dfs = [
        checkpoint_rows(
            _write_shards(stream, shards[start : start + batch_size], folder, manifest),
            "index",
        )
        for start in shards[::batch_size]
    ]
    return manifest, union_all(index_dfs)


def _build_token_stream(
    docs: DataFrame, tokenizer: Tokenizer, key: str
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` and ``start`` offset, plus the total token count."""
    schema = arrow_schema(_TOKENIZED_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = batch_encoder(tokenizer), 0
        for batch in slice_batches(batches):
            records = []
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                records.append((doc_id, start, len(tokens), tokens.tobytes()))
                start += len(tokens)
            yield to_batch(records, schema)

    # Hashes are uniformly distributed, so no sampling pass is needed to find the range boundaries.
    n_partitions = get_num_shuffle_partitions(docs)
    sort_key = shiftrightunsigned(xxhash64(lit(key), "doc_id", "text"), 1)
    partition_id = shiftright(shiftright(sort_key, 31) * n_partitions, 32).cast("int")
    partitioned = select_id_and_text(docs).repartitionById(n_partitions, partition_id)
    tokenized = partitioned.sortWithinPartitions(sort_key, "doc_id").mapInArrow(
        tokenize, _TOKENIZED_SCHEMA
    )
    tokenized = checkpoint_rows(
        tokenized.withColumn("part", spark_partition_id()), "tokens"
    )

    # One row per partition, regardless of corpus size.
    partition_sizes = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    end_offsets = checkpoint_rows(
        partition_sizes.withColumn("end", F.sum("size").over(Window.orderBy("part"))),
        "parts",
    )
    stream = tokenized.join(broadcast(end_offsets), "part").selectExpr(
        "doc_id", "end - size + start AS start", "n_tokens", "tokens"
    )
    return stream, end_offsets.agg(F.max("end")).first()[0] or 0


def _split_at_sequence_boundaries(
    stream: DataFrame, shards: range, manifest: Manifest
) -> DataFrame:
    """Split documents at sequence boundaries and keep pieces whose ``slot`` is in ``shards``."""
    permutation = FeistelPermutation(manifest.n_sequences, manifest.key)
    seq_len = manifest.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = unpack_ragged_array(batch["tokens"], manifest.dtype)
            starts = batch["start"].to_numpy()
            n_pieces = (
                (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            )
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            sequence_ids = concat_ranges(starts // seq_len, n_pieces)
            # The pieces are contiguous, like the documents, so only the offsets need to change.
            piece_offsets = offsets[row_indices] + np.maximum(
                sequence_ids * seq_len - starts[row_indices], 0
            )
            slots = permutation.forward(sequence_ids)
            pieces = {
                "slot": slots,
                "sequence": sequence_ids,
                "start": starts[row_indices],
                "doc_id": batch["doc_id"].take(row_indices),
                "tokens": pack_ragged_array(
                    tokens, np.append(piece_offsets, len(tokens))
                ),
            }
            shard_ids = slots // manifest.sequences_per_shard
            yield pa.record_batch(pieces).filter(
                (shards.start <= shard_ids) & (shard_ids < shards.stop)
            )

    return stream.select("doc_id", "start", "tokens").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def _write_shards(
    stream: DataFrame, shards: range, folder: str, manifest: Manifest
) -> DataFrame:
    """Return the index for ``shards``. Evaluating it writes the shard files as a side effect."""
    schema = arrow_schema(_INDEX_SCHEMA)
    slots_per_shard = manifest.sequences_per_shard
    padding = np.full(
        manifest.sequence_length, manifest.end_of_text, manifest.dtype
    ).tobytes()

    def write_shard(shard_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        with shard_writer(folder, shard_id) as file:
            for (slot, sequence_id), slot_rows in groupby(rows, itemgetter(0, 1)):
                *_, doc_ids, pieces = zip(*slot_rows)
                tokens = b"".join(pieces)
                padded = tokens + padding[len(tokens) :]
                file.write(padded)
                location = (
                    shard_name(shard_id),
                    slot % slots_per_shard * manifest.stride,
                )
                n_tokens, digest = len(tokens) // manifest.token_bytes, hashlib.sha256(
                    padded
                )
                yield slot, sequence_id, *location, n_tokens, doc_ids, digest.hexdigest()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("slot", "sequence", "doc_id", "tokens")
        rows = chain.from_iterable(iter_records(batch, *columns) for batch in batches)
        for shard_id, shard_rows in groupby(
            rows, lambda row: row[0] // slots_per_shard
        ):
            yield to_batch(write_shard(shard_id, shard_rows), schema)

    partition_id = expr(f"int(slot DIV {slots_per_shard})") - shards.start
    return (
        _split_at_sequence_boundaries(stream, shards, manifest)
        .repartitionById(len(shards), partition_id)
        .sortWithinPartitions("slot", "start")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
