"""Train a recurrent language model on a full corpus and use it to score documents.

The network (``gru``) has a dedicated symbol for each of the most frequent words; all other words
are bucketed by suffix. Within a bucket, a word's probability is proportional to its add-one
smoothed corpus count. This keeps the broadcast state at a fixed size, while the word counts, which
grow with the corpus, stay in a DataFrame.

Training is parallelized by parameter averaging (McDonald et al., NAACL 2010). Documents are
hash-partitioned into blocks, and blocks are assigned to rounds. Each block in a round trains its
own replica of the network, and the averaged parameters initialize the next round. Every token is
trained on once per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from rolemirror.llm.batches import group_round_robin, cogroup_by_key, slice_batches
from rolemirror.llm.coded_words import split_words
from rolemirror.llm.columns import select_id_and_text
from rolemirror.llm.gru import END_SYMBOL, GruNetwork, NetworkShape
from rolemirror.llm.packing import (
    iter_rows,
    pack_row,
    sum_vectors,
    unpack_array,
    unpack_ragged_array,
)
from rolemirror.llm.phases import large_row_settings, checkpoint_rows

_BLOCK_BYTES = 8 << 20
_SUFFIX_BYTES = 3
_FIXED_POINT_SCALE = 2.0**40

_BLOCK_SCHEMA = "words array<string>, codes binary, lengths binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Attributes:
        width: Dimension of the hidden state and of the symbol embeddings.
        n_common_words: Maximum number of words that get a dedicated symbol.
        min_count: Minimum corpus count for a word to get a dedicated symbol.
        n_endings: Number of suffix buckets for all other words; ideally a prime.
        window: Truncated backpropagation length, in tokens.
        n_rounds: Number of parameter averaging rounds per epoch.
        n_updates: Number of gradient steps each replica takes on its block.
        n_epochs: Number of passes over the corpus.
        rate: Initial learning rate, which decays linearly across rounds.
        seed: Random seed for parameter initialization.
    """

    width: int = 16
    n_common_words: int = 3072
    min_count: int = 20
    n_endings: int = 1021
    window: int = 16
    n_rounds: int = 4
    n_updates: int = 64
    n_epochs: int = 1
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SymbolVocabulary:
    """Mapping from words to the network's symbol IDs.

    Attributes:
        common_words: Words that have a dedicated symbol.
        numbers: Symbol IDs of the common words, followed by those of the suffix buckets.
        counts: Sum of the add-one smoothed word counts for each symbol. Suffix buckets get one
            extra count for unseen words. ``END_SYMBOL`` comes first, followed by the other symbols
            in descending count order.
    """

    common_words: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the symbol ID of each word."""
        n_common = len(self.common_words)
        bucket_indices = n_common + _encode_suffixes(words) % (
            len(self.numbers) - n_common
        )
        common_indices = pc.index_in(words, self.common_words).fill_null(-1).to_numpy()
        return self.numbers[
            np.where(common_indices >= 0, common_indices, bucket_indices)
        ]

    def class_bounds(self) -> tuple[int, ...]:
        """Return class boundaries that balance total sqrt(count), minimizing prediction cost."""
        sqrt_counts = np.sqrt(self.counts)
        classes = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * math.isqrt(len(sqrt_counts))
            // sqrt_counts.sum()
        )
        return (
            *np.flatnonzero(np.diff(classes, prepend=-1)).tolist(),
            len(sqrt_counts),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    Attributes:
        word_counts: Checkpointed DataFrame with the ``count`` of every ``word`` in the corpus.
        n_documents: Number of training documents, each of which adds one end-of-document token.
        n_tokens: Total number of tokens, including end-of-document tokens.
        n_types: Number of distinct tokens.
    """

    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_types: int
    symbols: SymbolVocabulary
    shape: NetworkShape
    parameters: np.ndarray


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train the network on the full text of every document, without sampling.

    Text is lowercased (ASCII only), split on ASCII whitespace and terminated with an
    end-of-document token. Null text is treated as empty, and duplicate rows are counted each time.
    Empty input yields an untrained model. The result is independent of row order and partitioning.
    """
    texts = select_id_and_text(docs)
    n_documents, n_bytes = texts.selectExpr(
        "count(*)", "sum(octet_length(text) + 1)"
    ).first()
    n_blocks = config.n_rounds * (
        (n_bytes or 0) // (config.n_rounds * _BLOCK_BYTES) + 1
    )
    hashed = texts.select("text", xxhash64("doc_id", "text").alias("draw"))
    hashed = hashed.withColumn("block", pmod("draw", lit(n_blocks)).cast("int"))
    schema = f"block long, n_tokens long, counts array<long>, {_BLOCK_SCHEMA}"
    encoded = group_round_robin(hashed, "block").applyInArrow(
        _build_training_block, schema
    )
    with ExitStack() as cleanup, large_row_settings(docs.sparkSession):
        encoded = encoded.withColumn("round", col("block") % config.n_rounds)
        blocks = checkpoint_rows(encoded, "training-blocks", cleanup, apart_by="round")
        block_counts = blocks.selectExpr("inline(arrays_zip(words, counts))").toDF(
            "word", "count"
        )
        counts = checkpoint_rows(
            block_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        symbols, n_words, n_distinct = _build_vocabulary(counts, n_documents, config)
        shape = NetworkShape(config.width, symbols.class_bounds())
        parameters = _train_parameters(blocks.drop("counts"), symbols, shape, config)
    totals = n_documents, n_words + n_documents, n_distinct + (n_documents > 0)
    return LanguageModel(counts, *totals, symbols, shape, parameters)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    ``n_known`` counts the tokens that were seen in training. ``score`` is the log10 probability of
    the full text, with each token conditioned on all preceding tokens regardless of text length.
    ``unigram_score`` is the log10 probability under an add-one smoothed unigram baseline.

    Null or empty text consists of only the end-of-document token. Duplicate rows and null IDs are
    scored like any other row, and empty input yields no rows.
    """
    spark = docs.sparkSession
    n_end_tokens = model.n_documents
    broadcast_model = spark.sparkContext.broadcast(
        (model.symbols, model.shape, model.parameters)
    )
    log_total = math.log10(model.n_tokens + model.n_types + 1)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, *network_args = broadcast_model.value
        for batch in slice_batches(batches, _BLOCK_BYTES):
            yield _predict_block(batch, symbols, GruNetwork(*network_args))

    def finalize_scores(rows: pa.Table, known_counts: pa.Table) -> pa.Table:
        (block,) = iter_rows(rows.to_batches())
        return _scores(block, known_counts, n_end_tokens, log_total)

    schema = f"doc_ids array<long>, predicted binary, {_BLOCK_SCHEMA}"
    predictions = select_id_and_text(docs).mapInArrow(predict_batches, schema)
    predictions = predictions.withColumn("block", monotonically_increasing_id())
    # Force a sort-merge join so Spark does not broadcast a side based on its pre-explode size.
    counts = model.word_counts.hint("merge")
    with ExitStack() as cleanup, large_row_settings(spark):
        blocks = checkpoint_rows(predictions, "predicted-blocks", cleanup)
        # Each word appears at most once per block, so frequent words do not skew the join.
        block_words = blocks.selectExpr("block", "posexplode(words) AS (code, word)")
        known_counts = checkpoint_rows(
            block_words.join(counts, "word").drop("word"), "known-words", cleanup
        )
        cogrouped = cogroup_by_key(blocks.drop("words"), known_counts, "block")
        return checkpoint_rows(
            cogrouped.applyInArrow(finalize_scores, _SCORES_SCHEMA), "scores"
        )


def _build_training_block(rows: pa.Table) -> pa.Table:
    words = split_words(rows.sort_by("draw")["text"].combine_chunks())
    block = pack_row(
        block=rows["block"][0].as_py(),
        n_tokens=len(words.codes) + len(rows),
        counts=pa.array(np.bincount(words.codes)),
        words=words.vocabulary,
        codes=words.codes,
        lengths=words.lengths,
    )
    return pa.Table.from_batches([block])


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    """Encode the last ``_SUFFIX_BYTES`` bytes of each word as an integer."""
    data, offsets = unpack_ragged_array(words, np.uint8)
    suffixes = np.zeros(len(words), np.int64)
    for i in range(_SUFFIX_BYTES, 0, -1):
        positions = offsets[1:] - i
        suffixes = suffixes << 8 | data.take(positions, mode="clip") * (
            positions >= offsets[:-1]
        )
    return suffixes


def _build_vocabulary(
    counts: DataFrame, n_documents: int, config: TrainingConfig
) -> tuple[SymbolVocabulary, int, int]:
    """Return the symbol vocabulary, the total word count and the distinct word count."""
    common = counts.filter(col("count") >= config.min_count).orderBy(
        desc("count"), "word"
    )
    common = common.limit(config.n_common_words).toArrow()
    suffix_sql = f"bigint(conv(hex(substring(binary(word), -{_SUFFIX_BYTES})), 16, 10))"
    bucket = expr(f"{suffix_sql} % {config.n_endings}")
    bucket_stats = counts.groupBy(bucket).agg(F.sum("count"), count("*")).collect()

    common_counts = common["count"].to_numpy() + 1
    bucket_counts = np.ones(config.n_endings, np.int64)
    for bucket_id, n_words, n_distinct in bucket_stats:
        bucket_counts[bucket_id] += n_words + n_distinct
    np.subtract.at(
        bucket_counts,
        _encode_suffixes(common["word"]) % config.n_endings,
        common_counts,
    )
    symbol_counts = np.append(common_counts, bucket_counts)
    order = np.argsort(-symbol_counts, kind="stable")
    symbol_ids = (np.argsort(order) + END_SYMBOL + 1).astype(np.int32)
    counts_by_id = np.append(n_documents + 1, symbol_counts[order])
    symbols = SymbolVocabulary(
        common["word"].combine_chunks(), symbol_ids, counts_by_id
    )
    return (
        symbols,
        sum(row[1] for row in bucket_stats),
        sum(row[2] for row in bucket_stats),
    )


def _stream(
    word_symbols: np.ndarray, codes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.insert(word_symbols[codes], np.cumsum(lengths), END_SYMBOL)


def _train_parameters(
    blocks: DataFrame,
    symbols: SymbolVocabulary,
    shape: NetworkShape,
    config: TrainingConfig,
) -> np.ndarray:
    """Run all rounds and return the final parameters, weighting replicas by their token counts."""
    round_stats = blocks.groupBy("round").agg(F.sum("n_tokens"), count("*")).collect()
    schedule = sorted(round_stats) * config.n_epochs
    n_tasks = max((n for *_, n in round_stats), default=0)
    parameters = shape.first_parameters(symbols.counts, config.seed)

    def train_round(
        round_blocks: DataFrame,
        initial_params: np.ndarray,
        n_tokens: int,
        learning_rate: float,
    ) -> np.ndarray:
        def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for block in iter_rows(batches):
                codes = unpack_array(block["codes"], np.int32)
                lengths = unpack_array(block["lengths"], int)
                stream = _stream(symbols.of(block["words"].values), codes, lengths)
                network = GruNetwork(shape, initial_params)
                network.train(stream, config.window, config.n_updates, learning_rate)
                weight = np.float64(len(stream) / n_tokens * _FIXED_POINT_SCALE)
                yield np.rint(network.parameters * weight).astype(np.int64)

        return (
            sum_vectors(round_blocks, train_replicas, len(initial_params), n_tasks)
            / _FIXED_POINT_SCALE
        ).astype(np.float32)

    for step, (round_id, n_tokens, _) in enumerate(schedule):
        round_blocks = blocks.filter(col("round") == round_id)
        parameters = train_round(
            round_blocks, parameters, n_tokens, config.rate * (1 - step / len(schedule))
        )
    return parameters


def _predict_block(
    batch: pa.RecordBatch, symbols: SymbolVocabulary, network: GruNetwork
) -> pa.RecordBatch:
    """Return a batch's encoded words and partial document scores that assume zero token counts."""
    words = split_words(batch["text"])
    stream = _stream(symbols.of(words.vocabulary), words.codes, words.lengths)
    log_probs = (
        network.log_probabilities(stream) / np.log(10)
        - np.log10(symbols.counts)[stream]
    )
    return pack_row(
        doc_ids=batch["doc_id"],
        predicted=_sum_per_text(log_probs, words.lengths + 1),
        words=words.vocabulary,
        codes=words.codes,
        lengths=words.lengths,
    )


def _scores(
    block: Mapping[str, pa.Scalar],
    known_counts: pa.Table,
    n_end_tokens: int,
    log_total: float,
) -> pa.Table:
    """Finalize a block's scores using the training corpus ``count`` of each known ``code``."""
    codes = unpack_array(block["codes"], np.int32)
    lengths = unpack_array(block["lengths"], int)
    counts = np.zeros(codes.max(initial=0) + 1, np.int64)
    counts[known_counts["code"].to_numpy()] = known_counts["count"].to_numpy()
    log_count_sums = _sum_per_text(np.log10(counts + 1)[codes], lengths) + math.log10(
        n_end_tokens + 1
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_tokens": lengths + 1,
            "n_known": _sum_per_text(counts[codes] > 0, lengths).astype(np.int64)
            + (n_end_tokens > 0),
            "unigram_score": log_count_sums - (lengths + 1) * log_total,
            "score": log_count_sums + unpack_array(block["predicted"], np.float64),
        }
    )


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    )
