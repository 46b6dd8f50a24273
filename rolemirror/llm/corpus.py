"""Readers for a corpus stored as a folder of Parquet tables, and the default data mixing recipe."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from rolemirror.llm.batches import slice_batches
from rolemirror.llm.columns import text_or_empty
from rolemirror.llm.mixing import (
    fit_probabilities,
    compute_smoothed_shares,
    is_sampled,
    add_nested_shares,
    compute_achieved_shares,
    compute_token_totals,
    with_probability,
)
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.tokenizer import Tokenizer, batch_encoder
from rolemirror.llm.topics import (
    PROFILE_SCHEMA,
    ClusteringConfig,
    fit_topic_model,
    build_profiles,
)
from rolemirror.operators.partitions import repartition_if_few_files

logger = logging.getLogger(__name__)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
MIX_DIMENSIONS = ("source", "lang", "topic")

_DOC_METADATA_SCHEMA = (
    "doc_id long, source string, lang string, text_hash int, n_tokens long"
)
_SHARE_GAP_TOLERANCE = 1e-3


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(corpus_dir, f"{name}.parquet")
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if there are too few input files."""
    return repartition_if_few_files(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )


def compute_document_features(
    docs: DataFrame,
    tokenizer: Tokenizer,
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Return a narrow, checkpointed table with each row's ``n_tokens`` and learned ``topic``.

    Each text is read and tokenized once, in full. ``n_tokens`` excludes the end-of-text token, and
    null text is treated as empty.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = batch_encoder(tokenizer).encode(batch["text"])
            key_cols = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            n_tokens = [len(doc_tokens) - 1 for doc_tokens in tokens]
            yield pa.record_batch(
                {**key_cols, "n_tokens": n_tokens, **build_profiles(tokens)}
            )

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic_ids = pa.array(topic_model.of(batch))
            yield batch.drop_columns(["features", "counts"]).append_column(
                "topic", topic_ids
            )

    texts = docs.select(_row_key().alias("key"), text_or_empty().alias("text"))
    tokenized_df = texts.select("key.*", "text").mapInArrow(
        tokenize, f"{_DOC_METADATA_SCHEMA}, {PROFILE_SCHEMA}"
    )
    with ExitStack() as cleanup_stack:
        profiles = checkpoint_rows(tokenized_df, "profiles", cleanup_stack)
        topic_model = fit_topic_model(profiles, clustering)
        return checkpoint_rows(
            profiles.mapInArrow(assign_topics, f"{_DOC_METADATA_SCHEMA}, topic long"),
            "traits",
        )


def compute_target_shares(totals: DataFrame) -> DataFrame:
    """Compute target shares that rebalance sources, languages, and topics within each language."""
    return add_nested_shares(
        totals, compute_smoothed_shares(totals.drop("topic")), "topic", within="lang"
    )


def compute_sampling_weights(
    docs: DataFrame, seed: int = 0, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Fit sampling probabilities by raking training token counts to ``compute_target_shares``.

    Extends each row of ``compute_document_features`` with its calibrated ``probability``, a
    ``sampled`` flag, and the corpus-wide ``gap``: the maximum deviation of any share from its
    target. Every value has its own target, including rare values and null. Rows with the same id
    get the same random draw, and empty input returns no rows.
    """
    features = compute_document_features(docs, tokenizer or Tokenizer.load())
    totals = compute_token_totals(features, MIX_DIMENSIONS, col("n_tokens"))
    shares = compute_target_shares(totals)
    probabilities = fit_probabilities(totals, shares)
    max_gap = (
        compute_achieved_shares(probabilities, shares).agg(F.max("gap")).first()[0]
        or 0.0
    )
    if max_gap > _SHARE_GAP_TOLERANCE:
        logger.warning(
            "the targets contradict each other; one share is missed by %.3f", max_gap
        )
    sampled = is_sampled(col("doc_id"), col("probability"), seed)
    weighted_df = with_probability(features, probabilities)
    return weighted_df.withColumns({"sampled": sampled, "gap": lit(max_gap)})


def sample_documents(
    docs: DataFrame, seed: int = 0, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Return the rows sampled by ``compute_sampling_weights``, preserving all columns."""
    excluded_df = compute_sampling_weights(docs, seed, tokenizer).filter("NOT sampled")
    excluded_keys = excluded_df.select(
        struct("doc_id", "source", "lang", "text_hash").alias("key")
    )
    excluded_keys = checkpoint_rows(excluded_keys, "passed-over")
    keyed_df = docs.select(_row_key().alias("key"), struct("*").alias("row"))
    return keyed_df.join(excluded_keys, "key", "left_anti").select("row.*")


def _row_key() -> Column:
    """Build a composite key from all fields that determine whether a row is sampled."""
    key_exprs = (
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "string(lang) AS lang",
    )
    return struct(*map(expr, key_exprs), F.hash("text").alias("text_hash"))
