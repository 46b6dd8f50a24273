"""Exact substring deduplication with suffix arrays: list or remove the long repeats in a corpus.

Repeats never cross text boundaries. Null texts are treated as empty, and empty input yields no
rows. Every row is counted, including rows with a null id, so a duplicate row makes its text a
repeat. However, rows with the same ``key`` (the id and a hash of the text) are not *distinct*
documents. A very long text is segmented by one task and scanned by many, in time and memory linear
in its length even if it is periodic.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import ExitStack
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_distinct, expr

from rolemirror.llm.batches import map_texts, iter_records, slice_batches
from rolemirror.llm.coded_words import split_words, hash_vocabulary
from rolemirror.llm.columns import text_or_empty
from rolemirror.llm.interval_tree import merge_spans
from rolemirror.llm.key_filter import flag_possible_matches
from rolemirror.llm.packing import pack_ragged_array
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.segments import MULTIPLE_VALUES
from rolemirror.llm.suffix_buckets import (
    SPANS_TYPE,
    SuffixBuckets,
    unique_value_or_sentinel,
)
from rolemirror.operators.joins import inner_join
from rolemirror.operators.rows import union_all

_KEY_SCHEMA = "key struct<doc_id: long, text_hash: int>"
_ROW_KEY_EXPR = "struct(bigint(doc_id) AS doc_id, hash(text) AS text_hash) AS key"
_STRINGS_SCHEMA = (
    f"{_KEY_SCHEMA}, start int, length int, sha256 string, before long, after long"
)
# Each iteration of ``groups`` multiplies the repeat length it searches for by this factor.
_GROWTH_FACTOR = 4


class Repeats:
    """Repeated substrings in binary texts. The constructor runs one scan that all methods reuse."""

    def __init__(self, texts_df: DataFrame, buckets: SuffixBuckets) -> None:
        self._texts, self._buckets = texts_df, buckets
        self._marks = buckets.marks(texts_df)

    def shared(self) -> DataFrame:
        """Return one row per ``key`` and ``doc_id`` that shares a repeat with another document.

        ``spans`` are the ranges covered by those repeats. Each position where one starts forms a
        group with all its other occurrences: ``n_groups`` counts those positions, and
        ``largest_group`` is the maximum group size. The scan computes both without enumerating the
        groups, so large groups add no cost.
        """
        marks_df = self._marks.selectExpr(
            "key", "shared AS spans", "n_groups", "largest_group"
        )
        return _with_merged_spans(marks_df.filter("size(spans) > 0")).select(
            "*", "key.doc_id"
        )

    def groups(self) -> DataFrame:
        """Return all occurrences of maximal repeats, which cannot be extended in either direction.

        Each row has the repeat's ``sha256``, ``length``, ``n_occurrences`` and ``n_documents``, and
        one occurrence's ``doc_id`` and ``start``. The scan marks where repeats start and end. Each
        start is extended in growing steps, and pruned once its substring is unique or no longer
        left-diverse. Nested repeats are listed separately, so a large cluster of near-duplicates or
        a periodic text produces far more rows than it has symbols.
        """
        marks_df = _with_merged_spans(
            self._marks.select("key", "spans", "opens", "ends")
        )
        active_df = self._texts.join(marks_df, "key")
        min_length = self._buckets.min_length
        occurrence_dfs = []
        with ExitStack() as cleanup_stack:
            while not occurrence_dfs or not active_df.isEmpty():
                lengths = range(min_length, min_length := _GROWTH_FACTOR * min_length)
                occurrence_dfs.append(self._left_diverse(active_df, lengths))
                continuing_by_key = occurrence_dfs[-1].filter("goes_on").groupBy("key")
                starts_df = continuing_by_key.agg(collect_set("start").alias("opens"))
                active_df = checkpoint_rows(
                    active_df.drop("opens").join(starts_df, "key"),
                    "open-texts",
                    cleanup_stack,
                )
        maximal_df = union_all(occurrence_dfs).filter(
            f"NOT goes_on AND after = {MULTIPLE_VALUES}"
        )
        count_columns = "n_occurrences", "n_documents"
        return maximal_df.select(
            "sha256", "length", *count_columns, "key.doc_id", "start"
        )

    def _left_diverse(self, texts_df: DataFrame, lengths: range) -> DataFrame:
        """Return the ``_iter_marked_substrings`` rows that repeat after different symbols."""
        symbol_dtype = self._buckets.symbol
        texts_df = texts_df.select(
            "key", "text", "spans.start", "spans.end", "opens", "ends"
        )
        substrings_df = map_texts(
            texts_df,
            lambda batch: _iter_marked_substrings(batch, symbol_dtype, lengths),
            _STRINGS_SCHEMA,
        )
        with ExitStack() as cleanup_stack:
            substrings_df = checkpoint_rows(substrings_df, "strings", cleanup_stack)
            repeats_df = substrings_df.groupBy("sha256").agg(
                count("*").alias("n_occurrences"),
                count_distinct("key").alias("n_documents"),
                *(
                    unique_value_or_sentinel(side).alias(side)
                    for side in ("before", "after")
                ),
            )
            repeats_df = repeats_df.filter(
                f"n_occurrences > 1 AND before = {MULTIPLE_VALUES}"
            )
            occurrences_df = inner_join(
                substrings_df.drop("before", "after"), repeats_df, ["sha256"]
            )
            return checkpoint_rows(
                occurrences_df.withColumn("goes_on", col("length") == lengths.stop),
                "repeats",
            )


class RepeatedBytes(Repeats):
    """Substrings of at least ``min_length`` UTF-8 bytes that repeat within or across texts."""

    def __init__(
        self, docs: DataFrame, min_length: int = 400, bucket_limit: int = 512
    ) -> None:
        texts_df = docs.selectExpr(_ROW_KEY_EXPR, "coalesce(binary(text), X'') AS text")
        super().__init__(
            texts_df, SuffixBuckets(np.dtype(np.uint8), min_length, bucket_limit)
        )

    def removed(self) -> DataFrame:
        """Remove every occurrence of each repeat, including the first.

        Returns each row's ``key``, ``doc_id``, ``n_bytes``, removed ``spans`` and remaining text,
        ``kept``. ``kept`` is binary because a removal can split a multi-byte character.
        """

        def remove_spans(batch: pa.RecordBatch) -> Iterator[tuple]:
            for key, text, starts, ends in iter_records(
                batch, "key", "text", "start", "end"
            ):
                spans = list(zip(starts or (), ends or ()))
                bounds = [0, *(bound for span in spans for bound in span), len(text)]
                remaining_text = b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
                yield key, key["doc_id"], len(text), spans, remaining_text

        spans_df = _with_merged_spans(self._marks.select("key", "spans"))
        flagged_df = flag_possible_matches(self._texts, spans_df, "key", "may_repeat")
        joined_df = flagged_df.filter("may_repeat").join(spans_df, "key", "left")
        texts_df = union_all([joined_df, flagged_df.filter("NOT may_repeat")])
        texts_df = texts_df.select("key", "text", "spans.start", "spans.end")
        schema = (
            f"{_KEY_SCHEMA}, doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
        )
        return map_texts(texts_df, remove_spans, schema)


class RepeatedWords(Repeats):
    """Repeated passages of at least ``min_length`` words. Positions are zero-based word offsets.

    Words are split on ASCII whitespace, ASCII-lowercased and compared by a 32-bit hash, so passages
    match even if their line breaks differ.
    """

    def __init__(
        self, docs: DataFrame, min_length: int = 51, bucket_limit: int = 512
    ) -> None:
        buckets = SuffixBuckets(np.dtype(np.uint32), min_length, bucket_limit)
        texts_df = docs.select(expr(_ROW_KEY_EXPR), text_or_empty().alias("text"))
        encoded_df = texts_df.mapInArrow(_encode_words, f"{_KEY_SCHEMA}, text binary")
        with ExitStack() as cleanup_stack:
            super().__init__(
                checkpoint_rows(encoded_df, "coded-texts", cleanup_stack), buckets
            )
        self._texts = encoded_df


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        symbols = hash_vocabulary(words.vocabulary).astype(np.uint32)[words.codes]
        offsets = np.append(0, np.cumsum(words.lengths))
        yield pa.record_batch(
            {"key": batch["key"], "text": pack_ragged_array(symbols, offsets)}
        )


def _with_merged_spans(marks_df: DataFrame) -> DataFrame:
    """Merge each row's ``spans`` into sorted, maximal ranges and checkpoint the result."""

    def merge_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged_spans = [
                merge_spans(zip(*bounds))
                for bounds in iter_records(batch, "start", "end")
            ]
            spans = pa.array(
                merged_spans,
                pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            )
            yield batch.drop_columns(["start", "end"]).append_column("spans", spans)

    other_columns = marks_df.drop("spans").columns
    bounds_df = marks_df.select(*other_columns, "spans.start", "spans.end")
    return checkpoint_rows(
        bounds_df.mapInArrow(
            merge_batch_spans, marks_df.select(*other_columns, "spans").schema
        ),
        "runs",
    )


def _iter_marked_substrings(
    batch: pa.RecordBatch, symbol_dtype: np.dtype, lengths: range
) -> Iterator[tuple]:
    """Yield the substrings from a marked start to a marked end whose length is in ``lengths``.

    Each start also yields its substring of length ``lengths.stop``. Substrings never extend past
    their merged span, and each is emitted with its preceding and following symbols.
    """
    for key, text, *span_bounds, starts, ends in iter_records(
        batch, *batch.column_names
    ):
        symbols = memoryview(np.frombuffer(text, symbol_dtype))
        starts = sorted(set(starts))
        ends = sorted(set(ends))
        for span_start, span_end in zip(*span_bounds):
            for start in starts[
                bisect_left(starts, span_start) : bisect_left(starts, span_end)
            ]:
                limit = min(start + lengths.stop, span_end + 1)
                candidate_ends = ends[
                    bisect_left(ends, start + lengths.start) : bisect_left(ends, limit)
                ]
                prev_symbol = symbols[start - 1] if start else MULTIPLE_VALUES
                hasher = sha256()
                hashed_end = start
                for end in candidate_ends + [limit] * (limit <= span_end):
                    hasher.update(symbols[hashed_end:end])
                    hashed_end = end
                    next_symbol = (
                        symbols[end] if end < len(symbols) else MULTIPLE_VALUES
                    )
                    yield key, start, end - start, hasher.hexdigest(), prev_symbol, next_symbol
