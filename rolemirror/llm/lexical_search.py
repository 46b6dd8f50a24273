"""Ranked lexical search using exact, integer-valued BM25 over an index of K^2-treaps.

The corpus is sharded within its existing partitions, so texts and postings are never shuffled. Each
shard is a term-document matrix of *impacts*: the BM25 component that depends on term frequency and
document length. Term weights (IDF) need corpus-wide statistics and are applied at query time.
Queries are broadcast to the shards, which return only their top hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    floor,
    ln,
    row_number,
)

from rolemirror.llm.batches import collect_in_blocks, find_run_starts, slice_batches
from rolemirror.llm.coded_words import count_words, split_words
from rolemirror.llm.columns import ascii_lower, select_id_and_text, text_or_empty, words
from rolemirror.llm.k2_treap import ColumnSearch, K2Treap
from rolemirror.llm.packing import iter_rows, pack_row, unpack_array
from rolemirror.llm.phases import large_row_settings, checkpoint_rows
from rolemirror.operators.joins import inner_join
from rolemirror.operators.rows import union_all

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_TERM_PATTERN = f"[^{re.escape(SEPARATORS.decode())}]+"
_TERMS_PER_BATCH = 2048
_BYTE_PLANE_FIELDS = ("rows", "columns", "drops")
_SHARDS_SCHEMA = (
    "n_documents long, doc_ids array<long>, terms array<string>, frequencies array<long>, "
    "height long, quarters binary, rows binary, columns binary, drops binary"
)


@dataclass(frozen=True)
class Bm25Params:
    """The BM25 parameters k1 and b.

    Attributes:
        saturation_tenths: k1, in tenths. Higher values make term frequency saturate more slowly.
        length_percent: b, in percent. Controls the strength of document length normalization.
    """

    saturation_tenths: int = 8
    length_percent: int = 90

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(f"impossible constants: {self}")

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return k1 times each document's length normalization factor, in thousandths."""
        scaled_lengths = (
            self.length_percent * n_documents * lengths.astype(object) // n_terms
        )
        return self.saturation_tenths * (
            100 - self.length_percent + scaled_lengths.astype(np.int64)
        )


def build_index(
    docs: DataFrame, bm25: Bm25Params = Bm25Params(), shard_bytes: int = 8 << 20
) -> DataFrame:
    """Index the full text of every document and return a DataFrame with one row per shard.

    Only ASCII letters are lowercased. Documents with null text or no terms are excluded from corpus
    statistics and never match. Every row is a separate document, including duplicates and rows with
    a null ID. An oversized document gets its own shard, and empty input yields an empty index.
    """
    texts = select_id_and_text(docs)

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lengths = count_words(batch["text"], SEPARATORS)
            yield pack_row(documents=np.count_nonzero(lengths), terms=lengths.sum())

    batch_stats = checkpoint_rows(
        texts.select("text").mapInArrow(
            compute_batch_stats, "documents long, terms long"
        ),
        "sizes",
    )
    totals = tuple(batch_stats.selectExpr("sum(documents)", "sum(terms)").first())

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, shard_bytes):
            yield from _build_shard(batch.sort_by("doc_id"), bm25, *totals)

    with large_row_settings(docs.sparkSession):
        return checkpoint_rows(
            texts.mapInArrow(build_shards, _SHARDS_SCHEMA), "lexical-index"
        )


def search(
    index: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per ``item_id``.

    Each distinct term in an item's ``text`` counts once, weighted by 1000 times the natural log of
    (2N + 2) / (2df + 1). Only positive scores are returned, so an item with no indexed terms yields
    no rows. Ties are broken by ascending ``doc_id``, nulls last. Rows with the same ``item_id``,
    including null, form a single query. Queries are broadcast in blocks of at most ``block_bytes``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    term = explode(words(ascii_lower(text_or_empty()), _TERM_PATTERN)).alias("term")
    query_terms = checkpoint_rows(
        items.select(col("item_id").cast("long"), term).distinct(), "item-terms"
    )
    terms_by_item = inner_join(
        query_terms, _weights(index, query_terms), ["term"]
    ).groupBy("item_id")
    queries = checkpoint_rows(
        terms_by_item.agg(expr("collect_list(struct(term, weight)) AS terms")),
        "queries",
    )

    size_sql = f"aggregate(terms, {8 * k}L, (size, each) -> size + octet_length(each.term) + 16)"
    query_blocks = collect_in_blocks(queries, "item_id", size_sql, block_bytes)
    hits = union_all(_hits(index, block, k) for block in query_blocks)
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.select(
        "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _build_shard(
    batch: pa.RecordBatch, bm25: Bm25Params, n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the index row for a batch of documents, or nothing if the batch has no terms."""
    tokens = split_words(batch["text"], SEPARATORS)
    if not len(tokens.codes):
        return
    term_doc_keys = tokens.codes.astype(np.int64) << 32 | np.repeat(
        np.arange(len(batch)), tokens.lengths
    )
    postings, term_freqs = np.unique_counts(term_doc_keys)
    codes = postings >> 32
    doc_indices = postings & 0xFFFFFFFF
    length_norms = bm25.damping(tokens.lengths, n_documents, n_terms)
    impacts = (
        1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
    )

    # Keep rare terms adjacent so their quadrants become empty early and drop out of score bounds.
    doc_freqs = np.bincount(codes)
    term_order = np.argsort(-doc_freqs, kind="stable")
    tree = K2Treap.of(np.argsort(term_order)[codes], doc_indices, impacts)
    yield pack_row(
        n_documents=np.count_nonzero(tokens.lengths),
        doc_ids=batch["doc_id"],
        terms=tokens.vocabulary.take(term_order),
        frequencies=pa.array(doc_freqs[term_order]),
        height=tree.height,
        quarters=tree.quarters,
        **{name: _to_byte_planes(getattr(tree, name)) for name in _BYTE_PLANE_FIELDS},
    )


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split 32-bit integers into byte planes, lowest byte first, so small values compress well."""
    return values.view(np.uint8).reshape(-1, 4).T


def _deserialize_tree(shard: Mapping[str, pa.Scalar]) -> K2Treap:
    field_planes = (
        unpack_array(shard[name], np.uint8).reshape(4, -1)
        for name in _BYTE_PLANE_FIELDS
    )
    fields = (np.column_stack(planes).view(np.int32).ravel() for planes in field_planes)
    return K2Treap(
        shard["height"].as_py(), unpack_array(shard["quarters"], np.uint8), *fields
    )


def _weights(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Compute the IDF ``weight`` of each indexed query ``term``, keeping only positive weights."""
    shard_terms = index.selectExpr("inline(arrays_zip(terms, frequencies))").toDF(
        "term", "frequency"
    )
    with large_row_settings(index.sparkSession):
        n_documents = index.agg(F.sum("n_documents")).first()[0] or 0
        weight = floor(1000 * ln((2 * n_documents + 2) / (2 * F.sum("frequency") + 1)))
        grouped_terms = shard_terms.join(query_terms, "term", "left_semi").groupBy(
            "term"
        )
        return checkpoint_rows(
            grouped_terms.agg(weight.alias("weight")).filter("weight > 0"),
            "term-weights",
        )


def _hits(index: DataFrame, query_block: pa.Table, k: int) -> DataFrame:
    """Return up to ``k`` hits per item and shard, pruned by each task's running top scores."""
    broadcast_queries = index.sparkSession.sparkContext.broadcast(query_block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, term_lists = (
            column.combine_chunks() for column in broadcast_queries.value.columns
        )
        terms, weights = term_lists.flatten().flatten()
        query_indices = pc.list_parent_indices(term_lists).to_numpy()
        # Bound memory by searching about _TERMS_PER_BATCH terms at a time, never splitting a query.
        chunk_ids = term_lists.offsets.to_numpy()[query_indices] // _TERMS_PER_BATCH
        top_scores = np.zeros((len(item_ids), k), np.int64)
        for shard in iter_rows(batches):
            tree = _deserialize_tree(shard)
            term_rows = (
                pc.index_in(terms, shard["terms"].values).fill_null(-1).to_numpy()
            )
            matched_indices = np.flatnonzero(term_rows >= 0)
            for chunk in np.split(
                matched_indices, find_run_starts(chunk_ids[matched_indices])[1:]
            ):
                searcher = ColumnSearch(
                    tree,
                    query_indices[chunk],
                    term_rows[chunk],
                    weights.to_numpy()[chunk],
                )
                item_indices, doc_indices, scores = searcher.best(top_scores)
                hits = (
                    item_ids.take(item_indices),
                    shard["doc_ids"].values.take(doc_indices),
                    scores,
                )
                yield pa.record_batch([*hits], ["item_id", "doc_id", "score"])

    with large_row_settings(index.sparkSession):
        hits = index.drop("frequencies").mapInArrow(
            search_shards, "item_id long, doc_id long, score long"
        )
        return checkpoint_rows(hits, "hits")
