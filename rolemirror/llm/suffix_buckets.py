"""Build and scan a corpus-wide enhanced suffix array, one bucket at a time.

The full array is never materialized. Suffixes are partitioned into buckets by content
(``segments``), and each bucket builds and scans its own part of the interval tree
(``interval_tree``). Text is shuffled only for buckets with more than one segment, and only once per
distinct segment. Skewed buckets, such as those around a widely quoted passage, are split again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from rolemirror.llm.batches import (
    arrow_schema,
    group_round_robin,
    compute_group_count,
    iter_records,
    slice_batches,
    to_table,
)
from rolemirror.llm.interval_tree import BucketScan
from rolemirror.llm.key_filter import flag_possible_matches
from rolemirror.llm.packing import unpack_ragged_array
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.segments import (
    MULTIPLE_VALUES,
    MAX_LENGTH,
    Segmentation,
    Segments,
    compute_anchor_widths,
)
from rolemirror.operators.joins import anti_join, inner_join
from rolemirror.operators.partitions import get_num_shuffle_partitions
from rolemirror.operators.rows import union_all

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SEGMENTS_PER_GROUP = 2048
_SMALL_BUCKET_SIZE = 32
_SEGMENT_KEY_COLUMNS = ["anchor", "digest"]
_SEGMENT_POSITIONS_SCHEMA = (
    "copies long, owner long, anchor long, digest long, start int, n_suffixes long, left long, "
    "right long, is_periodic boolean"
)
_MARKS_SCHEMA = (
    f"anchor long, digest long, spans {SPANS_TYPE}, shared {SPANS_TYPE}, opens array<int>, ends array<int>, "
    "n_groups long, largest_group long"
)


@dataclass(frozen=True)
class SuffixBuckets:
    """Finds repeated substrings of at least ``min_length`` symbols.

    Attributes:
        symbol: NumPy dtype of the symbols in a binary text.
        min_length: Minimum repeat length, in symbols.
        bucket_limit: Maximum number of distinct segments per bucket. Does not affect results.
    """

    symbol: np.dtype
    min_length: int
    bucket_limit: int

    def __post_init__(self) -> None:
        if not 0 < self.min_length <= MAX_LENGTH:
            raise ValueError(f"min_length must be from 1 to {MAX_LENGTH}")

    def marks(self, texts: DataFrame) -> DataFrame:
        """Return the ``interval_tree.RepeatMarks`` for each ``key`` whose ``text`` has a repeat.

        Spans may overlap and positions may be duplicated. The scan is checkpointed but the
        aggregation by key is lazy, so only the mark columns the caller selects are shuffled.
        """
        texts = texts.selectExpr(
            *(
                "key",
                "text",
                "1L AS copies",
                "shiftrightunsigned(xxhash64(key), 1) AS owner",
            ),
            f"length(text) div {self.symbol.itemsize} - {self.min_length - 1} AS n_suffixes",
            *(f"{MULTIPLE_VALUES}L AS {side}" for side in ("left", "right")),
        ).filter("n_suffixes > 0")
        positions, buckets, n_segments = [], [], 0
        with ExitStack() as temp_stack:
            for width in compute_anchor_widths(self.min_length):
                positions.append(
                    self._suspects(texts, width, temp_stack if positions else None)
                )
                segments = self._different(texts, positions[-1], temp_stack)
                n_segments += segments.count()
                target_size = max(
                    n_segments // get_num_shuffle_partitions(segments),
                    _SMALL_BUCKET_SIZE,
                )
                is_skewed = col("count") > min(target_size, self.bucket_limit)
                skewed_anchors = (
                    segments.groupBy("anchor").count().filter(is_skewed).drop("count")
                )
                if width == self.min_length or skewed_anchors.isEmpty():
                    buckets.append(segments)
                    break
                skewed_anchors = checkpoint_rows(skewed_anchors, "crowded", temp_stack)
                buckets.append(anti_join(segments, skewed_anchors, ["anchor"]))
                texts = inner_join(segments, skewed_anchors, ["anchor"])
                texts = texts.withColumn("key", struct(*_SEGMENT_KEY_COLUMNS))

            marks = checkpoint_rows(
                self._scanned(union_all(buckets), n_segments), "marks"
            )
            for child_positions in reversed(positions[1:]):
                parent_marks = (
                    _map_marks_to_parents(child_positions, marks)
                    .select("key.*", "*")
                    .drop("key")
                )
                marks = marks.unionByName(checkpoint_rows(parent_marks, "marks"))
        return _map_marks_to_parents(positions[0], marks)

    def _segments(self, batch: pa.RecordBatch | pa.Table) -> Segments:
        symbols, offsets = unpack_ragged_array(batch["text"], self.symbol)
        columns = (batch[name].to_numpy() for name in ("n_suffixes", "left", "right"))
        return Segments(symbols, offsets[:-1], *columns)

    def _suspects(
        self, texts: DataFrame, width: int, cleanup_stack: ExitStack | None
    ) -> DataFrame:
        """Return the positions of segments that may contain a repeated window, without text."""
        parent_columns = ["key", "copies", "owner"]
        schema = f"key {dict(texts.dtypes)['key']}, {_SEGMENT_POSITIONS_SCHEMA}"
        output_schema = arrow_schema(schema)

        def locate_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                parent_segments = self._segments(batch)
                split = Segmentation(parent_segments, self.min_length, width)
                _, starts, *sizes_and_neighbours = split.parts
                segment_arrays = (
                    split.anchors,
                    split.digests(),
                    starts - parent_segments.starts[split.parents],
                )
                parent_arrays = batch.select(parent_columns).take(split.parents).columns
                columns = [
                    *parent_arrays,
                    *segment_arrays,
                    *sizes_and_neighbours,
                    split.is_periodic,
                ]
                yield pa.record_batch(columns, output_schema.names).cast(output_schema)

        texts = texts.select(*parent_columns, "text", "n_suffixes", "left", "right")
        with ExitStack() as temp_stack:
            positions = checkpoint_rows(
                texts.mapInArrow(locate_segments, schema), "segments", temp_stack
            )
            anchor_counts = positions.groupBy("anchor").agg(
                expr("sum(copies + int(is_periodic)) AS uses")
            )
            candidates = inner_join(
                positions, anchor_counts.filter("uses > 1").drop("uses"), ["anchor"]
            )
            return checkpoint_rows(
                candidates.drop("is_periodic"), "suspects", cleanup_stack
            )

    def _different(
        self, texts: DataFrame, candidates: DataFrame, cleanup_stack: ExitStack
    ) -> DataFrame:
        """Deduplicate segments, attach the ``text`` of one copy, and checkpoint the result."""
        deduped = candidates.groupBy(*_SEGMENT_KEY_COLUMNS, "n_suffixes").agg(
            F.sum("copies").alias("copies"),
            *(
                unique_value_or_sentinel(name).alias(name)
                for name in ("owner", "left", "right")
            ),
            F.min(struct("key", "start")).alias("place"),
        )
        itemsize = self.symbol.itemsize
        length_sql = f"n_suffixes + {self.min_length} - int(right < 0)"
        text = expr(
            f"substring(text, {itemsize} * start + 1, int({itemsize} * ({length_sql})))"
        )
        with ExitStack() as temp_stack:
            deduped = checkpoint_rows(
                deduped.select("*", "place.*").drop("place"), "chosen", temp_stack
            )
            sources = flag_possible_matches(
                texts.select("key", "text"), deduped, "key", "is_needed"
            )
            segment_texts = (
                sources.filter("is_needed")
                .join(deduped, "key")
                .withColumn("text", text)
            )
            return checkpoint_rows(
                segment_texts.drop("key", "start", "is_needed"),
                "segment-texts",
                cleanup_stack,
            )

    def _scanned(self, segments: DataFrame, n_segments: int) -> DataFrame:
        """Compute the repeat marks within each segment, scanning small buckets in groups."""
        schema = arrow_schema(_MARKS_SCHEMA)

        def scan_group(group: pa.Table) -> pa.Table:
            copies = group["copies"].to_numpy()
            owners = group["owner"].to_numpy()
            marks = BucketScan(
                self._segments(group), copies, owners, self.min_length
            ).marks()
            segment_keys = list(iter_records(group, *_SEGMENT_KEY_COLUMNS))
            return to_table(
                ((*segment_keys[i], *segment_marks) for i, segment_marks in marks),
                schema,
            )

        n_groups = compute_group_count(segments, n_segments, _SEGMENTS_PER_GROUP)
        group_id = pmod(xxhash64("anchor"), lit(n_groups)).cast("int")
        return group_round_robin(
            segments.withColumn("group", group_id), "group"
        ).applyInArrow(scan_group, _MARKS_SCHEMA)


def unique_value_or_sentinel(column: str) -> Column:
    """Aggregate a column to its only distinct value in the group, or else ``MULTIPLE_VALUES``."""
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(
        MULTIPLE_VALUES
    )


def _map_marks_to_parents(positions: DataFrame, marks: DataFrame) -> DataFrame:
    """Shift segment marks to offsets in the parent text and aggregate them by parent key."""
    shift_span = "span -> struct(span.start + start AS start, span.end + start AS end)"
    shifts = dict.fromkeys(("spans", "shared"), shift_span)
    shifts |= dict.fromkeys(("opens", "ends"), "place -> place + start")
    joined = inner_join(
        positions.select("key", "start", *_SEGMENT_KEY_COLUMNS),
        marks,
        _SEGMENT_KEY_COLUMNS,
    )
    # Collect sets so their size is bounded by the text length, even if the row has many duplicates.
    array_aggs = (
        f"flatten(collect_set(transform({name}, {shifts[name]}))) {name}"
        for name in shifts
    )
    counts_sql = "collect_set(struct(start, n_groups)) FILTER (WHERE n_groups > 0)"
    return joined.groupBy("key").agg(
        *map(expr, array_aggs),
        expr(
            f"aggregate({counts_sql}, 0L, (sum, each) -> sum + each.n_groups) AS n_groups"
        ),
        F.max("largest_group").alias("largest_group"),
    )
