"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolemirror.operators.partitions import get_num_shuffle_partitions

SLICE_BYTES = 2 << 20

_RESULT_ROWS = 1 << 16


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(records: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples, which may contain lists and nested tuples."""
    return pa.RecordBatch.from_struct_array(pa.array(list(records), pa.struct(schema)))


def to_table(records: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Like ``to_batch``, but return an Arrow table for use in grouped map functions."""
    return pa.Table.from_batches([to_batch(records, schema)])


def iter_records(batch: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns as one tuple of Python values per row."""
    return zip(*(batch[column].to_pylist() for column in columns))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` bytes of ``text`` each.

    Spark itself sizes batches mainly by row count.
    """
    for batch in batches:
        text_bytes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(text_bytes) - text_bytes) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map each batch slice to rows of ``schema``. The ``text`` column must be non-null."""
    output_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            records = iter(transform(batch))
            while chunk := list(islice(records, _RESULT_ROWS)):
                yield to_batch(chunk, output_schema)

    return df.mapInArrow(transform_batches, schema)


def compute_group_count(df: DataFrame, total_size: int, max_group_size: int) -> int:
    """Return a group count that splits ``total_size`` into groups of at most ``max_group_size``.

    The result is a multiple of the shuffle partition count, so tasks get equal numbers of groups.
    """
    n_partitions = get_num_shuffle_partitions(df)
    return n_partitions * (total_size // (max_group_size * n_partitions) + 1)


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by an ``int`` group id, assigning the equal-sized groups to partitions round-robin.

    Hash partitioning on so few keys would cause skew, giving some tasks several extra groups.
    """
    return df.repartitionById(get_num_shuffle_partitions(df), group_id_col).groupBy(
        group_id_col
    )


def cogroup_by_key(left: DataFrame, right: DataFrame, key: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``key``, using all shuffle partitions even for small inputs."""
    left_grouped, right_grouped = (
        df.repartition(get_num_shuffle_partitions(df), key).groupBy(key)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def collect_in_blocks(
    df: DataFrame, key: str, size_expr: str, block_bytes: int, seed: int = 0
) -> Iterator[pa.Table]:
    """Collect rows to the driver in blocks, split by the hash of a unique ``key``.

    Each block's size is checked with the per-row SQL expression ``size_expr`` before collecting.
    """
    total_bytes, n_rows = df.selectExpr(f"sum({size_expr})", "count(*)").first()
    if n_rows <= 1 or total_bytes <= block_bytes:
        yield df.toArrow()
        return
    n_buckets = total_bytes // block_bytes + 1
    for bucket in range(n_buckets):
        bucket_df = df.where(pmod(xxhash64(key, lit(seed)), lit(n_buckets)) == bucket)
        yield from filter(
            len, collect_in_blocks(bucket_df, key, size_expr, block_bytes, seed + 1)
        )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
