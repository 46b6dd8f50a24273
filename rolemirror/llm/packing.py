"""Serialize NumPy arrays into binary columns, which Spark stores and shuffles as raw bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_FAN_IN = 64


def pack_row(**values: np.ndarray | pa.Array | int) -> pa.RecordBatch:
    """Pack one row: NumPy arrays become ``binary``, Arrow arrays ``array`` and ints ``long``."""

    def to_column(value: np.ndarray | pa.Array | int) -> pa.Array:
        if isinstance(value, pa.Array):
            return pa.ListArray.from_arrays([0, len(value)], value)
        return pa.array([value.tobytes() if isinstance(value, np.ndarray) else value])

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield rows as dicts of Arrow scalars, to avoid copying large values."""
    for batch in batches:
        for index in range(len(batch)):
            yield {name: batch[name][index] for name in batch.column_names}


def unpack_array(value: pa.BinaryScalar, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Deserialize a ``binary`` value into a NumPy array."""
    return np.frombuffer(value.as_buffer(), dtype)


def pack_ragged_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a ``binary`` column, with one slice per pair of adjacent ``offsets``."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_ragged_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and row offsets of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def sum_vectors(
    df: DataFrame,
    vectors_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
    n_tasks: int,
) -> np.ndarray:
    """Sum the length-``size`` integer vectors produced by ``vectors_fn`` in about ``n_tasks`` tasks.

    Integer addition is order-independent, so the sum does not depend on the partitioning. Tree
    aggregation means the driver collects only a few partial sums, regardless of the task count.
    """

    def sum_locally(vectors: Iterable[np.ndarray]) -> np.ndarray:
        return sum(vectors, np.zeros(size, np.int64))

    def unpack_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (unpack_array(row["total"], np.int64) for row in iter_rows(batches))

    def sum_partitions(input_df: DataFrame, map_fn: Callable) -> DataFrame:
        return input_df.mapInArrow(
            lambda batches: [pack_row(total=sum_locally(map_fn(batches)))],
            "total binary",
        )

    partial_sums = sum_partitions(df, vectors_fn)
    while n_tasks > _FAN_IN // 8:
        n_tasks = -(-n_tasks // _FAN_IN)
        partial_sums = sum_partitions(partial_sums.repartition(n_tasks), unpack_sums)
    return sum_locally(unpack_sums(partial_sums.toArrow().to_batches()))
