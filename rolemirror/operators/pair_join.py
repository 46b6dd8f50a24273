"""A salted many-to-many join that distributes its output, not just its input, over the cluster.

Adaptive query execution sizes tasks by their input, so a few megabytes of rows with the same key
could produce a billion pairs in one task. Here the pairs of a skewed key are split into tiles: each
side is salted into slices and replicated once for every slice of the other side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rolemirror.operators.joins import inner_join, left_lookup
from rolemirror.operators.partitions import get_num_shuffle_partitions
from rolemirror.runtime.workspace import materialize


def pair_join(
    left: DataFrame, right: DataFrame, *keys: str, per_slice: int = 128
) -> DataFrame:
    """Inner join on ``keys``, salting skewed keys on both sides.

    A filter on the result is pushed into the join, so the pairs it rejects are never produced.

    Args:
        left: One side of the join. Neither side should contain duplicate rows.
        right: The side that is cheaper to read twice.
        keys: The columns to join on.
        per_slice: Target rows per side in a tile. Salting is skipped if no key in ``right`` has
            more rows than this.
    """
    right = right.dropna(subset=keys)
    if right.groupBy(*keys).count().filter(col("count") > per_slice).isEmpty():
        return inner_join(left, right, keys)

    left, num_partitions = materialize(left, "rows"), get_num_shuffle_partitions(left)
    left_slices = _count_slices(left, keys, per_slice, "_row_slices")
    slice_counts = left_slices.join(
        _count_slices(right, keys, per_slice, "_partner_slices"), [*keys]
    )
    slice_counts = materialize(
        slice_counts.filter("_row_slices * _partner_slices > 1"), "tiles"
    )
    tile_keys = [*keys, "_row_slice", "_partner_slice"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts = left_lookup(df, slice_counts, keys).fillna(
            1, [f"{salt_col}s", f"{replica_col}s"]
        )
        salt = pmod(xxhash64(*df.columns), f"{salt_col}s").alias(salt_col)
        replicas = explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
            replica_col
        )
        return with_counts.select(*df.columns, salt, replicas).repartition(
            num_partitions, *tile_keys
        )

    salted_left = salt_and_replicate(left, "_row_slice", "_partner_slice")
    salted_right = salt_and_replicate(right, "_partner_slice", "_row_slice")
    return salted_left.join(salted_right.hint("merge"), tile_keys).drop(
        "_row_slice", "_partner_slice"
    )


def self_join_pairs(
    df: DataFrame, key: str, id_col: str, per_slice: int = 128
) -> DataFrame:
    """Return each unordered pair of distinct ids per key, as ``<id_col>_a`` and ``<id_col>_b``.

    Only the tiles on and above the diagonal are generated. ``df`` is read several times.
    """
    skewed_keys = _count_slices(df, [key], per_slice, "_slices").filter("_slices > 1")
    with_counts = left_lookup(df, skewed_keys, [key]).fillna(1, ["_slices"])
    salt = pmod(xxhash64(id_col), "_slices")
    tile_keys = [key, "_low", "_high"]

    def assign_tiles(suffix: str, low: Column, high: Column) -> DataFrame:
        columns = (
            col(id_col).alias(f"{id_col}_{suffix}"),
            low.alias("_low"),
            high.alias("_high"),
        )
        return with_counts.select(key, *columns).repartition(
            get_num_shuffle_partitions(df), *tile_keys
        )

    left = assign_tiles("a", salt, explode(sequence(salt, col("_slices") - 1)))
    right = assign_tiles("b", explode(sequence(lit(0), salt)), salt)
    pairs = left.join(right.hint("merge"), tile_keys)
    return pairs.filter(f"_low < _high OR {id_col}_a < {id_col}_b").drop(
        "_low", "_high"
    )


def _count_slices(
    df: DataFrame, keys: Sequence[str], per_slice: int, output_col: str
) -> DataFrame:
    num_slices = least(
        ceil(count("*") / per_slice), lit(get_num_shuffle_partitions(df))
    )
    return df.groupBy(*keys).agg(num_slices.alias(output_col))
