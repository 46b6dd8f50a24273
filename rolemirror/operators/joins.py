"""Equi-joins that stay balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join partition, but only if both inputs come
directly from a shuffle. An input that was just aggregated on the join key has no shuffle of its
own, which silently disables skew handling. These joins therefore also join on a hash of the key.
No upstream step is partitioned by that hash, so both inputs always get the shuffle that AQE needs,
and rows are sorted by an integer instead of by strings with common prefixes.

Broadcasts are never forced; Spark picks one if it measures an input to be small. When both inputs
are unique on the key there is no skew, and a plain ``DataFrame.join`` is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, xxhash64

_KEY_HASH = "_key_hash"


def _skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} and {right_types[key]}"
            )
    key_hash = xxhash64(*keys)
    left = left.withColumn(_KEY_HASH, key_hash)
    right = right.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``. For a key that is skewed on both sides, use ``pair_join``."""
    return _skew_aware_join(left, right, keys, "inner")


def left_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join facts to a dimension that is unique on ``keys``. Unmatched facts get nulls."""
    return _skew_aware_join(facts, dimension, keys, "left")


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs in ``others``, including duplicates. Null keys never match."""
    return _skew_aware_join(rows, others.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key does not occur in ``others``, including those with a null key.

    Composite keys are compared column by column, so ``(A_B, C)`` does not match ``(A, B_C)``.
    """
    return _skew_aware_join(rows, others.select(*keys).distinct(), keys, "left_anti")


def flag_present(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's key occurs in ``others`` and false otherwise."""
    present_keys = others.select(*keys).distinct().withColumn(flag_col, lit(True))
    return left_lookup(rows, present_keys, keys).withColumn(
        flag_col, isnotnull(flag_col)
    )
