"""Find all pairs of strings within a small edit distance, without comparing every pair.

Each string on the right is split into eight segments. ``k`` edits touch at most ``k`` segments, so
for some choice of ``k`` segments the remaining ones appear in the left string, shifted only by
insertions and deletions. The remaining segments are hashed into a signature, and only strings that
share a signature are compared. There are no false negatives, and the number of signatures does not
depend on string length. A signature covers most of the string, so a shared first name alone does
not produce a candidate pair. Very short strings do skew onto one signature, whose pairs are then
split into tiles by a salted join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    inline,
    length,
    levenshtein,
    lit,
)

from rolemirror.operators.pair_join import pair_join
from rolemirror.operators.partitions import repartition_by_key
from rolemirror.runtime.workspace import materialize

_NUM_SEGMENTS = 8


class EditIndex:
    """A materialized signature index of a column, for finding strings within ``max_distance``."""

    def __init__(self, df: DataFrame, key: str, max_distance: int) -> None:
        if not 0 <= max_distance <= _NUM_SEGMENTS // 2:
            raise ValueError(f"max_distance must be from 0 to {_NUM_SEGMENTS // 2}")
        self._key, self._max_distance = key, max_distance
        self._index = materialize(
            _build_signatures(df, key, [(0,) * max_distance]), "signatures"
        )

    def near(self, df: DataFrame, key: str) -> DataFrame:
        """Return each distinct ``(key, indexed string, distance)`` up to ``max_distance``."""
        max_edits = self._max_distance
        all_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
        length_deltas = [
            deltas for deltas in all_deltas if sum(map(abs, deltas)) <= max_edits
        ]
        # Nearly all probes have no match. Drop those first, so only the rest reach the merge join.
        probes = _build_signatures(df, key, length_deltas).join(
            self._index, "signature", "left_semi"
        )
        probes = materialize(probes.distinct(), "probes")

        distance = levenshtein(key, self._key, max_edits).alias("distance")
        candidates = (
            pair_join(self._index, probes, "signature")
            .select(key, self._key)
            .distinct()
        )
        return candidates.select(key, self._key, distance).filter("distance >= 0")


def edit_distance_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``(left_key, right_key, distance)`` up to ``max_distance``.

    Null and empty keys never match. The left side is expanded for every shift, so it should be the
    smaller input.
    """
    return EditIndex(right, right_key, max_distance).near(left, left_key)


def _build_signatures(
    df: DataFrame, key: str, length_deltas: Sequence[Sequence[int]]
) -> DataFrame:
    """Build signatures per distinct key, given the edited segments' possible ``length_deltas``."""
    num_edits = len(length_deltas[0])
    variants = [
        {"edited": edited, "shifts": [0, *accumulate(deltas)]}
        for edited, deltas in product(
            combinations(range(_NUM_SEGMENTS), num_edits), length_deltas
        )
    ]
    schema = "array<struct<edited: array<int>, shifts: array<int>>>"

    # Pre-edit offsets of the substrings before, between and after the edited segments.
    starts = [
        "0",
        *[f"(edited[{i}] + 1) * size div {_NUM_SEGMENTS}" for i in range(num_edits)],
    ]
    ends = [
        *[f"edited[{i}] * size div {_NUM_SEGMENTS}" for i in range(num_edits)],
        "size",
    ]
    substrings = [
        f"substring(`{key}`, {start} + shifts[{i}] + 1, {end} - {start})"
        for i, (start, end) in enumerate(zip(starts, ends))
    ]
    signature = expr(f"xxhash64(size, edited, {', '.join(substrings)})").alias(
        "signature"
    )
    distinct_keys = df.select(key).filter(col(key) != "").distinct()
    return (
        repartition_by_key(distinct_keys, key)
        .select("*", inline(from_json(lit(json.dumps(variants)), schema)))
        .withColumn("size", length(key) - get("shifts", num_edits))
        .filter("size > 0")
        .select(key, signature)
    )
