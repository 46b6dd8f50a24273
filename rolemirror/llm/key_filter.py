"""Bitmap pre-filter for joins, to avoid shuffling the text of rows that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for all rows whose key is in ``keys_df`` and some false positives.

    ``df`` is not shuffled. Keys are looked up in a size-capped broadcast bitmap, whose false
    positive rate rises as it fills. ``keys_df`` is read several times, so it should be persisted.
    """
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(shiftright(xxhash64(key), 6), lit(n_words)).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    return joined.select(*df.columns, is_set.alias(flag_col))
