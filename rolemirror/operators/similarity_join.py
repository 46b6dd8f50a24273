"""Trigram similarity self-join that avoids comparing every pair of strings.

Each string's trigrams are sorted by ascending frequency. Two similar strings overlap enough that
their first two common trigrams fall within a short prefix of both lists (the extended prefix
filter of Wang, Li and Feng, SIGMOD 2012). Candidate pairs are therefore generated by joining on a
signature of two rare trigrams, and a 64-bit sketch of each set prunes most candidates inside the
join. Both filters are exact: every qualifying pair is found.

The number of possible trigrams is limited, so in a large table even rare pairs become hot keys. A
hot signature is repeatedly extended with the next common trigram, which bounds the number of
candidates it generates per string. Signatures that remain hot are handled with a tiled join.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rolemirror.operators.joins import left_lookup, semi_join
from rolemirror.operators.pair_join import pair_join
from rolemirror.operators.partitions import (
    get_num_shuffle_partitions,
    repartition_by_key,
)
from rolemirror.runtime.workspace import materialize

# Strings with more trigrams than this join on single trigrams, as they would have too many pairs.
_MAX_PAIRED_SIZE = 64
# A signature shared by more texts than this is hot and gets extended, within the limits below.
# These settings only affect performance, not results.
_CROWD = 128
_MAX_LENGTH = 8
_MAX_SIGNATURES = 1024
_MAX_BROADCAST_ROWS = 1 << 20
_TEXTS_PER_TASK = 50_000


def similar_pairs(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return ``(text_a, text_b, similarity)`` for the distinct values of ``column``.

    ``similarity`` is the Jaccard index of the two trigram sets, and is at least ``threshold``.
    Each unordered pair appears once, and each text is paired with itself. Texts shorter than three
    characters have no trigrams and are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    share = Fraction(str(threshold))
    texts = df.select(col(column).alias("text")).filter("length(text) >= 3").distinct()
    sets_df = materialize(
        _build_trigram_sets(repartition_by_key(texts, "text")), "trigram-sets"
    )

    # The smaller set in a pair needs a higher overlap ratio than the larger one.
    smaller = _build_signatures(sets_df, share, 2 * share / (1 + share))
    partitions = max(
        get_num_shuffle_partitions(sets_df), sets_df.count() // _TEXTS_PER_TASK
    )
    pairs = _meetings(
        smaller, _build_signatures(sets_df, share, share), share, partitions
    )
    size_a, size_b = col("size_a"), col("size_b")
    total_size = size_a + size_b
    min_symmetric_diff = greatest(
        expr("bit_count(sketch_a ^ sketch_b)"), size_b - size_a
    )
    can_match = total_size - min_symmetric_diff >= 2 * _min_overlap(
        share / (1 + share), total_size
    )
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("text_a") < col("text_b"))
    )
    pairs = pairs.filter(can_match & is_ordered)
    candidates = pairs.groupBy("text_a", "text_b").agg(F.max(total_size).alias("sizes"))

    overlap = col("common")
    union_size = col("sizes") - overlap
    overlap_expr = F.size(
        array_intersect(_extract_trigrams("text_a"), _extract_trigrams("text_b"))
    )
    # If this were nullable, Spark would push a null check into the join and compute it per pair.
    with_overlap = candidates.withColumn("common", coalesce(overlap_expr, lit(0)))
    verified = with_overlap.filter(overlap >= _min_overlap(share, union_size))
    return verified.select(
        "text_a", "text_b", (overlap / union_size).alias("similarity")
    ).unionByName(
        sets_df.selectExpr("text AS text_a", "text AS text_b", "1D AS similarity")
    )


def _extract_trigrams(text: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def _min_overlap(share: Fraction, count: Column) -> Column:
    """Return ``ceil(share * count)``, using integer arithmetic to avoid rounding error."""
    scaled = count.cast("bigint") * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator)).cast("int")


def _build_trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each text's ``trigrams``, rarest first, and a bitmap ``sketch`` of their hashes."""
    exploded = texts.withColumn("trigram", explode(_extract_trigrams("text")))
    frequencies = exploded.groupBy("trigram").agg(F.count("*").alias("frequency"))
    sorted_trigrams = sort_array(collect_list(struct("frequency", "trigram")))[
        "trigram"
    ]
    sketch = expr("bit_or(shiftleft(1L, pmod(hash(trigram), 64)))")
    joined = left_lookup(exploded, frequencies, ["trigram"])
    return joined.groupBy("text").agg(
        sorted_trigrams.alias("trigrams"), sketch.alias("sketch")
    )


def _build_signatures(
    sets_df: DataFrame, share: Fraction, overlap_ratio: Fraction
) -> DataFrame:
    """Generate each text's join signatures, given that ``overlap_ratio`` of its trigrams must match.

    A ``signature`` is the hash of ``length`` trigrams, the last of which is at index ``place``.
    At most ``slack`` trigrams are skipped before that index.
    """
    size = F.size("trigrams")
    prefix = F.slice("trigrams", 1, col("slack") + 2)
    min_overlap = _min_overlap(share, size)
    needs_singles = (min_overlap == 1) | (size > _MAX_PAIRED_SIZE)
    needs_pairs = min_overlap <= _MAX_PAIRED_SIZE
    base_signatures = (
        repartition_by_key(sets_df, "text")
        .withColumn("slack", size - _min_overlap(overlap_ratio, size))
        .select("*", posexplode(prefix).alias("place", "signature"))
        .withColumn("signature", xxhash64("signature"))
        .withColumns({"length": lit(1), "is_crowded": lit(False)})
    )
    return _extend_signatures(base_signatures, needs_pairs, needs_singles)


def _extend_signatures(
    signatures: DataFrame, should_extend: Column, keep_original: Column
) -> DataFrame:
    """Expand signatures matching ``should_extend`` into one per possible next common trigram.

    The original signature is replaced unless ``keep_original`` is true.
    """
    position = col("place")
    is_extended = col("next") > col("place")
    start = when(should_extend & ~keep_original, position + 1).otherwise(position)
    end = when(
        should_extend, expr("least(slack + length, size(trigrams) - 1)")
    ).otherwise(position)
    extended_hash = xxhash64("signature", get("trigrams", "next"))
    return signatures.withColumn("next", explode(sequence(start, end))).select(
        *("text", "trigrams", "sketch", "slack"),
        col("next").alias("place"),
        when(is_extended, extended_hash).otherwise(col("signature")).alias("signature"),
        (col("length") + is_extended.cast("int")).alias("length"),
        (col("is_crowded") & ~is_extended).alias("is_crowded"),
    )


def _meetings(
    smaller: DataFrame, larger: DataFrame, share: Fraction, partitions: int
) -> DataFrame:
    """Generate candidate pairs by joining on signature, after extending the hot signatures."""
    size = F.size("trigrams")
    is_hot = col("is_crowded")
    min_overlap = _min_overlap(share, size)
    has_hot_keys = False
    for length in range(2, _MAX_LENGTH + 1):
        is_current_length = col("length") == length
        counts = smaller.filter(is_current_length).groupBy("signature").count()
        hot_keys = materialize(counts.filter(col("count") > _CROWD), "crowds")
        if not (num_hot_keys := hot_keys.count()):
            break
        has_hot_keys = True
        if num_hot_keys <= _MAX_BROADCAST_ROWS:
            hot_keys = broadcast(hot_keys)
        hot_flag = {"is_crowded": is_hot | isnotnull("count")}
        smaller = smaller.join(hot_keys, "signature", "left").withColumns(hot_flag)
        larger = larger.join(hot_keys, "signature", "left").withColumns(hot_flag)
        if length < _MAX_LENGTH:
            slack_limit = _slack_limit(length + 1)
            should_extend = (
                is_current_length & is_hot & (size - min_overlap < slack_limit)
            )
            needs_more_overlap = min_overlap > length
            # The larger text determines which signature a pair joins on, so the smaller one may
            # need both the original and the extended signatures.
            may_exceed_limit = _min_overlap((1 - share) / share, size) >= slack_limit
            smaller = _extend_signatures(
                smaller, should_extend, ~needs_more_overlap | may_exceed_limit
            )
            larger = _extend_signatures(
                larger, should_extend & needs_more_overlap, lit(False)
            )

    # The merge hints stop Spark from broadcasting a side based on its pre-explode size estimate.
    sides = (smaller, "a"), (larger, "b")
    a, b = (_select_join_side(df.filter(~is_hot), side) for df, side in sides)
    a, b = (df.repartition(partitions, "signature") for df in (a, b))
    pairs = b.join(a.hint("merge"), "signature")
    if not has_hot_keys:
        return pairs
    a, b = (
        materialize(_select_join_side(df.filter(is_hot), side), "crowded")
        for df, side in sides
    )
    return pairs.unionByName(
        pair_join(b, semi_join(a, b, ["signature"]).hint("merge"), "signature")
    )


def _slack_limit(length: int) -> int:
    """Return the smallest slack at which a text could exceed ``_MAX_SIGNATURES`` at this length."""
    return next(
        n for n in itertools.count() if math.comb(n + length, n) > _MAX_SIGNATURES
    )


def _select_join_side(signatures: DataFrame, side: str) -> DataFrame:
    return signatures.select(
        "signature",
        col("text").alias(f"text_{side}"),
        F.size("trigrams").alias(f"size_{side}"),
        col("sketch").alias(f"sketch_{side}"),
    )
