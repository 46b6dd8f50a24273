"""Match many search strings (needles) against many texts without a cross join.

Each needle is reduced to an *anchor*, a few letters that every occurrence must contain, and a
*shape*: its length and the positions of its anchor and wildcards. Wherever an anchor occurs in a
text, a window is extracted for each of the anchor's shapes and masked at the wildcard positions. A
needle occurs in the text if and only if it equals one of those windows, which is an equi-join.

The work per text depends on the number of shapes, not on the number of needles: a million people
with the same surname share one anchor and a dozen shapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    contains,
    explode,
    expr,
    length,
    lit,
    octet_length,
    overlay,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rolemirror.functions.text import fold_case
from rolemirror.operators.joins import inner_join, semi_join
from rolemirror.operators.partitions import repartition_by_key, repartition_if_few_files

WILDCARD = "."
MAX_BROADCAST_BYTES = 32 << 20

# Every word is probed once per width, so anchors are truncated to a few fixed widths. Zero is for
# needles with no letters, which have to be tried at every position.
_ANCHOR_WIDTHS = (8, 4, 2, 1, 0)
_ROW_OVERHEAD_BYTES = 64


def substring_join(
    needles: DataFrame,
    df: DataFrame,
    id_col: str,
    text_columns: Sequence[str],
    *,
    wildcards: bool,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return distinct ``(needle, id_col)`` pairs where the needle occurs in a row's text column.

    Args:
        needles: Search strings in the column ``needle``, normalized with ``fold_case``. Nulls
            match nothing. This DataFrame is read three times, so it should be materialized.
        df: The DataFrame to search, case-insensitively.
        id_col: The column that identifies a row.
        text_columns: The columns to search independently. List first the one most likely to
            contain the others, since values contained in it are not searched again.
        wildcards: Whether a dot in a needle matches any single character except a line feed.
        max_broadcast_bytes: Maximum measured size at which the needles are broadcast. Above it,
            anchors are looked up once per distinct word and all joins are shuffle joins.
    """
    needles = needles.select("needle").filter("needle IS NOT NULL")
    anchored = needles.withColumn("anchor", _extract_anchor("needle"))
    size_bytes, widths = anchored.agg(
        F.sum(octet_length("needle") + _ROW_OVERHEAD_BYTES),
        sort_array(collect_set(length("anchor"))),
    ).first()
    shapes = _get_anchor_shapes(anchored, wildcards)
    words = _explode_words(repartition_if_few_files(df, id_col), id_col, text_columns)
    words = words.filter(length("word") >= min(widths, default=0))

    if (size_bytes or 0) <= max_broadcast_bytes:
        hits = _explode_ngrams(words, widths).join(broadcast(shapes), "anchor_hash")
        matches = _extract_windows(hits, id_col).join(
            broadcast(needles), "needle", "left_semi"
        )
    else:
        # The merge hints stop Spark from broadcasting a side based on its pre-explode size estimate.
        vocabulary = _explode_ngrams(
            repartition_by_key(words.select("word").distinct(), "word"), widths
        )
        word_shapes = vocabulary.join(shapes.hint("merge"), "anchor_hash")
        hits = inner_join(words, word_shapes.hint("merge"), ["word"])
        matches = semi_join(_extract_windows(hits, id_col), needles, ["needle"])
    return matches.distinct()


def _mask_non_letters(text: Column | str) -> Column:
    """Replace each non-letter character with a space, preserving the length."""
    return regexp_replace(text, r"\P{L}", " ")


def _extract_anchor(needle_col: str) -> Column:
    """Return the prefix of the needle's longest word, at the largest anchor width that fits."""
    words_with_size = transform(
        split(_mask_non_letters(needle_col), " "),
        lambda word: struct(length(word).alias("size"), word.alias("word")),
    )
    prefix_regex = "|".join(f".{{{width}}}" for width in _ANCHOR_WIDTHS)
    return regexp_extract(array_max(words_with_size)["word"], prefix_regex, 0)


def _get_anchor_shapes(anchored: DataFrame, wildcards: bool) -> DataFrame:
    """Return the distinct anchors and shapes. ``lead`` is the anchor's offset in the needle."""
    wildcard_positions = F.filter(
        sequence(lit(1), length("needle")),
        lambda position: lit(wildcards)
        & (substring("needle", position, 1) == WILDCARD),
    )
    return anchored.select(
        xxhash64("anchor").alias("anchor_hash"),
        (F.position("anchor", "needle") - 1).alias("lead"),
        length("needle").alias("size"),
        wildcard_positions.alias("masked"),
    ).distinct()


def _explode_words(
    df: DataFrame, id_col: str, text_columns: Sequence[str]
) -> DataFrame:
    """Explode each case-folded ``text`` into one row per ``word``, with its offset in ``ahead``."""
    normalized = df.select(
        id_col, *[fold_case(name).alias(name) for name in text_columns]
    )
    first_col, *other_cols = text_columns
    other_texts = [
        when(contains(first_col, name), None).otherwise(col(name))
        for name in other_cols
    ]
    return (
        normalized.select(id_col, explode(array(first_col, *other_texts)).alias("text"))
        .withColumn("spaced", _mask_non_letters("text"))
        .select("*", posexplode(split("spaced", " ")).alias("index", "word"))
        .selectExpr(
            id_col,
            "text",
            "word",
            "length(substring_index(spaced, ' ', index + 1)) - length(word) AS ahead",
        )
    )


def _explode_ngrams(words: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each ``word`` into n-grams of the given widths, adding their ``start`` and hash."""
    return (
        words.withColumn("width", explode(lit(widths).cast("array<int>")))
        .filter("width <= length(word)")
        .selectExpr("*", "explode(sequence(1, length(word) - width + 1)) AS start")
        .selectExpr("*", "xxhash64(substring(word, start, width)) AS anchor_hash")
    )


def _extract_windows(hits: DataFrame, id_col: str) -> DataFrame:
    """Extract the text window for each anchor hit as ``needle``, masking its wildcard positions.

    A window with a line feed at a wildcard becomes the empty needle, which every text contains.
    """

    def mask_position(window: Column, position: Column) -> Column:
        masked = overlay(window, lit(WILDCARD), position)
        return when(substring(window, position, 1) != "\n", masked)

    window = aggregate(
        "masked", expr("substring(text, ahead + start - lead, size)"), mask_position
    )
    in_bounds_hits = hits.filter(
        "ahead + start - lead BETWEEN 1 AND length(text) - size + 1"
    )
    return in_bounds_hits.select(coalesce(window, lit("")).alias("needle"), id_col)
