"""Text column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract a text's words in order, delimited by ASCII whitespace by default."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal that is typed ``array<string>`` even when empty."""
    return array(*map(lit, values)).cast("array<string>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    A named column gives no such guarantee: Spark may inline it into a filter or a higher-order
    array function, which would re-split the text for every word.
    """
    return transform(array(value), body)[0]
