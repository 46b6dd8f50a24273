"""Column expressions for normalizing and comparing codes and free text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Maps accented lowercase Latin letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def strip_white_space(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def loosened(text: Column | str) -> Column:
    """Trim and lowercase text for comparing manually entered values."""
    return lower(trim(text))


def fold_case(text: Column | str) -> Column:
    """Lowercase each character independently, preserving lengths and substring matches.

    ``lower`` alone expands a dotted capital I into two characters, and lowercases sigma differently
    depending on its position in the word.
    """
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return replace(lowered, lit("ς"), lit("σ"))


def remove_suffix(text: Column | str, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present."""
    return regexp_replace(text, re.escape(suffix) + r"\z", "")


def pad_code(code: Column, width: int) -> Column:
    """Zero-pad a numeric code to ``width``. Non-numeric and longer codes are unchanged."""
    is_numeric = code.rlike(rf"\A[0-9]{{1,{width}}}\z")
    return when(is_numeric, lpad(code, width, "0")).otherwise(code)


def concat_or_null(separator: str, first: Column | str, second: Column | str) -> Column:
    """Concatenate two values. Unlike ``concat_ws``, return null if either is null."""
    return concat(first, lit(separator), second)


def any_matches(
    columns: Sequence[str], regex: str, case_sensitive: bool = False
) -> Column:
    """Test whether any of the columns contains a match for ``regex``. Nulls never match."""
    pattern = regex if case_sensitive else f"(?iu){regex}"
    has_match = reduce(or_, (col(name).rlike(pattern) for name in columns), lit(False))
    return coalesce(has_match, lit(False))


def normalize_letters(text: Column | str) -> Column:
    """Lowercase text and strip accents and non-letters; return null if no letters remain."""
    letters = regexp_replace(fold_case(text), r"\P{L}+", "")
    unaccented = translate(
        letters, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    # ``translate`` is slow, so skip it for ASCII text (one byte per letter), which has no accents.
    return when(octet_length(letters) > length(letters), unaccented).when(
        letters != "", letters
    )
