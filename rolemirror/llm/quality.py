"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The metrics follow the filters of Rae et al., "Scaling Language Models" (2021). The rules need no
shuffle or UDF and run in one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rolemirror.llm.columns import WORD_PATTERN, let, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was with on as by be this are at from or have not
    der die und den von das zu sich mit des auf für nicht im ist dem ein eine als
    de la le et les en un du que une est pour qui dans par au sur pas avec
    el y los las se con del por no una es para al su
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_START = r"\A\s*[-*•‣◦▪]"
_ELLIPSIS_END = r"(?:\.\.\.|…)\s*+\z"
_PUNCTUATION = r"""[.,;:!?"'()]"""
_WORD_WITHOUT_LETTER = r" [^ \p{L}]++(?![^ ])"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the ``count`` metric, or on its ratio to the ``per`` metric.

    A ratio with a zero denominator is treated as 0.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a ``compute_text_metrics`` struct violates this rule."""
        value = metrics[self.count]
        if self.per is not None:
            value = coalesce(try_divide(value, metrics[self.per]), lit(0))
        too_low = lit(False) if self.least is None else value < self.least
        too_high = lit(False) if self.most is None else value > self.most
        return too_low | too_high


RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("letters", "n_letter_words", per="n_words", least=0.8),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.06),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``broken_rules`` and ``kept`` flag.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text is
    treated as empty, long text is never truncated, and empty input returns no rows.
    """
    result = _evaluate_rules(text_or_empty(), rules, stop_words)
    return docs.select("doc_id", inline_outer(array(result))).select(
        "doc_id", "counts.*", "broken_rules", (size("broken_rules") == 0).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return docs.filter(
        size(_evaluate_rules(text_or_empty(), rules, stop_words)["broken_rules"]) == 0
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        )
        violations = array_compact(rule_names.cast("array<string>"))
        return struct(metrics.alias("counts"), violations.alias("broken_rules"))

    return let(compute_text_metrics(text, stop_words), apply_rules)


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of all metrics available to rules. Lines without words are ignored."""

    def compute_metrics(parts: Column) -> Column:
        normalized = parts["spaced"]
        tokens = parts["words"]
        lines = parts["lines"]
        cleaned_words = split(regexp_replace(lower(normalized), _PUNCTUATION, ""), " ")
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(replace(normalized, lit(" "))),
            "n_symbols": regexp_count(normalized, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(normalized, lit(r"\p{Lu}")),
            "n_letter_words": size(tokens)
            - regexp_count(normalized, lit(_WORD_WITHOUT_LETTER)),
            "n_stop_words": size(
                F.filter(cleaned_words, lambda word: word.isin(*stop_words))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_START))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_END))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def split_text(normalized: Column) -> Column:
        tokens = array_remove(split(normalized, " "), "")
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(
            normalized.alias("spaced"), tokens.alias("words"), lines.alias("lines")
        )

    # Normalize whitespace so that a plain space precedes every word and splitting needs no regex.
    return let(
        let(concat(lit(" "), regexp_replace(text, r"[\t-\r]", " ")), split_text),
        compute_metrics,
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements whose ``key`` is not unique. Sorting must make equal keys adjacent."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)


def _count_words_in_repeated_windows(tokens: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted as longs with a hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are then sorted by their text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [tokens[position + offset] for offset in range(ngram_size)]

    def encode_ngram(_word: Column, position: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(position)), 32).bitwiseOR(position)

    def decode_ngram(encoded: Column) -> Column:
        position = encoded.bitwiseAND((1 << 32) - 1)
        positions = sequence(position, position + (ngram_size - 1))
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"),
            positions.alias("places"),
        )

    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (ngram_size - 1), lit(0)))
    candidates = _find_duplicates_by_key(
        transform(start_tokens, encode_ngram), lambda n: shiftright(n, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    return size(array_distinct(flatten(duplicates["places"])))
