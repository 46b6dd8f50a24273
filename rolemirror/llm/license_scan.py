"""License detection with a positional index of rare words, using only built-in Spark functions.

1. Weight every template word by its inverse document frequency (IDF) in the corpus.
2. Index each template by its few highest-IDF required words, along with their offsets.
3. Look up each file's words in the index. A hit at position ``p`` with offset ``o`` votes for a
   template start at ``p - o``; only candidates supported by all of a template's postings are kept.
4. Verify the candidates against the key phrases and score them by the share of IDF matched.

Only required words are indexed, so the index introduces no false negatives. Full texts are never
shuffled, and broadcast data is bounded by the size of the templates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_repeat,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rolemirror.llm.columns import ascii_lower, select_id_and_text, string_array, words
from rolemirror.llm.license_templates import TEMPLATES, LicenseTemplate
from rolemirror.llm.phases import checkpoint_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 100_000

_POSTINGS_PER_TEMPLATE = 3
_FILE_KEY_COLUMNS = ("doc_id", "text_hash", "n_words")
# Words are never empty, so the empty string is a safe sentinel for counting all documents.
_MATCH_ALL_KEY = ""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and license ``matches``, sorted by position.

    Each match contains the zero-based word position of its first key phrase (``start``), the
    ``template`` index, the template's ``label``, and a ``score`` in (0, 1]: the IDF-weighted share
    of template words found at their expected positions. ASCII case and punctuation are ignored.

    Text is never truncated, and null text is treated as empty. Rows are deduplicated by ID and
    text, with a null ID treated like any other. Empty input yields no rows.
    """
    files = select_id_and_text(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        words(ascii_lower(col("text")), WORD_PATTERN).alias("words"),
    )
    template_words = checkpoint_rows(
        _compute_template_idf(files, templates), "template-words"
    )
    tokens = sort_array(collect_list(struct("offset", "word", "is_key", "idf")))
    template_lookup = template_words.groupBy("template", "label").agg(
        tokens.alias("slots"),
        F.min(when(col("is_key"), col("offset"))).alias("key_offset"),
    )
    alignments = _find_alignments(files, _postings(template_words))
    alignments = alignments.join(broadcast(template_lookup), "template", "left")
    return (
        alignments.groupBy(*_FILE_KEY_COLUMNS)
        .agg(_aggregate_verified_matches().alias("matches"))
        .drop("text_hash")
    )


def _parse_template(template: LicenseTemplate) -> list[tuple[str, bool]]:
    """Tokenize a template into ``(word, is_key)`` pairs, flagging the words in key phrases."""
    segments = re.split(r"[\[\]]", template.text.encode().lower().decode())
    tokens = [
        (word, i % 2 == 1)
        for i, segment in enumerate(segments)
        for word in re.findall(WORD_PATTERN, segment)
    ]
    if not any(is_key for _, is_key in tokens):
        raise ValueError(f"the template of {template.label} has no key phrase")
    return tokens


def _build_template_words(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame with one row per word of each template."""

    def to_struct(template: LicenseTemplate) -> Column:
        template_words, is_key = zip(*_parse_template(template))
        tokens = arrays_zip(
            string_array(template_words).alias("word"), lit([*is_key]).alias("is_key")
        )
        return struct(lit(template.label).alias("label"), tokens.alias("slots"))

    exploded_templates = posexplode(array(*map(to_struct, templates))).alias(
        "template", "wording"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(exploded_templates)
        .select("*", posexplode("wording.slots").alias("offset", "slot"))
        .withColumn("length", size("wording.slots"))
        .select("template", "wording.label", "length", "offset", "slot.*")
    )


def _compute_template_idf(
    files: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the template words with their smoothed ``idf``, computed over all files."""
    all_words = [
        word for template in templates for word, _ in _parse_template(template)
    ]
    if not 0 < len(all_words) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    matched_words = array_intersect("words", string_array(sorted(set(all_words))))
    doc_freqs = files.select(
        explode(array_append(matched_words, _MATCH_ALL_KEY)).alias("word")
    )
    doc_freqs = doc_freqs.groupBy("word").count()
    template_words = (
        _build_template_words(files.sparkSession, templates)
        .join(doc_freqs, "word", "full")
        .fillna(0)
    )
    n_documents = F.max("count").over(Window.partitionBy())
    idf = 1 + log((n_documents + 1) / (col("count") + 1))
    return (
        template_words.withColumn("idf", idf)
        .filter(col("word") != _MATCH_ALL_KEY)
        .drop("count")
    )


def _postings(template_words: DataFrame) -> DataFrame:
    """Index each template's rarest required words, each with a ``vote`` bit in ``all_votes``."""
    template_window = Window.partitionBy("template")
    rank = row_number().over(template_window.orderBy(desc("idf"), "offset"))
    return (
        template_words.filter("is_key")
        .withColumn("rank", rank)
        .filter(col("rank") <= _POSTINGS_PER_TEMPLATE)
        .selectExpr(
            "word", "template", "offset", "length", "shiftleft(1, rank) AS vote"
        )
        .withColumn("all_votes", bit_or("vote").over(template_window))
    )


def _find_alignments(files: DataFrame, postings: DataFrame) -> DataFrame:
    """Find positions where all of a template's postings match, with the file's words in that span.

    Every file also gets one row with a null template, so files without a match are retained.
    """
    tokens = files.withColumn("n_words", size("words").cast("long")).select(
        "*",
        posexplode_outer(array_append("words", _MATCH_ALL_KEY)).alias("place", "word"),
    )
    hits = tokens.join(broadcast(postings), "word", "left").filter(
        isnotnull("template") | (col("word") == _MATCH_ALL_KEY)
    )
    start = col("place") - col("offset")
    # A template with optional leading words may start before the file does, so left-pad the span.
    left_padding = greatest(-start, lit(0))
    context = concat(
        array_repeat(lit(""), left_padding),
        F.slice("words", start + left_padding + 1, col("length") - left_padding),
    )
    return (
        hits.groupBy(
            *_FILE_KEY_COLUMNS,
            "template",
            start.alias("origin"),
            context.alias("context"),
        )
        .agg((bit_or("vote") == F.max("all_votes")).alias("is_agreed"))
        .filter("is_agreed OR template IS NULL")
    )


def _aggregate_verified_matches() -> Column:
    """Build an aggregate that scores and collects the alignments whose key phrases all match."""

    def sum_idf(tokens: Column) -> Column:
        return aggregate(tokens, lit(0.0), lambda acc, token: acc + token["idf"])

    def is_mismatch(token: Column) -> Column:
        return ~get("context", token["offset"]).eqNullSafe(token["word"])

    mismatches = F.filter("slots", is_mismatch)
    match = struct(
        (col("origin") + col("key_offset")).cast("long").alias("start"),
        "template",
        "label",
        (1 - sum_idf(mismatches) / sum_idf(col("slots"))).alias("score"),
    )
    has_key_phrases = ~exists(mismatches, lambda token: token["is_key"])
    return sort_array(collect_list(when(has_key_phrases, match)))
