"""Queries that run each operator on a full corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rolemirror.llm.collocations import select_top_collocations, score_collocations
from rolemirror.llm.corpus import read_documents, read_table, compute_sampling_weights
from rolemirror.llm.decontamination import find_leaks
from rolemirror.llm.jaccard_join import JaccardJoin
from rolemirror.llm.language_model import fit_language_model, score_documents
from rolemirror.llm.lexical_search import build_index, search
from rolemirror.llm.license_scan import scan_licenses
from rolemirror.llm.license_templates import FAMILY_TEMPLATES
from rolemirror.llm.phrase_counting import count_phrases
from rolemirror.llm.quality import assess_quality
from rolemirror.llm.repeats import RepeatedBytes, RepeatedWords
from rolemirror.llm.secret_scan import (
    EXAMPLE,
    GENERIC_DETECTORS,
    LIVE,
    SHARED,
    WEAK,
    scan_secrets,
)
from rolemirror.llm.token_shards import write_token_shards
from rolemirror.llm.tokenizer import Tokenizer
from rolemirror.llm.toxicity import fit_toxicity, score_toxicity
from rolemirror.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from rolemirror.runtime.workspace import new_folder_path

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's secrets by kind and verdict, and list ``spans`` as ``kind:start:end``.

    Each source is treated as an owner and each document as a repository. ``base_sha256`` hashes
    only the generic detectors' spans, so it is stable when a token format is added. Generic spans
    cover the full match, so the span of an assignment starts at the variable name.
    """
    findings_df = scan_secrets(
        read_documents(spark, sf_dir), owner="source", repository="doc_id"
    )
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def build_span(finding: Column) -> Column:
        is_generic = finding["kind"].isin(generic_kinds)
        start, end = (
            when(is_generic, finding[f"match_{bound}"]).otherwise(finding[bound])
            for bound in ("start", "end")
        )
        label = concat_ws(":", finding["kind"], start, end)
        return struct(start, finding["detector"], label.alias("label"))

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, build_span))["label"], ",")

    generic_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(generic_kinds)
    )
    return findings_df.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in generic_kinds),
        sha2(format_spans(generic_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in (LIVE, SHARED, EXAMPLE, WEAK)
        ),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its component at 75% Jaccard similarity."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth is ``held_out`` of training for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the amount of overlap."""
    return find_leaks(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and report, per document, bytes removed and a hash of the rest.

    ``shares_passage`` is true if more than 50 consecutive words also occur in another document,
    regardless of byte length. The columns after it describe those repeat groups; see
    ``Repeats.shared``.
    """
    docs = read_documents(spark, sf_dir)
    deduped_df = RepeatedBytes(docs).removed()
    summary_df = deduped_df.select(
        *("key", "doc_id", "n_bytes"),
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    span_lengths_expr = "transform(spans, span -> bigint(span.end - span.start))"
    return summary_df.join(
        RepeatedWords(docs).shared().drop("doc_id"), "key", "left"
    ).selectExpr(
        *summary_df.columns[1:],
        "spans IS NOT NULL AS shares_passage",
        "coalesce(n_groups, 0) AS n_shared_groups",
        "coalesce(largest_group, 0) AS largest_group",
        f"coalesce(aggregate({span_lengths_expr}, 0L, (sum, run) -> sum + run), 0) AS n_shared_words",
        f"coalesce(array_max({span_lengths_expr}), 0) AS longest_shared_run",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's key counts and verdict. ``base_failed`` means short or repetitive."""
    base_failed = arrays_overlap("broken_rules", lit(["length", "repeated_words"]))
    return assess_quality(read_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's learned topic, calibrated sampling probability and sampled flag."""
    return compute_sampling_weights(read_documents(spark, sf_dir)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled", "gap"
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to the shared folder as token shards and list the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    return write_token_shards(
        docs, new_folder_path(spark, "token-shards"), Tokenizer.load()
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching site rule or terms."""
    verdicts_df = classify_urls(read_table(spark, sf_dir, "pages"), SITE_RULES)
    return verdicts_df.withColumn("terms", array_join("terms", ","))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and best match ``score``.

    The ``base`` columns, ``first_word`` and ``last_word`` only cover license family name matches.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_TEMPLATES)
    )
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability. One seventh is ``held_out`` for evaluation.

    ``base_score`` is the unigram baseline and ``score`` comes from the full model.
    """
    docs = read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by lexical match."""
    index = build_index(read_documents(spark, sf_dir))
    return search(index, read_table(spark, sf_dir, "benchmark"))


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n``
    is the language's total word count.
    """
    scored_df = score_collocations(count_phrases(read_documents(spark, sf_dir)))
    return select_top_collocations(scored_df, 2000).selectExpr(
        *("lang", "bigint(rank) AS rank", "phrase"),
        *("count AS a", "left_count AS l", "right_count AS r", "n_words AS n", "score"),
    )
