"""Tests for quality rules against a Python reference, low-quality examples and human labels."""

from __future__ import annotations

from collections import Counter

from rolemirror.llm import queries
from rolemirror.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpora import (
    make_documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset, get_final_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark, rng):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a a a a",
        "a b c a b c",
        "x\nx\n \n \nx\r\nx",
        "😀\xa0é #<>",
    ]
    texts += [" ".join(rng.choices("abc\n", k=40)) for _ in range(20)] + [
        generate_text(rng, 100_000)
    ]
    rows = [*enumerate(texts), (4, "a a a a"), (None, "no id")]
    result_df = assess_quality(make_documents(spark, rows))
    assert to_multiset(result_df, *COUNT_COLUMNS) == Counter(
        (doc_id, *counts(text)) for doc_id, text in rows
    )


def test_each_low_quality_text_fails_only_its_rule(spark, rng):
    def generate_lines(template: str) -> str:
        return "\n".join(template.format(generate_text(rng, 12)) for _ in range(10))

    clean_text = generate_text(rng, 120)
    failing_text_by_rule = {
        "length": generate_text(rng, 49),
        "word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in clean_text.split()
        ),
        "symbols": clean_text.replace("a", "a#"),
        "letters": clean_text + " " + " ".join(map(str, range(1000, 1040))),
        "capitals": clean_text.upper(),
        "stop_words": " ".join(word + "x" for word in clean_text.split()),
        "repeated_words": f"{clean_text} {clean_text}",
        "repeated_lines": "\nmenu\nmenu\n".join(
            generate_text(rng, 40) for _ in range(4)
        ),
        "bullet_lines": generate_lines("- {}"),
        "ellipsis_lines": generate_lines("{}..."),
    }
    docs = make_documents(
        spark, enumerate([clean_text, *failing_text_by_rule.values()])
    )
    verdicts = assess_quality(docs).orderBy("doc_id").collect()
    assert [row.broken_rules for row in verdicts] == [
        [],
        *([name] for name in failing_text_by_rule),
    ]
    assert [row.doc_id for row in verdicts if row.kept] == [0]
    assert filter_by_quality(docs).collect() == docs.filter("doc_id = 0").collect()


def test_bounds_are_inclusive_and_zero_denominator_gives_zero(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", most=0.5)]
    docs = make_documents(spark, [(0, "a #"), (1, "# #"), (2, None)])
    assert to_multiset(filter_by_quality(docs, rules), "doc_id") == to_multiset(
        [(0,), (2,)]
    )


def test_empty_input(spark):
    assert assess_quality(make_documents(spark, [])).count() == 0


def test_plan_has_no_shuffle_or_python_udf(spark, sample):
    plan = get_final_plan(
        assess_quality(spark.read.parquet(str(sample / "documents.parquet")))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_sample_corpus_matches_reference_and_labels(spark, sample):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(sample)).collect()
    }
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        row = results_by_id[doc_id]
        assert tuple(row[name] for name in COUNT_COLUMNS) == (doc_id, *counts(text))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_sample_rows(sample, "labels", "doc_id", "quality")
    label_matches = [
        results_by_id[i].kept == quality
        for i, quality in labels
        if results_by_id[i].n_words >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
