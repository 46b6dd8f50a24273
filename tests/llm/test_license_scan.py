"""Test the positional license index against brute-force template matching at every word."""

from __future__ import annotations

import re

import pytest

from rolemirror.llm import queries
from rolemirror.llm.license_scan import scan_licenses
from rolemirror.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_final_plan


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_template_matches(
    text: str | None, templates=TEMPLATES
) -> list[tuple[int, int]]:
    """Return (first key phrase position, template index) wherever all key phrases match."""
    words, matches = tokenize(text), []
    for template_id, template in enumerate(templates):
        template_text = template.text[template.text.index("[") :]
        phrases = [
            (len(tokenize(template_text[: match.start()])), tokenize(match[0]))
            for match in re.finditer(r"\[.*?\]", template_text)
        ]
        for start in (i for i, word in enumerate(words) if word == phrases[0][1][0]):
            if all(
                words[start + offset : start + offset + len(phrase)] == phrase
                for offset, phrase in phrases
            ):
                matches.append((start, template_id))
    return sorted(matches)


def test_finds_all_matches(spark, rng):
    license_texts = [re.sub(r"[\[\]]", "", template.text) for template in TEMPLATES]

    def corrupt_text(license_text: str) -> str:
        return " ".join(
            word if rng.random() < 0.9 else "other" for word in license_text.split()
        )

    texts = [
        None,
        "",
        "...",
        "MIT License",
        "cc cc by by CC-BY",
        "all rights reservedé",
        *license_texts,
    ]
    texts += [
        " ".join(map(corrupt_text, rng.sample(license_texts, 3))) for _ in range(60)
    ]
    texts += [f"{generate_text(rng, 100_000)} ALL\nRIGHTS, reserved"]
    rows = (
        scan_licenses(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.n_words == len(tokenize(text))
        assert [
            (match.start, match.template) for match in row.matches
        ] == find_template_matches(text)
        assert all(0 < match.score <= 1 for match in row.matches)


def test_missing_rare_word_lowers_score_more_than_common_word(spark):
    texts = [f"{prefix} key phrase" for prefix in ("common rare", "x rare", "common x")]
    docs = make_documents(
        spark, enumerate([*texts, "common rare key", *["common"] * 20])
    )
    result = scan_licenses(
        docs, [LicenseTemplate("own", "common rare [key phrase]")]
    ).orderBy("doc_id")
    full_match, without_common, without_rare, without_key = (
        row.matches for row in result.take(4)
    )
    assert 1 == full_match[0].score > without_common[0].score > without_rare[0].score
    assert without_key == []


def test_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "other"), (None, "cc by")]
    result = scan_licenses(make_documents(spark, rows)).collect()
    summary = [(row.doc_id, row.n_words, len(row.matches)) for row in result]
    assert sorted(summary, key=str) == [(1, 1, 0), (1, 2, 1), (None, 2, 1)]
    assert scan_licenses(make_documents(spark, [])).count() == 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("own", "nothing is mandatory")]
        )


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample):
    result = queries.license_labels(spark, str(sample))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_final_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        row, matches = rows_by_id[doc_id], find_template_matches(text)
        base_matches = [
            (start, template_id) for start, template_id in matches if template_id < 3
        ]
        starts = [start for start, _ in base_matches] or [None]
        assert (row.n_base, row.first_word, row.last_word) == (
            len(base_matches),
            starts[0],
            starts[-1],
        )
        for labels, expected in (
            (row.base_labels, base_matches),
            (row.labels, matches),
        ):
            assert labels == ",".join(
                sorted({TEMPLATES[template_id].label for _, template_id in expected})
            )
        assert (row.score > 0) == bool(matches)
