"""Compare dynamic itemset counting and collocation scores with brute-force n-gram counts."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest

from rolemirror.llm import phrase_counting, queries
from rolemirror.llm.collocations import select_top_collocations, score_collocations
from rolemirror.llm.phrase_counting import (
    PhraseCountConfig,
    PhraseCounts,
    count_phrases,
)
from rolemirror.runtime.session import session_settings
from rolemirror.runtime.workspace import get_shared_folder
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, create_df


def count_ngrams(rows: list[tuple], max_words: int = 5) -> Counter:
    """Count n-grams per language. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    return counts


def collocations(
    counts: Counter, min_count: int, per_language: int, percent: int = 100
) -> list:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= percent * counts[lang, words[start:end]]
    }
    scored = {}
    for lang, words in candidates.keys() - subsumed:
        count, n_words = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * n_words // (split[0] * split[1])
        )
        row = (
            " ".join(words),
            count,
            left,
            right,
            n_words,
            1000 * count * n_words // (left * right),
        )
        scored.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, rows in scored.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[-1], -r[1], r[0].encode())), 1
        )
        if rank <= per_language
    ]


@pytest.mark.parametrize(
    "counting",
    [
        PhraseCountConfig(4),
        PhraseCountConfig(4, n_shards=2, filter_bytes=0),
        PhraseCountConfig(2, max_words=3, n_shards=1),
    ],
    ids=["plain", "full filter", "one shard"],
)
def test_counts_and_collocations_are_exact(spark, rng, monkeypatch, counting):
    fragments = [
        *"ab  \t",
        " ",
        "A ",
        "É",
        "é ",
        "😀 ",
        "\xa0",
        "\0",
        "c d ",
        ". ",
        "\r",
        "\v",
        ";",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(60)]
    texts += [
        None,
        "",
        " .",
        "no no no no no no no no no",
        *[generate_text(rng, 12)] * 16,
    ]
    rows = [
        (i, text, rng.choice(["en", "EN", "und", None])) for i, text in enumerate(texts)
    ]
    rows += [rows[0], (None, generate_text(rng, 40_000), "")]
    monkeypatch.setattr(phrase_counting, "_BLOCK_BYTES", 1000)
    result = count_phrases(make_documents(spark, rows, ", lang"), counting)

    counts = count_ngrams(rows, counting.max_words)
    min_count = counting.min_count
    assert to_multiset(result.languages) == to_multiset(
        (lang, n) for (lang, ngram), n in counts.items() if not ngram
    )
    assert to_multiset(result.phrases) == to_multiset(
        (lang, " ".join(ngram), n)
        for (lang, ngram), n in counts.items()
        if ngram and n >= min_count
    )
    for percent, per_language in ((100, 10_000), (60, 7)):
        top_df = select_top_collocations(
            score_collocations(result, percent), per_language
        )
        top_df = top_df.select("lang", "rank", *top_df.drop("lang", "rank").columns)
        assert to_multiset(top_df) == to_multiset(
            collocations(counts, min_count, per_language, percent)
        )


def test_ngram_lengths_share_scans_and_temp_files_are_removed(spark):
    docs = make_documents(
        spark, [(i, "a b c d e", "en") for i in range(60)], ", lang"
    ).repartition(3)
    result = count_phrases(docs, PhraseCountConfig(10, n_shards=3))
    # Each n-gram length starts one scan after the previous one; sequential counting takes 15 scans.
    assert result.n_scans == 4 + 3
    assert to_multiset(result.phrases, "count") == {(60,): 15}
    assert not list(Path(get_shared_folder(spark)).glob("*/temporary-*"))


def test_scores_stay_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    n_words = 10**15 + 9
    rows = [("en", "x y", count), ("en", "x", left), ("en", "y", right)]
    phrases = create_df(spark, "lang, phrase, count bigint", rows)
    languages = create_df(spark, "lang, n_words bigint", [("en", n_words)])
    scored = score_collocations(PhraseCounts(phrases, languages, n_scans=0))
    assert to_multiset(scored, "score") == to_multiset(
        [(1000 * count * n_words // (left * right),)]
    )


def test_multistage_top_k_matches_full_sort_per_language(spark, rng, monkeypatch):
    langs = rng.choices(["en", "de", "xx"], [300, 30, 1], k=2000)
    rows = [
        (lang, f"p {i}", rng.randrange(3), rng.randrange(9))
        for i, lang in enumerate(langs)
    ]
    scored = create_df(
        spark, "lang, phrase, count bigint, score bigint", rows
    ).repartition(12)
    monkeypatch.setattr("rolemirror.llm.collocations._FAN_IN", 3)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        top_df = select_top_collocations(scored, 20)
    rows.sort(key=lambda row: (-row[3], -row[2], row[1]))
    assert to_multiset(top_df) == to_multiset(
        (*row, rank)
        for lang in set(langs)
        for rank, row in enumerate(
            [row for row in rows if row[0] == lang][:20], start=1
        )
    )


def test_empty_input(spark):
    assert (
        score_collocations(count_phrases(make_documents(spark, [], ", lang"))).count()
        == 0
    )


def test_sample_corpus_matches_reference(spark, sample):
    counts = count_ngrams(
        read_sample_rows(sample, "documents", "doc_id", "text", "lang")
    )
    expected = collocations(counts, 100, 2000)
    assert expected and to_multiset(
        queries.top_collocations(spark, str(sample))
    ) == to_multiset(expected)
