"""Tests for suffix-array deduplication against brute-force substring counting."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rolemirror.llm import queries
from rolemirror.llm.interval_tree import common_prefix_length, iter_lcp_intervals
from rolemirror.llm.repeats import RepeatedBytes, RepeatedWords
from rolemirror.llm.segments import MULTIPLE_VALUES, Segmentation, Segments
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset


def removed(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, size in bytes, duplicate spans and bytes left after removing them."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]

    hash_counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def find_maximal_repeats(
    texts: list[tuple[int, bytes]], min_length: int
) -> dict[bytes, list[tuple]]:
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in texts:
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = (
                    text[start - 1 : start] or object(),
                    text[end : end + 1] or object(),
                )
                occurrences_by_substring[text[start:end]].append(
                    ((doc_id, start), *context)
                )
    return {
        substring: [position for position, *_ in occurrences]
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (1, 2)
        )
    }


def shared(rows: list[tuple], min_length: int) -> dict[tuple, tuple]:
    """Return spans, group count and largest group size per row sharing a passage of at least `min_length` words."""
    tokenized_rows = [(row, split_words(ascii_lower(row[1]))) for row in rows]
    occurrences_by_hash = defaultdict(list)
    for row, words in tokenized_rows:
        for start in range(len(words) - min_length + 1):
            prev_word = words[start - 1] if start else object()
            occurrences_by_hash[hash(tuple(words[start : start + min_length]))].append(
                (row, start, prev_word)
            )
    shared_masks = {row: bytearray(len(words)) for row, words in tokenized_rows}
    group_sizes = defaultdict(dict)
    for occurrences in occurrences_by_hash.values():
        if len({row for row, _, _ in occurrences}) > 1:
            is_left_diverse = len({prev_word for _, _, prev_word in occurrences}) > 1
            for row, start, _ in occurrences:
                shared_masks[row][start : start + min_length] = b"\1" * min_length
                if is_left_diverse:
                    group_sizes[row][start] = len(occurrences)
    return {
        row: (
            tuple(match.span() for match in re.finditer(b"\1+", shared_masks[row])),
            len(sizes),
            max(sizes.values()),
        )
        for row, sizes in group_sizes.items()
    }


def collect_shared_spans(df) -> Counter:
    rows = df.collect()
    return to_multiset(
        (r.doc_id, tuple(map(tuple, r.spans)), r.n_groups, r.largest_group)
        for r in rows
    )


def collect_dedup_results(df) -> Counter:
    rows = df.collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@given(st.text("ab\0", min_size=1, max_size=30).map(str.encode))
def test_lcp_interval_scan_finds_maximal_repeats(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    adjacent_suffixes = [(text[a:], text[b:]) for a, b in pairwise(suffix_array)]
    lcp_array = [common_prefix_length(*pair) for pair in adjacent_suffixes]
    assert lcp_array == [len(os.path.commonprefix(pair)) for pair in adjacent_suffixes]
    left_symbols = [
        text[start - 1] if start else MULTIPLE_VALUES for start in suffix_array
    ]
    actual = {
        text[suffix_array[first] :][:length]: sorted(
            (0, start) for start in suffix_array[first : last + 1]
        )
        for length, first, last, is_left_diverse in iter_lcp_intervals(
            lcp_array, left_symbols, 2
        )
        if is_left_diverse
    }
    assert actual == find_maximal_repeats([(0, text)], 2)


@pytest.mark.parametrize(("length", "bucket_limit"), [(1, 8192), (9, 8192), (12, 2)])
def test_byte_spans_and_groups_match_reference(spark, rng, length, bucket_limit):
    passage = generate_text(rng, 12)
    texts = [None, "", "a" * 60, "abc" * 20, "é😀" * 9, passage, passage]
    texts += ["".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 2)} {apply_random_edits(rng, passage, 1)} {generate_text(rng, 2)}"
        for _ in range(30)
    ]
    rows = [*enumerate(texts), (8, texts[8]), (8, texts[9]), (None, texts[-1])]
    repeats = RepeatedBytes(make_documents(spark, rows), length, bucket_limit)
    assert collect_dedup_results(repeats.removed()) == to_multiset(
        removed(rows, length)
    )

    groups = find_maximal_repeats(
        [(row, (row[1] or "").encode()) for row in rows], length
    )
    assert to_multiset(repeats.groups()) == to_multiset(
        (
            sha256(substring).hexdigest(),
            len(substring),
            len(positions),
            len(dict(positions)),
            row[0],
            start,
        )
        for substring, positions in groups.items()
        for row, start in positions
    )


@pytest.mark.parametrize(("length", "bucket_limit"), [(5, 8192), (8, 2)])
def test_word_spans_and_groups_match_reference(spark, rng, length, bucket_limit):
    passage = generate_text(rng, 20)
    unshared_passage = generate_text(rng, 12)
    texts = [
        None,
        "",
        "a " * 40,
        "x y " * 20,
        f"{unshared_passage} and {unshared_passage}",
        passage.replace("a", "A"),
    ]
    texts += [passage.replace(" ", "\n  ")]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(20)]
    texts += [
        f"{generate_text(rng, 2)} {apply_random_edits(rng, passage, 1)} {generate_text(rng, 2)}"
        for _ in range(30)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (8, texts[9]), (None, texts[-1])]
    repeats = RepeatedWords(make_documents(spark, rows), length, bucket_limit)
    expected = shared(rows, length)
    assert collect_shared_spans(repeats.shared()) == to_multiset(
        (i, *summary) for (i, _), summary in expected.items()
    )
    assert {5, 6} <= {i for i, _ in expected} and not {3, 4} & {i for i, _ in expected}

    groups = find_maximal_repeats(
        [(row, tuple(split_words(ascii_lower(row[1])))) for row in rows], length
    )
    assert to_multiset(repeats.groups().drop("sha256")) == to_multiset(
        (len(words), len(positions), len(dict(positions)), row[0], start)
        for words, positions in groups.items()
        for row, start in positions
    )


def test_shared_passage_below_byte_threshold_is_flagged_but_not_removed(
    spark, rng, tmp_path
):
    at_word_threshold, below_word_threshold = (
        " ".join(rng.choices("abcdefgh", k=n_words)) for n_words in (51, 50)
    )
    texts = [
        f"own{i} {passage} end{i}"
        for i, passage in enumerate(
            [at_word_threshold] * 3 + [below_word_threshold] * 2
        )
    ]
    docs = make_documents(spark, enumerate(texts)).select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert to_multiset(
        result_df.drop("n_bytes", "n_spans", "kept_sha256")
    ) == to_multiset(
        (i, 0, True, 1, 3, 51, 51) if i < 3 else (i, 0, False, 0, 0, 0, 0)
        for i in range(5)
    )


@pytest.mark.parametrize(
    "period", [b"-", b"0,", b"0123456", b"a line that is repeated\n"]
)
def test_periodic_text_has_bounded_total_and_distinct_segment_counts(period):
    symbols = np.frombuffer((period * 100_000)[:100_000], np.uint8)
    full_segment = Segments(
        symbols,
        *np.array([[0], [len(symbols) - 399], [MULTIPLE_VALUES], [MULTIPLE_VALUES]]),
    )
    segmentation = Segmentation(full_segment, 400, 100)
    assert len(segmentation.anchors) < 350 and len(set(segmentation.digests())) <= 3
    assert segmentation.parts.n_suffixes.sum() == len(symbols) - 399


def test_megabyte_sized_periodic_texts(spark):
    rows = [(1, "-" * 4_000_000), (2, "0," * 2_000_000 + "end"), (3, "0 " * 500_000)]
    docs = make_documents(spark, [*rows, (4, "0 " * 51)])
    assert collect_dedup_results(
        RepeatedBytes(docs).removed().filter("doc_id < 4")
    ) == to_multiset(
        (i, len(text), ((0, len(text.removesuffix("end"))),), b"end" * (i == 2))
        for i, text in rows
    )
    assert collect_shared_spans(RepeatedWords(docs).shared()) == to_multiset(
        [(3, ((0, 500_000),), 499_950, 499_951), (4, ((0, 51),), 1, 499_951)]
    )


def test_frequently_repeated_passage_and_long_texts(spark, rng):
    passage = generate_text(rng, 90)
    long_text = generate_text(rng, 40_000)
    texts = [
        f"{generate_text(rng, 70)} {passage} {generate_text(rng, 70)}"
        for _ in range(150)
    ]
    texts += [
        long_text,
        long_text[1000:150_000],
        "x" * 399,
        "y" * 400,
        "z" * 401,
        "-" * 70_000,
    ]
    rows = list(enumerate(texts))
    repeats = RepeatedBytes(make_documents(spark, rows), bucket_limit=10)
    assert collect_dedup_results(repeats.removed()) == to_multiset(removed(rows, 400))


def test_empty_input(spark):
    repeats = RepeatedBytes(make_documents(spark, []))
    assert repeats.removed().count() == repeats.groups().count() == 0
    assert RepeatedWords(make_documents(spark, [])).shared().count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    shared_passages, expected = shared(rows, 51), []
    for row, (doc_id, n_bytes, byte_spans, remaining_bytes) in zip(
        rows, removed(rows, 400)
    ):
        dedup_summary = (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(byte_spans),
            sha256(remaining_bytes).hexdigest(),
        )
        word_spans, *group_stats = shared_passages.get(row, ((), 0, 0))
        lengths = [end - start for start, end in word_spans]
        expected.append(
            (
                *dedup_summary,
                bool(word_spans),
                *group_stats,
                sum(lengths),
                max(lengths, default=0),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, str(sample))) == to_multiset(
        expected
    )
