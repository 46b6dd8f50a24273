"""Test containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import json
from itertools import groupby
from unicodedata import category

import pytest

from rolemirror.llm import queries
from rolemirror.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_final_plan, create_df

BENCHMARK_SCHEMA = "item_id bigint, text"
LEAK_COLUMNS = ("doc_id", "item_id", "containment")


def expected_leaks(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        runs = groupby((text or "").lower(), lambda char: category(char)[0] in "LMN")
        return ["".join(chars) for is_word, chars in runs if is_word]

    def get_shingles(words: list[str], *widths: int) -> set[tuple]:
        return {
            shingle
            for width in widths
            for shingle in zip(*(words[i:] for i in range(width)))
        }

    tokenized_items = [(item_id, tokenize(text)) for item_id, text in items]
    widths = {min(len(words), 5) for _, words in tokenized_items}
    shingled_items = [
        (item_id, get_shingles(words, min(len(words), 5)))
        for item_id, words in tokenized_items
    ]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(tokenize(text), *widths)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) >= 0.75 * len(item_shingles)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_finds_leaks_across_item_and_document_sizes(spark, rng, block_bytes):
    texts = [
        generate_text(rng, size) for size in (5, 6, 9, 14, 20, 21, 36, 37, 70, 150, 600)
    ]
    items = [
        *enumerate(texts),
        (90, texts[3]),
        (None, texts[4]),
        (91, None),
        (92, "too short"),
    ]
    doc_texts = [None, "", "too short", texts[0], texts[5].upper().replace(" ", " ,\n")]
    for text in texts:
        for n_edits in (0, 1, 2, 4, 8):
            padding = (generate_text(rng, rng.choice([0, 30, 3000])) for _ in range(2))
            doc_texts.append(
                f" {apply_random_edits(rng, text, min(n_edits, len(text) // 30))} ".join(
                    padding
                )
            )
    doc_texts.append(f"{generate_text(rng, 200_000)} {texts[2]}")
    docs = [*enumerate(doc_texts), (3, texts[0]), (None, texts[1])]

    search = ContainmentSearch(block_bytes=block_bytes)
    leaks = find_leaks(
        make_documents(spark, docs), create_df(spark, BENCHMARK_SCHEMA, items), search
    )
    expected = expected_leaks(docs, items)
    assert any(containment < 1 for *_, containment in expected)
    assert to_multiset(leaks, *LEAK_COLUMNS) == to_multiset(expected)


def test_short_items_require_full_match(spark):
    # The questions and documents are synthetic.
    items = [
        "Who built Ormel Bridge?",
        "who built ormel bridge",
        "Ormel",
        "∅ ⊆ ∅",
        " ",
        None,
    ]
    doc_texts = [
        "Who built Ormel Bridge?",
        "Asked twice: WHO built\nOrmel bridge, who built Ormel Bridge",
        "Who built the Ormel Bridge?",
        "Ormels is not it, nor is ∅ ⊇ ∅. Who built",
        "Ormel Bridge",
        "show that ∅ ⊆ ∅ holds",
        " ",
        None,
    ]
    docs = make_documents(spark, enumerate(doc_texts))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    pairs = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 2), (4, 2), (5, 3)]
    assert to_multiset(find_leaks(docs, benchmark), *LEAK_COLUMNS) == to_multiset(
        (*pair, 1.0) for pair in pairs
    )
    assert to_multiset(drop_contaminated(docs, benchmark), "doc_id") == to_multiset(
        zip(range(2, 8))
    )
    strict_search = ContainmentSearch(sure_words=0)
    assert to_multiset(
        drop_contaminated(docs, benchmark, strict_search), "doc_id"
    ) == to_multiset(zip([3, 6, 7]))


def test_finds_leaks_regardless_of_delimiters_and_markup(spark, rng):
    short = generate_text(rng, 8)
    long = generate_text(rng, 36)
    as_json = json.dumps(
        {"question": short, "answer": "x"}, separators=",:", ensure_ascii=False
    )
    short_variants = [
        as_json,
        f"<td>{short}</td>",
        f"so…{short}—yes",
        f"x/{short.replace(' ', '_')}/y",
    ]
    long_variants = [
        long.replace(" ", delimiter) for delimiter in ("\xa0", "\u3000", "\u200b", ",")
    ]
    docs = [
        *enumerate(
            [
                *short_variants,
                *long_variants,
                short.replace(" ", "\u0301"),
                f"x{short}x",
            ]
        )
    ]
    items = [(0, short), (1, long)]
    leaks = find_leaks(
        make_documents(spark, docs), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert (
        to_multiset(leaks, *LEAK_COLUMNS)
        == to_multiset(expected_leaks(docs, items))
        == to_multiset((i, i // 4, 1.0) for i in range(8))
    )


def test_common_short_items_are_reported_without_dropping_documents(spark, rng):
    question = generate_text(rng, 12)
    items = [
        "The",
        "none of the above",
        "this is not the case",
        "Ormel built it",
        question,
    ]
    doc_texts = [
        f"None of the above; this is not the case. {generate_text(rng, 20)}"
        for _ in range(30)
    ]
    doc_texts += [f"{generate_text(rng, 20)} The {question}" for _ in range(30)] + [
        "The Ormel built it."
    ]
    docs = make_documents(spark, enumerate(doc_texts))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    actual = to_multiset(
        find_leaks(docs, benchmark), "item_id", "n_words", "n_documents", "is_telling"
    )
    assert actual == {
        (0, 1, 61, False): 61,
        (1, 4, 30, False): 30,
        (2, 5, 30, False): 30,
        (3, 3, 1, True): 1,
        (4, 12, 30, True): 30,
    }
    clean_docs = drop_contaminated(docs, benchmark)
    assert to_multiset(clean_docs, "doc_id") == to_multiset(zip(range(30)))
    assert "Exchange hashpartitioning" not in get_final_plan(clean_docs)


def test_finds_leaks_in_text_without_spaces(spark):
    # The texts are synthetic; the long item is 54 arbitrary characters.
    item = "".join(chr(0x4E00 + 7 * i) for i in range(54))
    items = [item, "桥有多长？", "ใครสร้างสะพานนี้"]
    doc_texts = [
        f"前文{item}后文",
        f"{item[:20]}错{item[21:]}",
        item[:27],
        "请问这座桥有多长呢",
    ]
    doc_texts += ["ถามว่าใครสร้างสะพานนี้ครับ", "桥有多高"]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    leaks = find_leaks(make_documents(spark, enumerate(doc_texts)), benchmark)
    assert to_multiset(leaks, *LEAK_COLUMNS) == to_multiset(
        [(0, 0, 1.0), (1, 0, 0.9), (3, 1, 1.0), (4, 2, 1.0)]
    )


def test_only_contaminated_documents_are_dropped(spark, rng):
    item = generate_text(rng, 40)
    first_half = " ".join(item.split()[:20])
    docs = make_documents(
        spark,
        [(0, f"x {item} y"), (1, first_half), (1, first_half), (2, None), (None, item)],
    )
    clean_docs = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(0, item)])
    )
    assert to_multiset(clean_docs) == to_multiset(docs.filter("doc_id > 0"))


def test_empty_inputs(spark, rng):
    rows = [(0, generate_text(rng, 20))]
    for docs, items in (([], rows), (rows, []), ([(0, None)], rows)):
        assert (
            find_leaks(
                make_documents(spark, docs), create_df(spark, BENCHMARK_SCHEMA, items)
            ).count()
            == 0
        )


def test_sample_corpus_matches_reference(spark, sample):
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = expected_leaks(
        docs, read_sample_rows(sample, "benchmark", "item_id", "text")
    )
    assert expected and to_multiset(
        queries.benchmark_leaks(spark, str(sample)), *LEAK_COLUMNS
    ) == to_multiset(expected)
