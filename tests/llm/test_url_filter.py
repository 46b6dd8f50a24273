"""Tests for URL filtering by site rules and weighted terms, using synthetic URLs."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit

from rolemirror.llm import queries
from rolemirror.llm.url_filter import TERMS, SiteRule, Term, classify_urls
from tests.llm.corpora import read_sample_rows
from tests.support import to_multiset, create_df


def run_url_filter(spark, urls, *columns, **options):
    pages = create_df(spark, "page_id bigint, url", enumerate(urls))
    pages = pages.withColumns(
        {name: lit(1) for name in ("text", "host", "best", "verdict")}
    )
    rows = classify_urls(pages, **options).orderBy("page_id").select(*columns).collect()
    return dict(zip(urls, map(tuple, rows)))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.COM/casino-bets": ("a.com", "/casino-bets", "com/", "allow"),
        "https://m.example.com/en/1?x#y": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://a.com?next=/en/": ("a.com", "", None, "allow"),
        "http://É.com:80/": ("É.com:80", "/", None, "allow"),
        "a.com/porn": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    columns = ("host", "path", "rule", "verdict")
    assert (
        run_url_filter(spark, expected, *columns, rules=queries.SITE_RULES) == expected
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [SiteRule("allow", "org"), SiteRule("block", "org")]
    assert run_url_filter(spark, ["a://b.org/"], "verdict", rules=rules) == {
        "a://b.org/": ("block",)
    }


def test_blocks_on_one_strict_or_multiple_soft_terms(spark):
    expected = {
        "http://a.org/xxx": (1, 0, "block"),
        "http://a.org/%58xX/": (1, 0, "block"),
        "http://myporn.org/": (1, 0, "block"),
        "http://specialist.org/essex/alphabets": (0, 0, "allow"),
        "http://casino.org/casino/casino": (0, 1, "allow"),
        "http://casino24.org/bonus": (0, 2, "block"),
        "http://a.org/free-cheap": (0, 2, "allow"),
        "http://a.org/" + "x" * 1_000_000 + "/warez": (1, 0, "block"),
    }
    assert run_url_filter(spark, expected, "n_strict", "n_soft", "verdict") == expected


def test_custom_vocabulary_with_overlapping_terms(spark):
    terms = [Term("red-fox", 0.5), Term("FOX", 0.5)]
    actual = run_url_filter(spark, ["a://b/red-fox"], "terms", "verdict", terms=terms)
    assert actual == {"a://b/red-fox": (["red-fox", "FOX"], "block")}
    with pytest.raises(ValueError):
        run_url_filter(spark, [], "verdict", terms=[Term("")])


def test_duplicate_rows_null_ids_and_empty_input(spark):
    pages = create_df(
        spark, "page_id bigint, url", [(1, "a://xxx"), (1, "a://xxx"), (None, None)]
    )
    verdicts = to_multiset(classify_urls(pages), "page_id", "verdict")
    assert verdicts == {(1, "block"): 2, (None, "allow"): 1}
    assert classify_urls(pages.limit(0)).count() == 0


def expected_verdict_row(page_id: int, url: str, rules: list[SiteRule]) -> tuple:
    """Compute the expected output row for a URL by checking every rule and term."""
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host, normalized_url = host.encode().lower().decode(), unquote(url).lower()
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = min(
        matching_rules,
        key=lambda r: (-len(r.name), r.verdict == "allow", r.name),
        default=None,
    )

    def matches_url(term: Term) -> bool:
        offsets = (
            start
            for start in range(len(normalized_url))
            if normalized_url.startswith(term.text, start)
        )
        adjacent_chars = (
            normalized_url[start - 1 : start]
            + normalized_url[start + len(term.text) :][:1]
            for start in offsets
        )
        return any(
            not term.needs_boundaries or not any(map(str.isalpha, chars))
            for chars in adjacent_chars
        )

    matched_terms = [*filter(matches_url, TERMS)]
    soft_weights = [term.weight for term in matched_terms if not term.is_strict]
    term_verdict = (
        "block"
        if len(matched_terms) > len(soft_weights)
        or len(soft_weights) > 1
        and sum(soft_weights) >= 1
        else "allow"
    )
    rule_and_verdict = (rule.name, rule.verdict) if rule else (None, term_verdict)
    return (
        page_id,
        host,
        path,
        *rule_and_verdict,
        term_verdict,
        len(matched_terms) - len(soft_weights),
        len(soft_weights),
        sum(soft_weights),
    )


def test_large_rule_table_matches_reference(spark, rng):
    words = [
        "a",
        "org",
        "é",
        "1",
        "bet",
        "bets",
        "casino",
        "free",
        "xxx",
        "porn",
        "%73ex",
    ]

    def join_random_words(separators: str, max_words: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(words)
            for _ in range(rng.randint(1, max_words))
        )

    verdicts = rng.choices(["allow", "block"], k=3000)
    rule_rows = [
        (verdict, join_random_words(".", 3)[1:], join_random_words("/", 3))
        for verdict in verdicts
    ]
    urls = [
        (
            page_id,
            f"http://{join_random_words('..-', 4)[1:]}{join_random_words('///?x', 5)}",
        )
        for page_id in range(500)
    ]
    pages = create_df(spark, "page_id bigint, url", urls)
    result_df = classify_urls(pages, create_df(spark, "verdict, host, path", rule_rows))
    rules = [SiteRule(*rule) for rule in rule_rows]
    assert to_multiset(result_df.drop("terms")) == to_multiset(
        expected_verdict_row(*page, rules) for page in urls
    )


def test_sample_pages_match_reference(spark, sample):
    result_df = queries.url_verdicts(spark, str(sample))
    pages = read_sample_rows(sample, "pages", "page_id", "url")
    assert to_multiset(result_df.drop("terms")) == to_multiset(
        expected_verdict_row(*page, queries.SITE_RULES) for page in pages
    )
    assert set(to_multiset(result_df, "verdict")) == {("allow",), ("block",)}
