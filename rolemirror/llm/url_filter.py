"""URL filters: explicit site rules first, then a weighted vocabulary matched by Aho-Corasick."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from rolemirror.llm.batches import arrow_schema, map_texts, iter_records, to_table
from rolemirror.llm.columns import ascii_lower, text_or_empty
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.operators.joins import inner_join, left_lookup

ALLOW, BLOCK = "allow", "block"
MAX_TERMS = 1_000_000

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "verdict string, host string, path string"
_TERM_MATCH_SCHEMA = "page_id long, text string, n_strict long, n_soft long, soft_weight double, terms array<string>"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule as one would write it, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class Term:
    """A blocklist term. With ``needs_boundaries``, it matches only if no letter is adjacent."""

    text: str
    weight: float = 1.0
    is_strict: bool = False
    needs_boundaries: bool = True


# Terms that indicate adult, gambling, pill-selling and spam sites, grouped by signal strength.
_STRICT_SUBSTRING_TERMS = "porn hentai viagra sportsbook"
_STRICT_WORD_TERMS = "xxx nsfw camgirl cialis warez keygen phishing"
_SOFT_TERMS_BY_WEIGHT = {
    0.75: "adult sex nude escort casino poker betting bets jackpot pills spam payday",
    0.5: "bet slots lottery dating webcam pharmacy replica crack torrent loans ads track tracker",
    0.25: "free cheap win bonus hot buy cash click farm",
}
TERMS = (
    *(
        Term(text, is_strict=True, needs_boundaries=False)
        for text in _STRICT_SUBSTRING_TERMS.split()
    ),
    *(Term(text, is_strict=True) for text in _STRICT_WORD_TERMS.split()),
    *(
        Term(text, weight)
        for weight, texts in _SOFT_TERMS_BY_WEIGHT.items()
        for text in texts.split()
    ),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] | DataFrame = (),
    terms: Sequence[Term] = TERMS,
    min_soft_terms: int = 2,
    min_soft_weight: float = 1.0,
) -> DataFrame:
    """Return a ``verdict`` and the reasons for it for each ``(page_id, url)`` row.

    The longest matching ``rule`` takes precedence, and block rules win ties. If no rule matches,
    ``term_verdict`` applies: it blocks on any strict term, or on at least ``min_soft_terms``
    distinct soft terms with a total weight of at least ``min_soft_weight``. Terms are matched
    case-insensitively against the whole percent-decoded URL, and ``n_strict`` and ``n_soft`` count
    distinct terms.

    ``host`` follows the first ``://``; it and ``path`` are empty if there is none or the URL is
    null. URLs are never truncated, duplicate rows and null ids are preserved, and empty input
    returns no rows. ``rules`` may be a DataFrame of any size with the columns of ``SiteRule``.
    """
    automaton = _build_automaton(terms)

    def count_terms(batch: pa.RecordBatch) -> Iterator[tuple]:
        for page_id, url in iter_records(batch, "page_id", "text"):
            matches = [
                terms[index] for index in sorted(_find_terms(url, automaton, terms))
            ]
            soft_weights = [term.weight for term in matches if not term.is_strict]
            texts = [term.text for term in matches]
            yield page_id, url, len(matches) - len(soft_weights), len(
                soft_weights
            ), float(sum(soft_weights)), texts

    urls = pages.select(col("page_id").cast("long"), text_or_empty("url").alias("text"))
    meets_soft_threshold = (col("n_soft") >= min_soft_terms) & (
        col("soft_weight") >= min_soft_weight
    )
    url_parts = {
        "host": ascii_lower(regexp_extract("text", _HOST_AND_PATH_REGEX, 1)),
        "path": regexp_extract("text", _HOST_AND_PATH_REGEX, 2),
    }
    term_verdict = when((col("n_strict") > 0) | meets_soft_threshold, BLOCK).otherwise(
        ALLOW
    )
    parsed = map_texts(urls, count_terms, _TERM_MATCH_SCHEMA)
    parsed = parsed.withColumns({**url_parts, "term_verdict": term_verdict})
    if not isinstance(rules, DataFrame):
        rules_table = to_table(map(astuple, rules), arrow_schema(_RULE_SCHEMA))
        rules = pages.sparkSession.createDataFrame(rules_table)
    best_rules = checkpoint_rows(
        _find_best_rules(urls.withColumns(url_parts), rules), "ruled-addresses"
    )
    return left_lookup(parsed, best_rules, ["host", "path"]).select(
        *("page_id", "host", "path", "rule"),
        coalesce("verdict", "term_verdict").alias("verdict"),
        *("term_verdict", "n_strict", "n_soft", "soft_weight", "terms"),
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each matched ``(host, path)``.

    URLs are equi-joined on their host suffixes, then on a path prefix for each rule length on those
    sites. This avoids comparing a URL with every rule, even for a site with millions of rules.
    """
    rule_name = concat("host", "path")
    priority = (
        -length(rule_name),
        col("verdict") != BLOCK,
        rule_name.alias("rule"),
        "verdict",
    )
    rules = rules.select(ascii_lower(col("host")), "path", struct(*priority))
    rules = rules.toDF("site", "prefix", "choice")
    host_depths = rules.selectExpr("collect_set(size(split(site, '[.]')))").first()[0]
    prefix_lengths = rules.selectExpr("site", "length(prefix) AS length").distinct()

    sites = urls.withColumn("depth", explode(lit(host_depths).cast("array<int>")))
    sites = sites.selectExpr(
        "host", "path", "substring_index(host, '.', -depth) AS site"
    )
    prefixes = inner_join(sites, prefix_lengths, ["site"]).withColumn(
        "prefix", left("path", "length")
    )
    matches_by_url = inner_join(prefixes, rules, ["site", "prefix"]).groupBy(
        "host", "path"
    )
    best_rules = matches_by_url.agg(F.min("choice").alias("choice"))
    return best_rules.select("host", "path", "choice.rule", "choice.verdict")


def _build_automaton(terms: Sequence[Term]) -> ahocorasick.Automaton:
    """Build a term-to-index automaton. Its size is capped because it is copied to every task."""
    if not 0 < len(terms) <= MAX_TERMS or not all(term.text for term in terms):
        raise ValueError(f"a vocabulary has 1 to {MAX_TERMS} terms, none of them empty")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, term in enumerate(terms):
        automaton.add_word(term.text.lower(), index)
    automaton.make_automaton()
    return automaton


def _find_terms(
    url: str, automaton: ahocorasick.Automaton, terms: Sequence[Term]
) -> set[int]:
    padded = f" {unquote(url).lower()} "
    matched_indices = set()
    for end_pos, index in automaton.iter(padded):
        term = terms[index]
        is_embedded = (
            padded[end_pos - len(term.text)].isalpha() or padded[end_pos + 1].isalpha()
        )
        if not (term.needs_boundaries and is_embedded):
            matched_indices.add(index)
    return matched_indices
