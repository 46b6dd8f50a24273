"""Secret scanning: detect candidate credentials and classify them by ownership across the corpus.

A key from a tutorial appears under many owners, while a leaked key appears under one, even if it is
in many of that owner's repositories. Only hashes of the candidate values are stored or shuffled.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from rolemirror.llm.batches import map_texts, iter_records
from rolemirror.llm.columns import select_id_and_text
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.operators.joins import inner_join

EXAMPLE = "example"
WEAK = "weak"
SHARED = "shared"
LIVE = "live"


@dataclass(frozen=True)
class SecretDetector:
    """A credential pattern. Group 1 captures the secret, which is ignored below ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1


# Generic patterns: assignments to credential-like names, access key ids and long hex strings.
GENERIC_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretDetector("access", r"(AKIA[A-Z0-9]{14,})"),
    SecretDetector("hex", r"([0-9a-f]{16,})"),
)
# The generic patterns plus the published formats of common tokens.
DETECTORS = (
    *GENERIC_DETECTORS,
    SecretDetector("github", r"(gh[opsur]_[A-Za-z0-9]{36,})"),
    SecretDetector("slack", r"(xox[abprs]-[A-Za-z0-9-]{10,})"),
    SecretDetector("google", r"(AIza[\w-]{35})"),
    SecretDetector("stripe", r"(sk_live_[A-Za-z0-9]{16,})"),
    SecretDetector("jwt", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"),
    SecretDetector("url_password", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([\w+/=]+(?:\s+[\w+/=]+)*)",
    ),
)

_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|x{5}"
)
_MIN_BITS_PER_CHARACTER = 3.0
_SCAN_SCHEMA = (
    "doc_id long, owner string, repository string, candidates "
    "array<struct<start: long, detector: int, end: long, kind: string, "
    "fingerprint: binary, looks_random: boolean, match_start: long, match_end: long>>"
)


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    detectors: Sequence[SecretDetector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then by detector.

    A finding has a ``kind``, ``start`` and ``end`` (code points, end-exclusive), the SHA-256
    ``fingerprint`` of its value, ``n_owners``, ``n_repositories`` and a ``verdict``:

    - ``example``: meets both the ``min_example_owners`` and ``min_example_repositories`` thresholds;
    - ``weak``: less widespread, but numeric, a placeholder or low-entropy;
    - ``shared``: looks real and appears under a few owners;
    - ``live``: looks real and appears under a single owner.

    ``match_start`` and ``match_end`` cover the full detector match, including the variable name in
    an assignment.

    ``owner`` and ``repository`` are column names; null counts as one unknown owner or repository.
    Texts are scanned in full regardless of length, and null texts have no findings. Duplicate rows
    and rows with null ids each get a result, duplicates do not inflate the counts, and empty input
    yields no rows.
    """

    def scan_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for *metadata, text in iter_records(
            batch, "doc_id", "owner", "repository", "text"
        ):
            yield *metadata, list(_find_candidates(text, detectors))

    texts_df = select_id_and_text(
        docs, col(owner).cast("string"), col(repository).cast("string")
    )
    texts_df = texts_df.toDF("doc_id", "text", "owner", "repository")
    indexed_df = map_texts(texts_df, scan_batch, _SCAN_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    scanned_df = checkpoint_rows(indexed_df, "candidates")

    candidates_df = scanned_df.select(
        "row", "owner", "repository", inline("candidates")
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners)
            & (n_repositories >= min_example_repositories),
            EXAMPLE,
        )
        .when(~col("looks_random"), WEAK)
        .when(n_owners > 1, SHARED)
        .otherwise(LIVE)
    )
    finding = struct(
        *(
            "start",
            "detector",
            "end",
            "kind",
            "fingerprint",
            "n_owners",
            "n_repositories",
        ),
        verdict.alias("verdict"),
        *("match_start", "match_end"),
    )
    findings_df = (
        inner_join(
            candidates_df,
            _count_owners_and_repositories(candidates_df),
            ["fingerprint"],
        )
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return scanned_df.join(findings_df, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per fingerprint, pre-aggregating before each shuffle."""
    distinct_df = candidates_df.select("fingerprint", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("fingerprint", "owner").count()
    return per_owner_df.groupBy("fingerprint").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _find_candidates(text: str, detectors: Sequence[SecretDetector]) -> Iterator[tuple]:
    for detector_index, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= detector.min_length:
                fingerprint = hashlib.sha256(value.encode()).digest()
                candidate = (
                    start,
                    detector_index,
                    end,
                    detector.kind,
                    fingerprint,
                    _looks_random(value),
                )
                yield *candidate, *match.span()


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    is_numeric_or_placeholder = value.isdigit() or _PLACEHOLDER.search(value)
    return entropy >= _MIN_BITS_PER_CHARACTER and not is_numeric_or_placeholder
