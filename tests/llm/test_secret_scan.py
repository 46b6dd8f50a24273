"""Tests for secret detection and ownership-based classification. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from rolemirror.llm import queries
from rolemirror.llm.secret_scan import scan_secrets
from tests.llm.corpora import make_documents, generate_text, read_sample_rows
from tests.support import to_multiset

ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 12),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]+)"), 16),
}


def made_up_hex(seed: str) -> str:
    return hashlib.md5(seed.encode()).hexdigest()


def run_secret_scan(spark, rows):
    docs = make_documents(spark, rows, ", source, repo")
    return (
        scan_secrets(docs, owner="source", repository="repo")
        .orderBy("doc_id")
        .collect()
    )


def test_spans_use_code_point_offsets(spark, rng):
    key = made_up_hex("a")
    expected = {
        f"😀é TOKEN = '{key}'": [("assign", key), ("hex", key)],
        'Api_Key":"Qw3rTy.Ui0p=-" passwd=tooshort': [("assign", "Qw3rTy.Ui0p=-")],
        "token=token=1234567": [("assign", "token=1234567")],
        "to\u212aen=Qw3rTyUi0pAs": [],
        "AKIAMADEUP00TEST77 AKIAMADEUP00TEST7": [("access", "AKIAMADEUP00TEST77")],
        "ghp_" + "Zq" * 18: [("github", "ghp_" + "Zq" * 18)],
        "db://user:madeUp!77@host/x": [("url_password", "madeUp!77")],
        "-----BEGIN RSA PRIVATE KEY-----\nTWFk\nZVVw\n-----END": [
            ("private_key", "TWFk\nZVVw")
        ],
        f"{generate_text(rng, 200_000)} {key}": [("hex", key)],
        "": [],
        None: [],
    }
    rows = run_secret_scan(
        spark, [(doc_id, text, "o", "r") for doc_id, text in enumerate(expected)]
    )
    for row, (text, secrets) in zip(rows, expected.items(), strict=True):
        assert [(f.kind, text[f.start : f.end]) for f in row.findings] == secrets


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    example_key, leaked_key, shared_key = map(made_up_hex, "abc")
    records = [(example_key, f"owner{i % 3}", f"repo{i % 2}") for i in range(600)]
    records += [(leaked_key, "owner0", f"repo{i}") for i in range(9)]
    records += [
        (shared_key, "owner0", None),
        (shared_key, None, None),
        (shared_key, None, None),
    ]
    records += [
        ("0123456789012345", "owner0", "repo0"),
        ("token=your_token_here", None, "repo0"),
    ]
    rows = run_secret_scan(
        spark, [(doc_id, *record) for doc_id, record in enumerate(records)]
    )
    verdicts = {
        (records[row.doc_id][0], f.n_owners, f.n_repositories, f.verdict)
        for row in rows
        for f in row.findings
    }
    assert verdicts == {
        (example_key, 3, 6, "example"),
        (leaked_key, 1, 9, "live"),
        (shared_key, 2, 2, "shared"),
        ("0123456789012345", 1, 1, "weak"),
        ("token=your_token_here", 1, 1, "weak"),
    }


def test_duplicate_rows_null_ids_and_empty_input(spark):
    row = made_up_hex("a"), "owner", "repo"
    results = run_secret_scan(spark, [(None, *row), (1, *row), (1, *row)])
    summary = [
        (r.doc_id, [(f.n_repositories, f.verdict) for f in r.findings]) for r in results
    ]
    assert summary == [(None, [(1, "live")]), (1, [(1, "live")]), (1, [(1, "live")])]
    assert run_secret_scan(spark, []) == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        f"😀é TOKEN = '{made_up_hex('a')}'": "assign:3:44,hex:12:44",
        "secret: AKIAMADEUP00TEST77": "assign:0:26,access:8:26",
        "0123456789abcdefapikey=Qw3rTyUi0pAs": "hex:0:17,assign:16:35",
        "passwd=tooshort": "",
        None: "",
    }
    docs = make_documents(spark, list(enumerate(expected)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]


def test_sample_corpus_matches_reference(spark, sample):
    results_by_id = {
        row.doc_id: row for row in queries.secret_findings(spark, str(sample)).collect()
    }
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, min_length)) in enumerate(
                GENERIC_RULES.items()
            )
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        row = results_by_id[doc_id]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in GENERIC_RULES] == [
            serialized_spans.count(kind) for kind in GENERIC_RULES
        ]
        assert set(serialized_spans.split(",")) - {""} <= set(row.spans.split(","))


@pytest.mark.parametrize("is_generated", [False, True])
def test_ownership_counts_match_reference(spark, sample, rng, is_generated):
    sample_rows = read_sample_rows(sample, "documents", "doc_id", "text", "source")
    rows = [(*row, str(row[0])) for row in sample_rows]
    if is_generated:
        keys = [made_up_hex(str(n)) for n in range(40)]
        names = [None, *"abcdef"]
        texts = (" token=".join(rng.choices(keys, range(40), k=3)) for _ in range(150))
        rows = [
            (doc_id, text, *rng.choices(names, k=2))
            for doc_id, text in enumerate(texts)
        ]
    expected_findings = []
    owner_repos_by_secret = defaultdict(set)
    for doc_id, text, *owner_repo in rows:
        for kind, (pattern, min_length) in GENERIC_RULES.items():
            for match in filter(
                lambda m: len(m[1]) >= min_length, pattern.finditer(text)
            ):
                owner_repos_by_secret[match[1]].add(tuple(owner_repo))
                expected_findings.append(
                    (doc_id, kind, match.start(1), owner_repos_by_secret[match[1]])
                )
    assert to_multiset(
        (row.doc_id, f.kind, f.start, f.n_owners, f.n_repositories)
        for row in run_secret_scan(spark, rows)
        for f in row.findings
        if f.kind in GENERIC_RULES
    ) == to_multiset(
        (*finding, len(dict(owner_repos)), len(owner_repos))
        for *finding, owner_repos in expected_findings
    )
