"""Test per-file encoding detection against Python's decoder. All data is synthetic."""

from __future__ import annotations

import gzip

import pytest

from rolemirror.runtime.session import session_settings
from rolemirror.sources.extracts import ExtractError, open_extract
from rolemirror.sources.file_encodings import file_encodings, require_no_mixed_encodings
from rolemirror.sources.layouts import Layout
from tests.support import to_multiset

PLAIN = b"Ada\r\n\n"
WIDE = "René 😀\n�\n".encode()
NARROW = "Zoë\n".encode("latin-1")
PARTS = {
    "header only.csv": (b"", "ASCII"),
    "a+b 100%.csv": (PLAIN * 30, "ASCII"),
    "wide.csv": (PLAIN * 30 + WIDE, "UTF-8"),
    "narrow.csv": (NARROW * 30 + b"\xc3", "one-byte"),
    "joined.csv": (WIDE + PLAIN * 60 + NARROW, "mixed"),
    "packed.csv.gz": (NARROW + WIDE * 30, "mixed"),
}


def open_people_extract(spark, extract_dir, file_names, encoding):
    for name in file_names:
        content = b"name\n" + PARTS[name][0]
        (extract_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return {
        "people": open_extract(spark, str(extract_dir), Layout({"name": 0}), encoding)
    }


def count_lines(content: bytes) -> tuple[int, int, int]:
    lines = content.splitlines()
    valid = [line for line in lines if line.decode(errors="ignore").encode() == line]
    return (
        1 + len(lines),
        sum(not line.isascii() for line in valid),
        len(lines) - len(valid),
    )


@pytest.mark.parametrize(
    ("split_bytes", "declared"), [("1m", "UTF-8"), ("64", "latin-1")]
)
def test_detects_encoding_from_bytes_at_any_split_size(
    spark, tmp_path, split_bytes, declared
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert to_multiset(
            file_encodings(open_people_extract(spark, tmp_path, PARTS, declared))
        ) == to_multiset(
            ("people", name, *count_lines(content), declared, expected_encoding)
            for name, (content, expected_encoding) in PARTS.items()
        )


def test_rejects_only_mixed_encoding_files(spark, tmp_path):
    require_no_mixed_encodings(
        open_people_extract(
            spark, tmp_path, ["header only.csv", "narrow.csv"], "latin-1"
        )
    )
    message = "^joined.csv of people .* 2 of its 124 lines are UTF-8$"
    with pytest.raises(ExtractError, match=message):
        require_no_mixed_encodings(
            open_people_extract(spark, tmp_path, ["joined.csv"], "latin-1")
        )
