"""Tests for strict decoding and stray quotes. All file contents and corruption are synthetic."""

from __future__ import annotations

import csv
import io
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from rolemirror.runtime.session import session_settings, steady_splits
from rolemirror.sources.csv_records import OPEN_QUOTE, STRAY_QUOTE, RecordScan
from rolemirror.sources.encodings import Encoding
from rolemirror.sources.extracts import ExtractError, open_extract
from rolemirror.sources.layouts import Layout
from tests.support import to_multiset, get_final_plan

TWO_COLUMN_LAYOUT = Layout({"a": "Prénom", "b": "Rôle"})
HEADER = "Prénom,Rôle\n"
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture(params=[1, 3, 24], ids="splits={}".format)
def extract(request, spark, tmp_path):
    """Yield a factory that opens bytes as an extract with about `request.param` input splits."""

    def create_extract(content: bytes, layout=TWO_COLUMN_LAYOUT, **options):
        (tmp_path / "week.csv").write_bytes(content)
        return open_extract(spark, str(tmp_path / "week.csv"), layout, **options)

    settings = {
        MIN_PARTITIONS_KEY: str(request.param),
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        yield create_extract


def to_csv_bytes(values, encoding: str) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().encode(encoding, "surrogateescape")


def decode_or_none(content: bytes, encoding: str) -> str | None:
    try:
        return content.decode(encoding)
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize(
    "name", ["UTF-8", "ISO-8859-1", "windows-1252", "koi8-r", "ascii"]
)
def test_byte_validation_and_decoding_match_python(spark, name):
    # Bytes on either side of every range boundary in the table of valid UTF-8 sequences.
    boundary_bytes = bytes.fromhex(
        "22 7f 80 8f 90 9f a0 bf c1 c2 df e0 e1 ed ef f0 f1 f4 f5"
    )
    samples = [bytes([byte]) for byte in range(256)]
    samples += [
        bytes(prefix) + suffix
        for prefix in product(boundary_bytes, repeat=3)
        for suffix in (b"", b"\x80")
    ]
    encoding = Encoding(name)
    raw_col = col("raw").cast("string")
    df = spark.createDataFrame(zip(samples), "raw binary")
    df = df.select("raw", encoding.is_valid(raw_col), encoding.decoded(raw_col))
    for sample, is_valid, text in df.collect():
        assert (text if is_valid else None) == decode_or_none(sample, name)
        assert text.count('"') == sample.count(b'"')


def test_flags_corrupt_records_without_affecting_valid_ones(extract):
    choose = random.Random(5).choice
    valid_values = ["x", "é😀", "�", 'q"q', "a,b", "two\nlines", "long\n" * 60]
    # surrogateescape encodes each lone surrogate as the corresponding invalid byte.
    corrupt_values = [
        "ren\udce9",
        '\udcf0"',
        "\udce2,\udc82",
        "a\n\udcc3\nb",
        "long\n" * 60 + "\udcff",
    ]
    records = [
        (
            choose(valid_values * 2 + corrupt_values),
            choose(valid_values * 2 + corrupt_values),
        )
        for _ in range(70)
    ]
    parsed = extract(
        HEADER.encode() + b"".join(to_csv_bytes(r, "utf-8") for r in records)
    ).parse()
    error_fields = (None, None, "bytes that are not valid UTF-8")
    expected = [
        (
            record_no,
            *(error_fields if {*record} & {*corrupt_values} else (*record, None)),
        )
        for record_no, record in enumerate(records, start=1)
    ]
    assert to_multiset(parsed.records()) == to_multiset(expected)
    assert to_multiset(parsed.faults(), "record_no") == to_multiset(
        row[:1] for row in expected if row[-1]
    )


def test_latin_1_directory_extract_requires_explicit_encoding(extract):
    records = [("1", "René", "Ã©"), ("2", "Søren\n\x85ÿ", "\xa0")] * 9
    content = b"".join(
        to_csv_bytes(record, "latin-1") for record in [("id", "name", "x"), *records]
    )
    layout = Layout({"name": 1, "last": 2})
    df = extract(content, layout, encoding="ISO-8859-1").read()
    assert to_multiset(df) == to_multiset(
        (n, *record[1:]) for n, record in enumerate(records, start=1)
    )
    # Invalid bytes fail the read even when they are in an unselected column.
    error_pattern = r"(?s)week.csv, record 1: bytes that are not valid UTF-8 \(line 2\).*and 13 more"
    with pytest.raises(ExtractError, match=error_pattern):
        extract(content, Layout({"id": 0})).read()


def test_detects_utf_8_declared_as_latin_1(extract):
    records = [
        ("id", "name"),
        ("1", "René"),
        *[("2", "Ada")] * 40,
        ("3", "two\nlignés"),
    ]
    content = b"".join(to_csv_bytes(record, "utf-8") for record in records)
    layout = Layout({"name": 1})
    parsed = extract(content, layout, encoding="latin-1").parse()
    message = "the file is UTF-8, but declared as latin-1"
    assert to_multiset(parsed.faults().drop("file")) == to_multiset(
        [(1, 2, message), (42, 44, message)]
    )
    assert to_multiset(parsed.rows(), "name") == {("Ada",): 40}
    # A single non-UTF-8 line in any split confirms the declared encoding.
    df = extract(
        content + to_csv_bytes(("4", "Zoë"), "latin-1"), layout, encoding="latin-1"
    ).read()
    assert {(1, "RenÃ©"), (43, "Zoë")} < to_multiset(df).keys()


@pytest.mark.parametrize("separator", ",|")
def test_rejects_records_between_two_stray_quotes(extract, separator):
    misquoted_lines = '"Ada,cfo\n' + "Ben,cfo\n" * 20 + '"Cleo,cfo\n'
    text = f'{HEADER}"one\nvalue",x\r\n\n{misquoted_lines}x,"a\n"\r\n"a"b,c\ny,"open\nz,z\n'
    layout = Layout(TWO_COLUMN_LAYOUT.columns, separator)
    parsed = extract(text.replace(",", separator).encode(), layout).parse()
    assert to_multiset(parsed.rows()) == to_multiset(
        [(1, "one\nvalue", "x"), (3, "x", "a\n"), (4, "ab", "c")]
    )
    errors = to_multiset(parsed.faults().drop("file"))
    assert errors == to_multiset([(2, 26, STRAY_QUOTE), (5, 30, OPEN_QUOTE)])


@pytest.mark.parametrize(
    ("content", "encoding", "message"),
    [
        (HEADER.encode("latin-1"), "UTF-8", "header: bytes that are not valid UTF-8"),
        (
            HEADER.encode("utf-8-sig"),
            "latin-1",
            "marked as UTF-8, but declared as latin-1",
        ),
        (HEADER.encode("utf-16"), "UTF-16", "neither UTF-8 nor"),
        (
            HEADER.encode("utf-16"),
            "latin-1",
            "marked as UTF-16, but declared as latin-1",
        ),
        (HEADER.encode("utf-32"), "UTF-8", "marked as UTF-32, but declared as UTF-8"),
        ("a,b\n".encode("utf-16-le"), "UTF-8", "header: zero bytes"),
        (HEADER.encode(), "shift_jis", "neither UTF-8 nor"),
        (HEADER.encode(), "klingon", "unknown encoding"),
    ],
)
def test_rejects_mismatched_or_unsupported_encoding_on_open(
    spark, tmp_path, content, encoding, message
):
    (tmp_path / "week.csv").write_bytes(content)
    with pytest.raises(ExtractError, match=f"week.csv.*{message}"):
        open_extract(spark, str(tmp_path / "week.csv"), TWO_COLUMN_LAYOUT, encoding)


@pytest.mark.parametrize(("value", "n_shuffles"), [('"a,b"', 0), ('"a\nb"', 1)])
def test_scan_stays_in_jvm_and_shuffles_only_for_multiline_records(
    spark, tmp_path, value, n_shuffles
):
    (tmp_path / "week.csv").write_text(f"{HEADER}{value},c\n", encoding="utf-8")
    files = open_extract(spark, str(tmp_path), TWO_COLUMN_LAYOUT).files
    plan = get_final_plan(RecordScan(spark, files, ",", Encoding()).records())
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert not any(node in plan for node in ("Python", "Arrow", "ExistingRDD"))


def test_split_count_is_stable_when_core_count_changes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("line\n" * 1000)

    def count_splits(n_cores: int) -> int:
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(n_cores)}
        ):
            return spark.read.text(str(tmp_path)).rdd.getNumPartitions()

    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert count_splits(2) != count_splits(5)
        with steady_splits(spark):
            with steady_splits(spark):
                pinned_split_count = count_splits(2)
            assert count_splits(5) == pinned_split_count
    assert spark.conf.get(MIN_PARTITIONS_KEY, None) is None
