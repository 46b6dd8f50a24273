"""Test that compressed extracts read like uncompressed ones. Data and corruption are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random

import pytest

from rolemirror.runtime.session import session_settings
from rolemirror.sources.csv_records import RecordScan
from rolemirror.sources.extracts import ExtractError, open_extract
from rolemirror.sources.layouts import Layout
from tests.support import to_multiset, get_final_plan

LAYOUT = Layout({"code": "Code", "name": "Désignation"}, "|")
SMALL_SPLITS_CONF = {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture(scope="module")
def records():
    """Generate enough records to span several bzip2 blocks, most with embedded line breaks."""
    rng = random.Random(3)
    tokens = ["é", '"', "|", "\n", "\r\n", "Research ", "Sales "]
    return [
        (rng.randbytes(16).hex(), "".join(rng.choices(tokens, k=20)))
        for _ in range(4000)
    ]


def to_csv_bytes(records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows([LAYOUT.columns.values(), *records])
    return buffer.getvalue().encode("utf-8-sig")


def numbered(records):
    return to_multiset(
        (line_no, *record) for line_no, record in enumerate(records, start=1)
    )


def test_single_bzip2_file_is_read_in_multiple_splits(spark, tmp_path, records):
    path = tmp_path / "centres.csv.bz2"
    path.write_bytes(bz2.compress(to_csv_bytes(records), compresslevel=1))
    with session_settings(spark, SMALL_SPLITS_CONF):
        splits_df = (
            spark.read.text(str(path)).select("_metadata.file_block_start").distinct()
        )
        assert splits_df.count() > 2
        assert to_multiset(open_extract(spark, str(path), LAYOUT).read()) == numbered(
            records
        )


def test_single_gzip_file_is_parsed_by_multiple_tasks(spark, tmp_path, records):
    path = tmp_path / "centres.csv.gz"
    repeated_records = records * 8
    path.write_bytes(gzip.compress(to_csv_bytes(repeated_records), compresslevel=1))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        extract = open_extract(spark, str(path), LAYOUT)
        scanned_df = RecordScan(spark, extract.files, "|", extract.encoding).records()
        counts_df = (
            scanned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
        assert max(partition_sizes) < sum(partition_sizes) / 2
        assert to_multiset(extract.read()) == numbered(repeated_records)


def test_file_is_decompressed_only_once(spark, tmp_path, records):
    (tmp_path / "centres.csv.bz2").write_bytes(bz2.compress(to_csv_bytes(records[:10])))
    extract = open_extract(spark, str(tmp_path), LAYOUT)
    scan = RecordScan(spark, extract.files, "|", extract.encoding)
    assert "FileScan text" not in get_final_plan(scan.records())


def test_reads_part_files_with_mixed_codecs(spark, tmp_path, records):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(to_csv_bytes(records[:10])))
    (tmp_path / "2.csv").write_bytes(to_csv_bytes(records[10:20]))
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "4.csv.bz2").write_bytes(bz2.compress(to_csv_bytes(records[20:30])))
    assert to_multiset(open_extract(spark, str(tmp_path), LAYOUT).read()) == numbered(
        records[:30]
    )


@pytest.mark.parametrize(("suffix", "codec"), [("gz", gzip), ("bz2", bz2)])
@pytest.mark.parametrize("end", [20, -5000])
def test_rejects_truncated_compressed_file(
    spark, tmp_path, records, suffix, codec, end
):
    path = tmp_path / f"the centres.csv.{suffix}"
    path.write_bytes(codec.compress(to_csv_bytes(records), compresslevel=1)[:end])
    with session_settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.files.ignoreCorruptFiles": "true"}
    ):
        with pytest.raises(
            ExtractError, match=f"the centres.csv.{suffix} can't be read"
        ):
            open_extract(spark, str(path), LAYOUT).read()
