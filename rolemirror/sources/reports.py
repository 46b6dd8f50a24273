"""Write CSV without altering values, and manage folders of named reports."""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, explode, when
from pyspark.sql.types import StringType, StructField, StructType

from rolemirror.functions.csv_text import CRLF, format_csv_record
from rolemirror.operators.partitions import row_index_in_partition
from rolemirror.runtime import filesystem

SUCCESS_MARKER = "_SUCCESS"
SINGLE_PART = "part-00000.csv"

_FIRST_PART_GLOB = "part-00000-*"
_OUTPUT_ENTRIES_GLOB = (
    f"{{part-[0-9]*.txt,part-[0-9]*.csv,{SUCCESS_MARKER},_temporary}}"
)
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "lineSep": CRLF,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    folder: str,
    headers: Sequence[str] | None = None,
    separator: str = ",",
    single_part: bool = False,
) -> None:
    """Overwrite a folder with UTF-8 CSV part files, each with a header, minimal quoting and CRLF.

    Writes one file per partition, or a header-only file if there are no rows. The files keep their
    Spark-generated names, ``part-*.txt``, because a rename is a copy on an object store. With
    ``single_part``, one task writes everything to ``SINGLE_PART``; this is intended for small files
    that are uploaded manually. ``SUCCESS_MARKER`` is written last.

    Raises:
        FileExistsError: If the folder contains anything other than the output of a previous call.
    """
    spark = df.sparkSession
    num_output_entries = filesystem.count_entries(spark, folder, _OUTPUT_ENTRIES_GLOB)
    if filesystem.count_entries(spark, folder) > num_output_entries:
        raise FileExistsError(
            f"refusing to overwrite {folder}, which holds more than a report"
        )

    header = io.StringIO()
    csv.writer(header, delimiter=separator, lineterminator=CRLF).writerow(
        headers or df.columns
    )
    df = df.repartition(1) if single_part else df
    # For a local relation, Spark would compute the row index at planning time, before partitioning.
    # It never does so for generator output, so the explode lets each task identify its first row.
    records = df.select(
        explode(array(format_csv_record(df.columns, separator))).alias("record")
    )
    header_prefix = when(row_index_in_partition() == 0, header.getvalue()).otherwise("")
    (
        records.select(concat(header_prefix, "record"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .text(folder, compression="none", lineSep=CRLF)
    )

    # Only the first task writes a file when its partition is empty.
    for first_part in filesystem.list_entries(spark, folder, _FIRST_PART_GLOB):
        if not first_part.size:
            filesystem.write_text(spark, first_part.path, header.getvalue())
        if single_part:
            filesystem.rename(
                spark, first_part.path, posixpath.join(folder, SINGLE_PART)
            )
    filesystem.write_text(spark, posixpath.join(folder, SUCCESS_MARKER), "")


class ReportFolder:
    """Reads and writes CSV reports in ``<folder>/<name>/part-*``.

    Args:
        spark: The session to read and write with.
        folder: The base folder for the reports.
        single_part: Write each report as a single file for manual upload. One task then writes
            the whole report, so use this only for small reports.
    """

    def __init__(
        self, spark: SparkSession, folder: str, single_part: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._single_part = single_part

    def path(self, name: str) -> str:
        """Return the path of a report."""
        return posixpath.join(self.folder, name)

    def write(
        self, name: str, df: DataFrame, headers: Sequence[str] | None = None
    ) -> None:
        """Overwrite a report. ``headers`` defaults to the column names."""
        write_csv(df, self.path(name), headers, single_part=self._single_part)

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file alongside the reports."""
        filesystem.write_text(self.spark, self.path(name), text)

    def is_finished(self, name: str) -> bool:
        """Return whether a report was fully written, as indicated by its success marker."""
        return filesystem.exists(
            self.spark, posixpath.join(self.path(name), SUCCESS_MARKER)
        )

    def read(self, name: str, headers: Mapping[str, str]) -> DataFrame:
        """Read a completed report. ``headers`` must map every column name to its CSV header.

        Each part file was written by one task in a known dialect, so Spark's CSV reader suffices.
        """
        if not self.is_finished(name):
            raise FileNotFoundError(f"{self.path(name)} is not a finished report")
        schema = StructType(
            [StructField(header, StringType()) for header in headers.values()]
        )
        reader = self.spark.read.options(**_CSV_OPTIONS).schema(schema)
        return reader.csv(filesystem.escape_glob(self.path(name))).toDF(*headers)
