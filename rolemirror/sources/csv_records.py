"""Split CSV files of any size into numbered records, in parallel and within the JVM.

Spark reads a multiline CSV file in a single task, because a task starting mid-file can't tell
whether it is inside quotes. This module instead scans the files twice as plain text. The first
pass summarizes each split for both possible initial quote states. Chaining the summaries gives
each split's actual initial state and the number of records before it.

The second pass numbers the records. A *plain* split, in which every line is a record, needs only
arithmetic. Other splits use a window partitioned by split, so no group is larger than a split.

Splits here have a bounded line count, even for non-splittable formats such as gzip. Compressed
files are decompressed only once, into a table of lines that both passes read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import broadcast, coalesce, col, concat, expr, lit, when

from rolemirror.functions.csv_text import (
    has_text_after_closing_quote,
    has_unclosed_quote,
)
from rolemirror.operators.joins import flag_present
from rolemirror.operators.partitions import row_index_in_partition
from rolemirror.operators.rows import union_all
from rolemirror.runtime.filesystem import Entry, escape_glob
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.encodings import FOR_UTF8, Encoding

RECORD_KEY = ("part", "record_no", "line_no")
OPEN_QUOTE = "a quote is not closed"
STRAY_QUOTE = "text follows the closing quote of a value that spans lines"

_SPLIT_KEY = ("file_name", "offset", "stretch")
_LINES_PER_SPLIT = 1 << 15
_COMPRESSED_SUFFIXES = (".gz", ".bz2")
# Fail on corrupt or missing files regardless of cluster settings, to avoid silent data loss.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


def read_raw_lines(spark: SparkSession, files: Sequence[Entry]) -> DataFrame:
    """Read one row per line, with the undecoded bytes minus the line feed in ``value``."""
    return spark.read.options(**_STRICT_READ_OPTIONS).text(
        [escape_glob(file.path) for file in files], lineSep="\n"
    )


class RecordScan:
    """Two-pass record scanner for CSV files that each start with a header. Skips empty lines.

    Both passes need the same split boundaries, so use it within ``session.steady_splits``.
    If ``exit_stack`` is given, the table of decompressed lines is deleted when the stack closes.

    Attributes:
        has_pieces: Whether any record may span multiple lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[Entry],
        separator: str,
        encoding: Encoding,
        exit_stack: ExitStack | None = None,
    ) -> None:
        self._separator = separator
        self._encoding = encoding
        raw_df = read_raw_lines(spark, files).select(
            "_metadata.file_name",
            col("_metadata.file_block_start").alias("offset"),
            row_index_in_partition().alias("place"),
            "value",
        )
        if any(file.name.endswith(_COMPRESSED_SUFFIXES) for file in files):
            raw_df = raw_df.withColumn("value", col("value").cast("binary"))
            raw_df = materialize(
                raw_df, "lines", exit_stack, rows_per_file=_LINES_PER_SPLIT
            )
            raw_df = raw_df.withColumn("value", col("value").cast("string"))
        self._raw = raw_df.withColumn("stretch", expr(f"place div {_LINES_PER_SPLIT}"))
        lines = self._lines(self._raw).withColumn(
            "utf8_sign", encoding.utf8_sign(col("value"))
        )
        # Safe to collect: each split reduces megabytes of text to two small rows.
        self._splits = [
            *_chain_split_summaries(_summarize_splits(lines).collect(), files)
        ]
        self.has_pieces = not all(split["is_plain"] for split in self._splits)

    def records(self) -> DataFrame:
        """Return each record's decoded ``text`` and its first error, if any, in ``fault``.

        ``part`` is the file's index in the file list. ``record_no`` counts within a file, with the
        header as 0, and ``line_no`` counts data records across all files. ``file_line`` is the
        physical line number in the file. Rows where ``is_whole`` is false hold a single line of a
        multiline record; see ``assemble_multiline_records``.
        """
        builders = {True: self._plain_records, False: self._gathered_records}
        return union_all(
            build_records(self._lines_of(splits))
            for is_plain, build_records in builders.items()
            if (
                splits := [
                    split for split in self._splits if split["is_plain"] == is_plain
                ]
            )
        )

    def _lines(self, raw_df: DataFrame) -> DataFrame:
        """Add decoded ``text``, ``is_blank`` and the final quote state for each initial state."""
        text = col("text")
        prefixed = concat(lit('"'), text)
        return raw_df.withColumn(
            "text", self._encoding.decoded(col("value"))
        ).withColumns(
            {
                "opens": text.contains('"') & has_unclosed_quote(text, self._separator),
                "stays_open": ~text.contains('"')
                | has_unclosed_quote(prefixed, self._separator),
                "is_blank": text.isin("", "\r"),
            }
        )

    def _lines_of(self, splits: Sequence[dict]) -> DataFrame:
        """Return the lines of the given splits, joined to their split's offsets and quote state."""
        splits_df = self._raw.sparkSession.createDataFrame(pa.Table.from_pylist(splits))
        return self._lines(
            self._raw.join(broadcast(splits_df), [*_SPLIT_KEY])
        ).withColumns(
            {
                "file_line": expr("lines_before + place - first_place + 1"),
                "fault": self._decoding_fault(col("value")),
            }
        )

    def _decoding_fault(self, raw: Column) -> Column:
        """Return an error message if the declared encoding misreads the line, otherwise null."""
        encoding = self._encoding
        error = when(
            ~encoding.is_valid(raw), f"bytes that are not valid {encoding.name}"
        )
        if encoding.is_utf8:
            return error
        is_mojibake = col("is_file_utf8") & (encoding.utf8_sign(raw) == FOR_UTF8)
        return error.when(
            is_mojibake, f"the file is UTF-8, but declared as {encoding.name}"
        )

    def _plain_records(self, lines: DataFrame) -> DataFrame:
        numbered_df = _add_record_numbers(lines, expr("place - first_place + 1"))
        return numbered_df.selectExpr(
            *RECORD_KEY, "file_line", "fault", "text", "true AS is_whole"
        )

    def _gathered_records(self, lines: DataFrame) -> DataFrame:
        lines = _with_quote_state(lines, col("is_inside"))
        split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
        running_count = expr("count_if(NOT starts_inside AND NOT is_blank)").over(
            split_window
        )
        has_stray_quote = col("starts_inside") & has_text_after_closing_quote(
            col("text"), self._separator
        )
        error = when(expr("record_no = unclosed"), OPEN_QUOTE).when(
            has_stray_quote, STRAY_QUOTE
        )
        lines = _add_record_numbers(lines, running_count).filter(
            "starts_inside OR NOT is_blank"
        )
        return lines.withColumn("fault", coalesce(error, "fault")).selectExpr(
            *RECORD_KEY,
            "file_line",
            "fault",
            "text",
            "NOT (starts_inside OR ends_inside) is_whole",
        )


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records, setting ``file_line`` to the first error or the first line.

    The text of a malformed record is not collected, since a stray quote can make one record span
    most of a file.
    """
    flagged_df = flag_present(
        lines, lines.filter("fault IS NOT NULL"), RECORD_KEY, "is_faulty"
    )
    first_error_sql = "min(if(fault IS NULL, NULL, struct(file_line, fault)))"
    lines_sql = "collect_list(if(is_faulty, NULL, struct(file_line, text)))"
    return flagged_df.groupBy(*RECORD_KEY).agg(
        expr(f"nvl({first_error_sql}.file_line, min(file_line)) AS file_line"),
        expr(f"{first_error_sql}.fault AS fault"),
        expr(rf"array_join(sort_array({lines_sql}).text, '\n') AS text"),
        lit(True).alias("is_whole"),
    )


def _add_record_numbers(lines: DataFrame, running_count: Column) -> DataFrame:
    """Add ``record_no`` and ``line_no`` from the running count of records started in the split."""
    numbered_df = lines.withColumn(
        "record_no", col("records_before") + running_count - 1
    )
    return numbered_df.withColumn("line_no", expr("rows_of_earlier_parts + record_no"))


def _with_quote_state(
    lines: DataFrame, initial_state: Column, *extra_keys: str
) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside``, the quote state before and after each line.

    A line preserves the state, toggles it, or resets it to a fixed value. The current state is
    therefore that of the last reset, or the split's ``initial_state`` if there was none, with all
    subsequent toggles applied.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY, *extra_keys).orderBy("place")
    preceding = split_window.rowsBetween(Window.unboundedPreceding, -1)
    is_flipped = expr("count_if(opens AND NOT stays_open)").over(preceding) % 2 == 1
    last_reset = expr(
        "last(if(opens = stays_open, opens <> is_flipped, NULL), true)"
    ).over(preceding)
    return (
        lines.withColumn("is_flipped", is_flipped)
        .withColumn(
            "starts_inside", coalesce(last_reset, initial_state) != col("is_flipped")
        )
        .withColumn("ends_inside", expr("if(starts_inside, stays_open, opens)"))
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute ``n_records`` and ``runs_on`` (ends inside quotes) per split and initial quote state.

    Only the flags of blank lines and lines that can change the quote state are shuffled. All
    other lines are aggregated into one row per split.
    """
    position = expr("if(opens OR NOT stays_open OR is_blank, place, -1)").alias("place")
    flags_df = lines.groupBy(
        *_SPLIT_KEY, position, "opens", "stays_open", "is_blank"
    ).agg(
        expr("min(place) AS low"),
        expr("max(place) AS high"),
        expr("max(utf8_sign) AS sign"),
    )
    exploded_df = flags_df.selectExpr("*", "explode(array(false, true)) AS is_inside")
    states_df = _with_quote_state(exploded_df, col("is_inside"), "is_inside")
    # A quoted value's continuation line count is its closing position minus its opening position.
    delta_sql = "(int(starts_inside) - int(ends_inside))"
    totals_df = states_df.groupBy(*_SPLIT_KEY, "is_inside").agg(
        expr("min(low) AS first_place"),
        expr("max(high) AS last_place"),
        expr("max(sign) AS utf8_sign"),
        expr(f"int(is_inside) > sum({delta_sql}) AS runs_on"),
        expr(
            f"sum({delta_sql} * place) + count_if(is_blank AND NOT starts_inside) AS skipped"
        ),
    )
    n_records = (
        "if(runs_on, 0, last_place) - if(is_inside, 0, first_place - 1) - skipped"
    )
    return totals_df.selectExpr(
        "*", "last_place - first_place + 1 AS n_lines", f"{n_records} n_records"
    )


def _chain_split_summaries(
    summaries: Sequence[Row], files: Sequence[Entry]
) -> Iterator[dict]:
    """Yield each split's summary for its actual initial state, with offsets and file metadata.

    The file metadata includes the number of the ``unclosed`` record (-1 if none) and whether the
    file is UTF-8 despite being declared otherwise.
    """
    part_by_name = {file.name: part for part, file in enumerate(files)}
    # Spark reports file names percent-encoded.
    lookup = {
        (
            part_by_name[unquote(row.file_name)],
            (row.offset, row.stretch),
            row.is_inside,
        ): row
        for row in summaries
    }
    row_offset = 0
    for part, split_keys in groupby(
        sorted({key[:2] for key in lookup}), lambda key: key[0]
    ):
        splits, in_quotes, n_records, n_lines = [], False, 0, 0
        for _, start in split_keys:
            row = lookup[part, start, in_quotes]
            is_plain = row.n_records == row.n_lines and not row.runs_on
            offsets = {"records_before": n_records, "lines_before": n_lines}
            splits.append(
                {**row.asDict(), **offsets, "part": part, "is_plain": is_plain}
            )
            in_quotes = row.runs_on
            n_records += row.n_records
            n_lines += row.n_lines
        file_metadata = {
            "rows_of_earlier_parts": row_offset,
            "unclosed": n_records - 1 if in_quotes else -1,
            "is_file_utf8": max(split["utf8_sign"] for split in splits) == FOR_UTF8,
        }
        yield from (split | file_metadata for split in splits)
        row_offset += max(n_records - 1, 0)
