"""Read CSV extracts as strings in file order, using the same parsing rules at any size.

Records end with LF or CRLF, in any mix. A quote opens a quoted value only at the start of a field
and is a literal character anywhere else. Empty lines and a byte-order mark are skipped.

Parsing is strict, since one corrupted email or dropped record would revoke someone's access. A
record is *malformed* if

- it has bytes that are not valid in the extract's encoding,
- it has non-ASCII characters, and its file is entirely valid UTF-8 but declared otherwise,
- it has an unclosed quote,
- text follows the closing quote of a multiline value, which suggests that two stray quotes have
  merged the records between them,
- or its field count differs from the header's.

Files named ``*.gz`` or ``*.bz2`` are decompressed once. Gzip is not splittable, so a single task
decompresses the file; its lines are then parsed in parallel.
"""

from __future__ import annotations

import codecs
import csv
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
)

from rolemirror.functions.csv_text import field_value, split_fields
from rolemirror.operators.rows import union_all
from rolemirror.runtime import filesystem
from rolemirror.runtime.session import steady_splits
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.csv_records import (
    RECORD_KEY,
    RecordScan,
    assemble_multiline_records,
)
from rolemirror.sources.encodings import Encoding, detect_bom_encoding
from rolemirror.sources.layouts import Layout

_MAX_REPORTED_ERRORS = 5
_FAILED_FILE_REGEX = re.compile(r"\[FAILED_READ_FILE\S*\] .*? file (\S+)\.\s")


class ExtractError(ValueError):
    """Raised when an extract is missing or empty, lacks a column, or has a malformed record."""


@dataclass(frozen=True)
class ParsedExtract:
    """The materialized records of an extract, both valid and malformed."""

    files: Sequence[filesystem.Entry]
    stored: DataFrame
    columns: Sequence[str]

    def records(self) -> DataFrame:
        """Return each data record's ``line_no``, values (null if malformed) and ``fault``."""
        return self.stored.filter("record_no > 0").selectExpr(
            "line_no", *self.columns, "fault"
        )

    def rows(self) -> DataFrame:
        """Return the ``line_no`` and values of each valid data record."""
        valid_df = self.stored.filter("record_no > 0 AND fault IS NULL")
        return valid_df.selectExpr("line_no", *self.columns)

    def faults(self) -> DataFrame:
        """Return each malformed record's ``file``, ``record_no``, ``line`` and ``fault``.

        Data records are numbered from 1 within each file, and the header is record 0. ``line`` is
        the physical line number of the record's first error.
        """
        paths = from_json(
            lit(json.dumps([file.path for file in self.files])), "array<string>"
        )
        file = get(paths, expr("int(part)"))
        line = col("file_line")
        malformed_df = self.stored.filter("fault IS NOT NULL")
        return malformed_df.select(
            file.alias("file"), "record_no", line.alias("line"), "fault"
        )


def require_readable(extracts: Iterable[ParsedExtract]) -> None:
    """Raise ``ExtractError`` on malformed records, listing the first few and counting the rest."""
    errors_df = union_all(extract.faults() for extract in extracts)
    if first_errors := errors_df.orderBy("file", "record_no").take(
        _MAX_REPORTED_ERRORS
    ):
        messages = [
            f"{file}, {f'record {record_no}' if record_no else 'header'}: {error} (line {line})"
            for file, record_no, line, error in first_errors
        ]
        if n_remaining := errors_df.count() - len(first_errors):
            messages.append(f"and {n_remaining} more unreadable records")
        raise ExtractError("\n".join(messages))


@dataclass(frozen=True)
class Extract:
    """A CSV file, or a folder of part files sharing a header, whose header has been validated."""

    spark: SparkSession
    layout: Layout
    files: Sequence[filesystem.Entry]
    header: Sequence[str]
    encoding: Encoding

    def read(self, pad_short_records: bool = False) -> DataFrame:
        """Parse the extract into a materialized table of ``line_no`` and the layout's columns.

        ``line_no`` numbers data records from 1 across the part files, sorted by name. Only empty
        fields become null. With ``pad_short_records``, missing trailing fields are also null, and
        an extra ``was_short`` column flags the padded records.

        Raises:
            ExtractError: If a record is malformed or a part file has a different header.
        """
        parsed = self.parse(pad_short_records)
        require_readable([parsed])
        return parsed.rows()

    def parse(self, pad_short_records: bool = False) -> ParsedExtract:
        """Like ``read``, but mark the unreadable records instead of stopping at them.

        Raises:
            ExtractError: For a file that can't be read to its end, such as a damaged archive.
        """
        with steady_splits(self.spark), _wrap_file_read_errors(), ExitStack() as stack:
            scan = RecordScan(
                self.spark, self.files, self.layout.separator, self.encoding, stack
            )
            parsed_df = self._parsed(scan.records(), pad_short_records)
        records = parsed_df.filter("is_whole")
        if scan.has_pieces:
            multiline_df = assemble_multiline_records(parsed_df.filter("NOT is_whole"))
            records = records.union(self._parsed(multiline_df, pad_short_records))
        positions = self.layout.positions(self.header)
        columns = [
            f"field_{position} AS `{name}`" for name, position in positions.items()
        ]
        flags = [f"size < {len(self.header)} AS was_short"] if pad_short_records else []
        return ParsedExtract(self.files, records, [*columns, *flags])

    def _parsed(self, records: DataFrame, pad_short_records: bool) -> DataFrame:
        """Materialize the parsed fields of complete records and the text of multiline fragments."""
        stripped = expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
        fields = transform(
            split_fields(col("bare"), self.layout.separator), field_value
        )
        validated_df = (
            records.withColumn("bare", stripped)
            .withColumn("fields", fields)
            .withColumn("fault", coalesce("fault", self._misfit(pad_short_records)))
        )
        positions = sorted(set(self.layout.positions(self.header).values()))
        parsed_df = validated_df.selectExpr(
            *(*RECORD_KEY, "file_line", "is_whole", "fault", "size(fields) AS size"),
            "if(is_whole, NULL, text) AS text",
            *(
                f"if(fault IS NULL, get(fields, {n}), NULL) AS field_{n}"
                for n in positions
            ),
        )
        return materialize(parsed_df, "extract")

    def _misfit(self, pad_short_records: bool) -> Column:
        """Return the error for a complete record's header or field count mismatch, or null."""
        header_json = json.dumps([name or None for name in self.header])
        header_mismatch = ~col("fields").eqNullSafe(
            from_json(lit(header_json), "array<string>")
        )
        count_mismatch_sql = (
            f"size(fields) {'>' if pad_short_records else '<>'} {len(self.header)}"
        )
        message_sql = (
            f"size(fields) || ' fields where the header has {len(self.header)}'"
        )
        return when(
            expr("is_whole AND record_no = 0"),
            when(header_mismatch, "another header than the first part's"),
        ).when(expr(f"is_whole AND {count_mismatch_sql}"), expr(message_sql))


def open_extract(
    spark: SparkSession, path: str, layout: Layout, encoding: str = "UTF-8"
) -> Extract:
    """Locate an extract and validate its header without reading its records.

    ``encoding`` must be UTF-8 or an ASCII-compatible single-byte encoding, such as ISO-8859-1 or
    windows-1252.

    Raises:
        ExtractError: If the encoding is unsupported, the extract is missing or empty, or the header
            is unreadable or lacks one of the layout's columns.
    """
    try:
        declared_encoding = Encoding(encoding)
    except LookupError as error:
        raise ExtractError(f"{path}: {error}") from error
    files = [
        file
        for file in filesystem.list_entries(spark, path)
        if file.is_data and file.size
    ]
    if not files:
        raise ExtractError(f"{path} is missing or empty")
    header = _read_header(spark, files[0].path, layout.separator, declared_encoding)
    missing_columns = [
        f"{name} ({layout.columns[name]!r})"
        for name, position in layout.positions(header).items()
        if position is None
    ]
    if missing_columns:
        raise ExtractError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return Extract(spark, layout, files, header, declared_encoding)


@contextmanager
def _wrap_file_read_errors() -> Iterator[None]:
    """Re-raise Spark file read failures as ``ExtractError`` and let other errors propagate."""
    try:
        yield
    except Py4JJavaError as error:
        if match := _FAILED_FILE_REGEX.search(str(error)):
            raise ExtractError(
                f"{unquote(match[1])} can't be read to its end"
            ) from error
        raise


def _read_header(
    spark: SparkSession, path: str, separator: str, encoding: Encoding
) -> list[str]:
    """Return the fields of a file's first record without decoding the rest of the file."""
    try:
        with filesystem.open_bytes(spark, path) as file:
            if bom_encoding := detect_bom_encoding(file.peek()):
                if bom_encoding != "UTF-8" or not encoding.is_utf8:
                    conflict = (
                        f"marked as {bom_encoding}, but declared as {encoding.name}"
                    )
                    raise ExtractError(f"{path} is {conflict}")
                file.read(len(codecs.BOM_UTF8))
            lines = (line.decode(encoding.name) for line in file)
            header = next(filter(None, csv.reader(lines, delimiter=separator)), [])
    except UnicodeDecodeError as error:
        raise ExtractError(
            f"{path}, header: bytes that are not valid {encoding.name}"
        ) from error
    except csv.Error as error:
        raise ExtractError(f"{path} has no readable header: {error}") from error
    except OSError as error:
        raise ExtractError(str(error)) from error
    if any("\0" in name for name in header):
        raise ExtractError(f"{path}, header: zero bytes, as in UTF-16 or a binary file")
    return header
