"""Column expressions for parsing and serializing CSV text.

These work around two Spark limitations: ``from_csv`` requires one record per value and a single
schema, and the CSV writer rewrites embedded line breaks when the line terminator is CRLF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

CRLF = "\r\n"
BYTE_ORDER_MARK = "\ufeff"

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def _build_field_pattern(separator: str) -> str:
    """Build a field regex. Possessive quantifiers avoid backtracking and stack overflows."""
    return (
        rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+"
    )


def split_records(text: Column | str, separator: str) -> Column:
    """Split CSV text into raw records, dropping the BOM, line terminators and empty lines."""
    field_pattern = _build_field_pattern(separator)
    record_pattern = rf"(?:\A{BYTE_ORDER_MARK})?+({field_pattern}(?:{re.escape(separator)}{field_pattern})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(text, lit(record_pattern), 1), "")


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Test whether the first line of a record ends inside a quoted field."""
    field_pattern = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^{re.escape(separator)}]*+'
    return ~line.rlike(
        rf"\A{field_pattern}(?:{re.escape(separator)}{field_pattern})*+\z"
    )


def has_text_after_closing_quote(line: Column, separator: str) -> Column:
    """Test whether a line starting inside a quoted field has extra text after the closing quote."""
    return line.rlike(rf'\A(?:[^"]++|"")*+"(?!{re.escape(separator)}|\r?\z)')


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    terminated_field_pattern = (
        f"({_build_field_pattern(separator)}){re.escape(separator)}"
    )
    fields = regexp_extract_all(
        concat(record, lit(separator)), lit(terminated_field_pattern), 1
    )
    return when(record.contains('"'), fields).otherwise(
        split(record, re.escape(separator))
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    # Match consecutive quoted segments; each boundary between two segments is an escaped quote.
    unquoted = regexp_replace(field, r'\G"([^"]*+)"(?=("?))', "$1$2")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def format_csv_record(columns: Sequence[str], separator: str = ",") -> Column:
    """Serialize columns as a CSV record with minimal quoting and no line terminator."""

    def build_field_sql(column: str) -> str:
        value_sql = f"nvl(string(`{column}`), '')"
        needs_quoting = " OR ".join(
            f"contains({value_sql}, char({ord(c)}))" for c in f'"{CRLF}{separator}'
        )
        return f"""if({needs_quoting}, '"' || replace({value_sql}, '"', '""') || '"', {value_sql})"""

    record = expr(
        f"concat_ws(char({ord(separator)}), {', '.join(map(build_field_sql, columns))})"
    )
    # Quote a single empty field so that the record isn't read as an empty line.
    return record if len(columns) > 1 else when(record == "", '""').otherwise(record)
