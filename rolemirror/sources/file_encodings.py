"""Detect each input file's encoding from its bytes, regardless of the declared encoding.

A file concatenated from two exports can mix UTF-8 lines with lines in a single-byte encoding, so
no one encoding decodes it correctly. Reading it as UTF-8 fails, but as ISO-8859-1 every byte is
valid and the accented characters in the UTF-8 lines silently turn into mojibake.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from rolemirror.operators.rows import union_labelled
from rolemirror.sources.csv_records import read_raw_lines
from rolemirror.sources.extracts import Extract, ExtractError

MIXED = "mixed"

_MAX_REPORTED_FILES = 5


def file_encodings(extracts: Mapping[str, Extract]) -> DataFrame:
    """Return the ``declared`` and ``found`` encodings per ``extract_name`` and ``file_name``.

    ``found`` is ``ASCII``, ``UTF-8``, ``one-byte`` or ``mixed``. ``n_lines`` counts all lines,
    including the header, ``n_utf8_lines`` counts non-ASCII lines that are valid UTF-8, and
    ``n_other_lines`` counts lines that are not valid UTF-8. Files are read in splits, and only the
    per-split counts are shuffled.
    """
    has_utf8 = col("n_utf8_lines") > 0
    has_other = col("n_other_lines") > 0
    detected = (
        when(has_utf8 & has_other, MIXED)
        .when(has_utf8, "UTF-8")
        .when(has_other, "one-byte")
    )
    counts = {name: _count_lines(extract) for name, extract in extracts.items()}
    return union_labelled(counts, "extract_name").withColumn(
        "found", detected.otherwise("ASCII")
    )


def require_no_mixed_encodings(extracts: Mapping[str, Extract]) -> None:
    """Raise ``ExtractError`` if a file declared as single-byte contains mixed encodings.

    UTF-8 extracts are skipped, since reading them already rejects lines that are not valid UTF-8.
    """
    single_byte_extracts = {
        name: extract
        for name, extract in extracts.items()
        if not extract.encoding.is_utf8
    }
    if not single_byte_extracts:
        return
    mixed_df = file_encodings(single_byte_extracts).filter(col("found") == MIXED)
    if mixed_files := mixed_df.orderBy("extract_name", "file_name").take(
        _MAX_REPORTED_FILES
    ):
        raise ExtractError(
            "\n".join(
                f"{file.file_name} of {file.extract_name} mixes encodings: it is declared as "
                f"{file.declared}, but {file.n_utf8_lines} of its {file.n_lines} lines are UTF-8"
                for file in mixed_files
            )
        )


def _count_lines(extract: Extract) -> DataFrame:
    # Spark reports URI-encoded file names. Escape "+" so url_decode doesn't turn it into a space.
    file_name_sql = "url_decode(replace(file_name, '+', '%2B'))"
    lines = read_raw_lines(extract.spark, extract.files).select(
        "_metadata.file_name", "value"
    )
    counts_df = lines.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr(
            "count_if(octet_length(value) > length(try_validate_utf8(value))) AS n_utf8_lines"
        ),
        expr("count_if(NOT is_valid_utf8(value)) AS n_other_lines"),
    )
    return counts_df.withColumns(
        {"file_name": expr(file_name_sql), "declared": lit(extract.encoding.name)}
    )
