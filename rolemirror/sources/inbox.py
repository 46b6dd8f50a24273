"""Parse inbox files, which arrive as one row per file with the full CSV text in one column.

Every file has its own header, so column positions are resolved per file. Malformed content never
raises: invalid files and records are kept with a reject reason and don't affect other files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    sha2,
    shiftright,
    size,
    transform,
    translate,
    when,
)

from rolemirror.functions.csv_text import field_value, split_fields, split_records
from rolemirror.operators.joins import left_lookup
from rolemirror.operators.partitions import (
    get_num_shuffle_partitions,
    repartition_if_few_files,
)
from rolemirror.sources.layouts import INBOX_KINDS, Layout

WRONG_FIELD_COUNT = "wrong_field_count"
REJECTS_SCHEMA = "file_id bigint, file_name string, kind string, record_no bigint, reason string, record string"

_FILE_COLUMNS = ("file_id", "file_name", "kind")
_RUN_BITS = 10


def _get_header_positions(layout: Layout) -> Column:
    """Return the 1-based position of each layout column in ``header``, or 0 if it is missing."""
    header = col("header")
    if layout.loose_headers:
        header = transform(header, lambda text: translate(lower(text), " ", "_"))

    def find_position(header_or_index: str | int) -> Column:
        if isinstance(header_or_index, int):
            return when(
                size("header") > header_or_index, header_or_index + 1
            ).otherwise(0)
        return array_position(header, layout.spelled(header_or_index)).cast("int")

    return array(*map(find_position, layout.columns.values()))


def parse_files(
    files: DataFrame, layouts: Mapping[str, Layout] = INBOX_KINDS
) -> DataFrame:
    """Parse files of mixed kinds into records in a single pass.

    Returns one row per data record, numbered by ``record_no``. A rejected or header-only file
    produces one row with a null ``record_no``. ``reason`` is the reject reason for a file or record.
    Accepted records have the layout's ``values``; rejected records keep the raw ``record``.
    """

    def dispatch_by_kind(build_expr: Callable[[Layout], Column]) -> Column:
        kind = col("kind")
        return coalesce(
            *[
                when(kind == name, build_expr(layout))
                for name, layout in layouts.items()
            ]
        )

    def parse_fields(record: Column) -> Column:
        return dispatch_by_kind(lambda layout: split_fields(record, layout.separator))

    file_reject_reason = (
        when(~col("kind").isin(list(layouts)), "unknown_kind")
        .when(isnull("header"), "empty")
        .when(array_contains("positions", 0), "missing_columns")
    )
    records = dispatch_by_kind(
        lambda layout: split_records("file_text", layout.separator)
    )
    data_records = when(isnull("reason"), F.slice("records", 2, size("records")))
    records_df = (
        repartition_if_few_files(files, "file_id")
        .withColumn("records", records)
        .withColumn("header", transform(parse_fields(get("records", 0)), field_value))
        .withColumns(
            {
                "positions": dispatch_by_kind(_get_header_positions),
                "width": size("header"),
            }
        )
        .withColumn("reason", file_reject_reason)
        .select(
            *_FILE_COLUMNS,
            "positions",
            "width",
            "reason",
            posexplode_outer(data_records).alias("index", "record"),
        )
        # Each file arrives as one row. Once exploded, its records can be spread across tasks.
        .repartition(
            get_num_shuffle_partitions(files), "file_id", shiftright("index", _RUN_BITS)
        )
        .withColumn("fields", parse_fields(col("record")))
    )
    field_count_matches = array_size("fields") == col("width")
    selected_fields = transform(
        "positions", lambda position: get("fields", position - 1)
    )
    return records_df.select(
        *_FILE_COLUMNS,
        (col("index") + 1).cast("bigint").alias("record_no"),
        when(~field_count_matches, WRONG_FIELD_COUNT)
        .otherwise(col("reason"))
        .alias("reason"),
        when(~field_count_matches, col("record")).alias("record"),
        when(field_count_matches, transform(selected_fields, field_value)).alias(
            "values"
        ),
    )


def get_accepted_records(parsed_df: DataFrame, kind: str, layout: Layout) -> DataFrame:
    """Return the accepted records of one kind, with ``file_id``, ``record_no`` and named columns."""
    columns = [
        get("values", index).alias(name) for index, name in enumerate(layout.columns)
    ]
    accepted_df = parsed_df.filter((col("kind") == kind) & isnotnull("values"))
    return accepted_df.select("file_id", "record_no", *columns)


def get_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and records with their reject reasons."""
    return parsed_df.filter(isnotnull("reason")).drop("values")


def summarize_file_status(parsed_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its ``accepted`` and ``rejected`` record counts."""
    reason = F.max("reason")
    status = when(reason == WRONG_FIELD_COUNT, "bad_records").otherwise(reason)
    return parsed_df.groupBy("file_id", "kind").agg(
        coalesce(status, lit("ok")).alias("status"),
        count_if(isnotnull("record_no") & isnull("reason")).alias("accepted"),
        count_if(col("reason") == WRONG_FIELD_COUNT).alias("rejected"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with the same kind and content as an earlier file. Only digests are shuffled."""
    digests = files.select(
        *_FILE_COLUMNS, sha2("file_text", 256).alias("digest")
    ).dropna()
    first_ids = digests.groupBy("kind", "digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    duplicates = left_lookup(digests, first_ids, ["kind", "digest"]).filter(
        "file_id > first_file_id"
    )
    return duplicates.select(*_FILE_COLUMNS, "first_file_id")
