"""Normalise the weekly file into cost centre and user dimensions and an assignment bridge table.

The file has one row per cost centre and lists the holders of each role in a single cell, as
``Name (id), Name (id)``. Functions that accept ``group_cols`` can process multiple files at once:
those columns identify the source file and are retained in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, split, when

from rolemirror.config import SyncConfig
from rolemirror.functions.people import (
    extract_person_id,
    extract_person_name,
    lookup_role_value,
)
from rolemirror.functions.text import pad_code, strip_white_space
from rolemirror.operators.rows import keep_first, keep_last

ASSIGNMENT_KEY = ("cost_centre_code", "user_id", "role")


def pad_numeric_codes(df: DataFrame, config: SyncConfig) -> DataFrame:
    """Restore the leading zeros that spreadsheets strip from ``cost_centre_code``."""
    padded = pad_code(col("cost_centre_code"), config.code_width)
    return df.withColumn("cost_centre_code", padded)


def filter_lines_with_code(source: DataFrame, config: SyncConfig) -> DataFrame:
    """Drop rows with a null cost centre code and zero-pad numeric codes."""
    return pad_numeric_codes(source.filter("cost_centre_code IS NOT NULL"), config)


def unpivot_roles(df: DataFrame, config: SyncConfig) -> DataFrame:
    """Unpivot the role columns into rows with a ``role`` and its list of ``people``."""
    role_names = {role.source_column: role.name for role in config.roles}
    id_cols = [name for name in df.columns if name not in role_names]
    value_cols = [col(column).alias(name) for column, name in role_names.items()]
    return df.unpivot(id_cols, value_cols, "role", "people")


def explode_people(df: DataFrame, column: str) -> DataFrame:
    """Explode a comma-separated list of people into one row per non-empty entry.

    Adds ``list_pos``, the trimmed entry as ``token``, and the parsed ``user_id`` and ``fullname``,
    both of which are null if the entry is malformed.
    """
    entry = col("_entry")
    return (
        df.select("*", posexplode(split(column, ",")).alias("list_pos", "_entry"))
        .withColumns(
            {"token": strip_white_space(entry), "user_id": extract_person_id(entry)}
        )
        .withColumn("fullname", when(isnotnull("user_id"), extract_person_name(entry)))
        .filter("user_id IS NOT NULL OR token <> ''")
        .drop(column, "_entry")
    )


def people_mentions(source: DataFrame, config: SyncConfig) -> DataFrame:
    """Return all role list entries, including malformed ones, with their other source columns."""
    return explode_people(
        unpivot_roles(pad_numeric_codes(source, config), config), "people"
    )


def get_valid_mentions(source: DataFrame, config: SyncConfig) -> DataFrame:
    """Return mentions that have both a cost centre and a user ID."""
    rows_with_code = source.filter("cost_centre_code IS NOT NULL")
    return people_mentions(rows_with_code, config).filter("user_id IS NOT NULL")


def first_centre_lines(
    source: DataFrame, config: SyncConfig, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by padded cost centre code, keeping the first row in file order."""
    return keep_first(
        filter_lines_with_code(source, config),
        [*group_cols, "cost_centre_code"],
        "line_no",
    )


def cost_centre_dim(
    source: DataFrame, config: SyncConfig, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the cost centre dimension, with one name per code."""
    return first_centre_lines(source, config, group_cols).select(
        *group_cols, "cost_centre_code", "name"
    )


def people_dim(
    mentions: DataFrame, config: SyncConfig, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the user dimension, keeping each ID's last name entry by role order, then file order."""
    role_rank = lookup_role_value(config, config.roles.index)
    deduplicated = keep_last(
        mentions, [*group_cols, "user_id"], role_rank, "line_no", "list_pos"
    )
    return deduplicated.select(*group_cols, "user_id", "fullname")


def assignment_bridge(mentions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return distinct (cost centre, user, role) assignments, combining rows that share a code."""
    return mentions.select(*group_cols, *ASSIGNMENT_KEY).distinct()
