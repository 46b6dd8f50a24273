"""Row-level operators for deduplication, union, search and counting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lit

from rolemirror.functions.text import any_matches


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given sort order.

    Spark applies this exact filter pattern both before and after the shuffle, so a hot key
    shuffles one row per input partition rather than all its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the earliest row. Null keys form one group."""
    return _first_row_per_key(df, keys, [asc(column) for column in order_by])


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the latest row. Null keys form one group."""
    return _first_row_per_key(df, keys, [desc(column) for column in order_by])


def first_rows(df: DataFrame, num_rows: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order, without a full sort."""
    return df.orderBy(*order_by).limit(num_rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, adding each table's name as the leading column ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def union_with_precedence(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames that are each unique on ``keys``. Later ones take precedence on conflict."""
    ranked_df = union_all(
        df.withColumn("_rank", lit(rank)) for rank, df in enumerate(dfs)
    )
    return keep_last(ranked_df, keys, "_rank").drop("_rank")


class RegexError(ValueError):
    """Raised when a search expression is not a valid regular expression."""


def validate_regex(spark: SparkSession, regex: str) -> None:
    """Compile the regex on the driver and raise ``RegexError`` if it is invalid.

    Otherwise Spark would only fail inside a task, or not at all on empty input.
    """
    try:
        spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException as error:
        reason = str(error).splitlines()[0]
        raise RegexError(f"invalid search expression {regex!r}: {reason}") from None


def search_text_columns(
    df: DataFrame, regex: str, match_case: bool = False
) -> DataFrame:
    """Return the rows in which any string column contains a match for ``regex``."""
    validate_regex(df.sparkSession, regex)
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.filter(any_matches(text_columns, regex, match_case))


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's name (in ``label_col``) and ``row_count``, using a single query."""
    row_count = count("*").alias("row_count")
    return union_labelled(
        {name: df.agg(row_count) for name, df in tables.items()}, label_col
    )
