"""Primary, unique and foreign key checks that report constraint violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from rolemirror.operators.joins import anti_join
from rolemirror.operators.rows import row_counts


class ConstraintError(ValueError):
    """Raised when a table violates a constraint."""


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, keys))


def key_violations(df: DataFrame, keys: Sequence[str], *, primary: bool) -> DataFrame:
    """Return the key values that violate a primary or unique key, each with its ``row_count``.

    As in SQL, a key containing a null always violates a primary key and never a unique key.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    is_duplicate = col("row_count") > 1
    is_non_null = _all_keys_not_null(keys)
    return counts.filter(
        is_duplicate | ~is_non_null if primary else is_duplicate & is_non_null
    )


def orphan_rows(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the child rows whose foreign key matches no parent. A null foreign key is valid."""
    return anti_join(children.filter(_all_keys_not_null(keys)), parents, keys)


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Count the violations of several named rules in one query, and raise if there are any."""
    failed_rules = row_counts(violations, "rule").filter("row_count > 0").collect()
    if failed_rules:
        raise ConstraintError(
            "; ".join(f"{rule}: {count}" for rule, count in sorted(failed_rules))
        )
