"""Inserts, updates, upserts and deletes on keyed tables, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, max_by, min_by, struct, when

from rolemirror.operators.joins import anti_join, flag_present
from rolemirror.operators.rows import keep_first


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Insert the earliest source row for each new key. The column ``inserted`` flags those rows."""
    new_rows = keep_first(source, keys, order_by).join(target, list(keys), "left_anti")
    return target.withColumn("inserted", lit(False)).unionByName(
        new_rows.select(*target.columns, lit(True).alias("inserted"))
    )


def update_columns(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching target rows with the column values in ``updates``, including nulls.

    ``updates`` must be unique on ``keys``. Keys that are not in the target are ignored.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    incoming = updates.select(*keys, struct(*update_cols).alias("_new"))
    merged = target.join(incoming, list(keys), "left")
    return merged.withColumns(
        _build_update_exprs(update_cols, "_new IS NOT NULL")
    ).select(*target.columns)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert whole rows into ``target``. ``source`` must be unique on ``keys``."""
    unchanged = target.join(source, list(keys), "left_anti")
    return unchanged.unionByName(source.select(*target.columns))


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Upsert source rows into ``target`` as if they were applied one by one in ``order_by`` order.

    ``update_cols`` take their values from the last source row for each key, including nulls. The
    other columns keep their target values or, for a new key, come from its first source row. The
    added column ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    insert_only_cols = [
        name for name in target.columns if name not in (*keys, *update_cols)
    ]
    last_values = [max_by(name, order_by).alias(name) for name in update_cols]
    first_values = [min_by(name, order_by).alias(name) for name in insert_only_cols]
    incoming = source.groupBy(*keys).agg(
        struct(*last_values, *first_values).alias("_new")
    )
    outcome = when(isnull("_is_stored"), "inserted").when(isnull("_new"), "kept")
    return (
        target.withColumn("_is_stored", lit(True))
        .join(incoming, list(keys), "full")
        .withColumns(_build_update_exprs(update_cols, "_new IS NOT NULL"))
        .withColumns(_build_update_exprs(insert_only_cols, "_is_stored IS NULL"))
        .select(*target.columns, outcome.otherwise("updated").alias("outcome"))
    )


def _build_update_exprs(columns: Sequence[str], condition: str) -> dict[str, Column]:
    """Build expressions that update each column from ``_new`` only where ``condition`` holds."""
    return {name: expr(f"if({condition}, _new.`{name}`, `{name}`)") for name in columns}


def delete_cascade(
    parents: DataFrame, children: DataFrame, deleted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Remove the ``deleted`` parents together with their children, and return both tables."""
    return parents.join(deleted, list(keys), "left_anti"), anti_join(
        children, deleted, keys
    )


def delete_set_null(
    parents: DataFrame, children: DataFrame, deleted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Remove the ``deleted`` parents, null their children's foreign key, and return both tables.

    The child table gains the column ``vacated``, which flags the rows that changed.
    """
    set_null_exprs = {key: when(~col("vacated"), col(key)) for key in keys}
    updated_children = flag_present(children, deleted, keys, "vacated").withColumns(
        set_null_exprs
    )
    remaining_parents = parents.join(deleted, list(keys), "left_anti")
    return remaining_parents, updated_children.select(*children.columns, "vacated")
