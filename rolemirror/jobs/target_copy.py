"""Dry run of the assignment uploads against a stored copy of the target table."""

from __future__ import annotations

import posixpath
from collections import ChainMap
from dataclasses import replace

from pyspark.sql import DataFrame

from rolemirror.functions.people import target_label
from rolemirror.operators.constraints import require_no_violations
from rolemirror.operators.rows import union_labelled
from rolemirror.plans.access import GRANT_KEY, AccessDiff
from rolemirror.sources.dataset import SCHEMAS
from rolemirror.sources.tables import Tables, TableStore

_TABLE = "target_assignments"


def apply_to_target_copy(diff: AccessDiff, output_dir: str) -> DataFrame:
    """Apply the diff to a copy of the target assignments, then commit and return the result.

    The ``origin`` column marks each row as ``kept`` or ``added``.

    Raises:
        ConstraintError: If a second sync against the result would still produce changes.
    """
    current_df = diff.extracts[_TABLE]
    additions_df = diff.to_add.select(
        *GRANT_KEY, target_label(diff.config).alias("role")
    ).distinct()
    dfs_by_origin = {
        "kept": current_df.join(diff.to_delete, "line_no", "left_anti"),
        "added": additions_df,
    }

    def require_in_sync(tables: Tables) -> None:
        remaining_diff = replace(diff, extracts=ChainMap(dict(tables), diff.extracts))
        require_no_violations(
            {
                "left to add": remaining_diff.to_add,
                "left to delete": remaining_diff.to_delete,
            }
        )

    schemas = {_TABLE: f"{SCHEMAS[_TABLE]}, origin string"}
    store = TableStore(
        current_df.sparkSession, posixpath.join(output_dir, "target_copy"), schemas
    )
    store.commit(
        {_TABLE: union_labelled(dfs_by_origin, "origin")}, check=require_in_sync
    )
    return store.read(_TABLE)
