"""Build, load and validate the persisted cost centre, user and assignment tables."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rolemirror.config import SyncConfig
from rolemirror.operators.constraints import (
    key_violations,
    orphan_rows,
    require_no_violations,
)
from rolemirror.plans import roster
from rolemirror.sources.dataset import SCHEMAS
from rolemirror.sources.tables import Tables, TableStore

# Maps each table to the name of its copy in a dataset.
DATASET_NAMES = {
    "cost_centres": "stored_centres",
    "users": "stored_users",
    "cc_users": "stored_assignments",
}
TABLE_SCHEMAS = {
    name: SCHEMAS[dataset_name] for name, dataset_name in DATASET_NAMES.items()
}


def open_tables(spark: SparkSession, output_dir: str) -> TableStore:
    """Return the table store under ``output_dir``."""
    return TableStore(spark, posixpath.join(output_dir, "tables"), TABLE_SCHEMAS)


def import_tables(
    store: TableStore, dataset: Tables, names: Iterable[str] = DATASET_NAMES
) -> None:
    """Seed missing tables from a dataset without validating constraints."""
    missing_tables = [name for name in names if not store.part_count(name)]
    store.commit({name: dataset[DATASET_NAMES[name]] for name in missing_tables})


def read_current_table(store: TableStore, dataset: Tables, name: str) -> DataFrame:
    """Read a table from the store, falling back to the dataset if it hasn't been written yet."""
    return store.read(name) if store.part_count(name) else dataset[DATASET_NAMES[name]]


def build_source_tables(
    source_df: DataFrame, config: SyncConfig, per: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the cost centre, user and assignment tables from a weekly source extract."""
    mentions_df = roster.get_valid_mentions(source_df, config)
    return {
        "cost_centres": roster.cost_centre_dim(source_df, config, per),
        "users": roster.people_dim(mentions_df, config, per),
        "cc_users": roster.assignment_bridge(mentions_df, per),
    }


def check_tables(tables: Tables) -> None:
    """Raise ``ConstraintError`` on any primary, unique or foreign key violation."""
    centres_df = tables["cost_centres"]
    users_df = tables["users"]
    assignments_df = tables["cc_users"]
    require_no_violations(
        {
            "cost_centres key": key_violations(
                centres_df, ["cost_centre_code"], primary=True
            ),
            "users key": key_violations(users_df, ["user_id"], primary=True),
            "cc_users key": key_violations(
                assignments_df, roster.ASSIGNMENT_KEY, primary=False
            ),
            "cc_users without cost centre": orphan_rows(
                assignments_df, centres_df, ["cost_centre_code"]
            ),
            "cc_users without user": orphan_rows(assignments_df, users_df, ["user_id"]),
        }
    )
