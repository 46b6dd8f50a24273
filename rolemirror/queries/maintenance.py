"""Maintenance of the tables in ``output_dir``, seeded from the dataset's ``stored_*`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolemirror.functions.text import concat_or_null
from rolemirror.jobs import tables
from rolemirror.operators import keyed
from rolemirror.operators.joins import anti_join
from rolemirror.operators.rows import union_labelled
from rolemirror.plans import roster
from rolemirror.plans.directory import DETAILS
from rolemirror.queries.common import resolve_output_folder, build_resolution
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.dataset import Dataset
from rolemirror.sources.tables import TableStore


def _store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return tables.open_tables(spark, resolve_output_folder(spark, output_dir))


def table_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the users table from the weekly file, filling missing columns with nulls."""
    store = _store(spark, output_dir)
    store.commit({"users": build_resolution(spark, data_dir).named})
    return store.read("users")


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the cost centres table with this week's data."""
    data = Dataset(spark, data_dir)
    store = _store(spark, output_dir)
    tables.import_tables(store, data, ["cost_centres"])
    store.commit(
        {"cost_centres": roster.cost_centre_dim(data["source_centres"], data.config)}
    )
    return store.read("cost_centres")


def load_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite all three tables from the weekly file if key checks pass, and return their rows."""
    data = Dataset(spark, data_dir)
    store = _store(spark, output_dir)
    tables.import_tables(store, data)
    source_tables = tables.build_source_tables(data["source_centres"], data.config)
    store.commit(source_tables, check=tables.check_tables)
    stored_tables = {name: store.read(name) for name in tables.TABLE_SCHEMAS}
    return union_labelled(stored_tables, "table_name").select(
        "table_name", "cost_centre_code", "name", "user_id", "fullname", "email", "role"
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert this week's new cost centres, leaving existing rows unchanged."""
    data = Dataset(spark, data_dir)
    store = _store(spark, output_dir)
    centres = tables.read_current_table(store, data, "cost_centres")
    lines = roster.filter_lines_with_code(data["source_centres"], data.config)
    merged = keyed.insert_if_absent(centres, lines, ["cost_centre_code"], "line_no")
    merged = materialize(merged, "cost-centres")
    store.commit({"cost_centres": merged})
    return merged


def upsert_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the whole directory into the users table, preserving existing users' full names."""
    data = Dataset(spark, data_dir)
    store = _store(spark, output_dir)
    users = tables.read_current_table(store, data, "users")
    staff = data["staff_directory"].filter("user_id IS NOT NULL")
    incoming = staff.withColumn(
        "fullname", concat_or_null(" ", "lastname", "firstname")
    )
    merged = keyed.upsert_columns(users, incoming, ["user_id"], DETAILS, "line_no")
    merged = materialize(merged, "users")
    store.commit({"users": merged})
    return merged


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade-delete cost centres absent from the weekly file; return the remaining assignments."""
    data = Dataset(spark, data_dir)
    store = _store(spark, output_dir)
    key = ["cost_centre_code"]
    centres = tables.read_current_table(store, data, "cost_centres")
    assignments = tables.read_current_table(store, data, "cc_users")
    to_delete = anti_join(
        centres, roster.filter_lines_with_code(data["source_centres"], data.config), key
    )
    centres, assignments = keyed.delete_cascade(
        centres, assignments, materialize(to_delete, "ended"), key
    )
    store.commit({"cost_centres": centres, "cc_users": assignments})
    return store.read("cc_users")


def delete_set_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete users absent from the weekly file; return all assignments, with those ids nulled."""
    data = Dataset(spark, data_dir)
    store = _store(spark, output_dir)
    key = ["user_id"]
    users = tables.read_current_table(store, data, "users")
    assignments = tables.read_current_table(store, data, "cc_users")
    to_delete = anti_join(
        users, roster.get_valid_mentions(data["source_centres"], data.config), key
    )
    users, assignments = keyed.delete_set_null(
        users, assignments, materialize(to_delete, "departed"), key
    )
    assignments = materialize(assignments, "assignments")
    store.commit({"users": users, "cc_users": assignments})
    return assignments
