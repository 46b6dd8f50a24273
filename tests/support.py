"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rolemirror.queries.catalog import get_equivalent_sql
from rolemirror.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings (missing keys are null, default type string)."""
    columns = [[*column.split(), "string"][:2] for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def add_part(dataset_dir: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Append a Parquet part file to a table in the dataset."""
    table_dir = dataset_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(SCHEMAS[table], rows), table_dir / f"{part_index}.parquet"
    )


def write_dataset(
    dataset_dir: Path, tables: Mapping[str, Sequence], parts: int = 1
) -> Path:
    """Write every dataset table round-robin across `parts` files. Omitted tables are empty."""
    for table, part_index in product(SCHEMAS, range(parts)):
        add_part(dataset_dir, table, tables.get(table, [])[part_index::parts])
    return dataset_dir


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_sql(dataset_dir: Path, statement: str) -> tuple[list[str], Counter]:
    """Run a SQL statement on a dataset with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = dataset_dir / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(statement)
        return result.columns, to_multiset(result.fetchall())


def run_sql_file(dataset_dir: Path, name: str) -> Counter:
    """Run one of the library's SQL files and return its rows."""
    return run_sql(dataset_dir, get_equivalent_sql(name))[1]


def read_csv_parts(csv_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read a directory of CSV part files with `csv.reader` and return the header and records."""
    headers, records = set(), []
    for part_path in sorted(csv_dir.glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as file:
            header, *part_records = csv.reader(file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]
