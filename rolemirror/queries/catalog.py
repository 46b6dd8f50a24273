"""Registry of queries by name, with an independent SQL implementation of each."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame

from rolemirror.queries import (
    access,
    audits,
    history,
    inbox,
    learning,
    maintenance,
    organisation,
    people,
    steps,
    streams,
)

MODULES = (
    people,
    access,
    maintenance,
    inbox,
    audits,
    history,
    streams,
    organisation,
    learning,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of each SQL file in ``sql/<module>``, keyed by file stem."""
    folders = (resources.files("rolemirror.queries") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def build_standalone_sql(query: str) -> str:
    """Prepend a query's direct and transitive ``-- uses:`` dependencies as CTEs."""

    def parse_dependencies(sql: str) -> list[str]:
        return " ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)).split()

    dependencies = {}
    pending = parse_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = parse_dependencies(sql_files()[name])
            pending += dependencies[name]
    if not dependencies:
        return query
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_files()[name]})" for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def get_equivalent_sql(name: str) -> str:
    """Return a query's equivalent DuckDB statement, which reads views named after the tables."""
    return build_standalone_sql(sql_files()[name])
