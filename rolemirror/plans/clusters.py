"""Cluster directory rows and target accounts that are linked by shared ids or emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from rolemirror.functions.text import loosened
from rolemirror.operators.graphs import connected_components
from rolemirror.operators.joins import inner_join, left_lookup
from rolemirror.operators.rows import union_labelled
from rolemirror.runtime.workspace import materialize


def _build_nodes(directory: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one node per row of each table. An employee id may be a user id or a staff number."""
    directory_nodes = directory.selectExpr(
        "line_no", "2 * line_no AS node", "email", "user_id", "hr_id"
    )
    account_nodes = accounts.selectExpr(
        "line_no",
        "2 * line_no + 1 AS node",
        "email",
        "employee_id AS user_id",
        "employee_id AS hr_id",
    )
    return union_labelled(
        {"directory": directory_nodes, "account": account_nodes}, "origin"
    )


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Link nodes that share an identifier to one hub among them, instead of linking all pairs.

    An id only has a hub if it exists in the directory, so invalid employee ids don't link accounts.
    """
    identifiers = (
        nodes.withColumn("email", loosened("email"))
        .unpivot(["node", "origin"], ["email", "user_id", "hr_id"], "kind", "value")
        .filter("value <> ''")
    )
    hub_groups = identifiers.filter("kind = 'email' OR origin = 'directory'").groupBy(
        "kind", "value"
    )
    edges = inner_join(
        identifiers, hub_groups.agg(F.min("node").alias("hub")), ["kind", "value"]
    )
    return edges.selectExpr("node AS a", "hub AS b")


def identity_clusters(directory: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label every row with its cluster's identifier and size.

    A cluster is identified by its first directory row, or by its first account if it has none.
    """
    nodes = _build_nodes(directory, accounts)
    labelled = nodes.join(connected_components(_build_edges(nodes)), "node", "left")
    members = materialize(
        labelled.selectExpr(
            "origin", "line_no", "coalesce(component, node) AS component"
        ),
        "members",
    )
    first_staff_line = F.min(when(col("origin") == "directory", col("line_no")))
    clusters = members.groupBy("component").agg(
        when(first_staff_line.isNull(), "account")
        .otherwise("directory")
        .alias("cluster_origin"),
        coalesce(first_staff_line, F.min("line_no")).alias("cluster_line_no"),
        count("*").alias("cluster_size"),
    )
    return left_lookup(members, clusters, ["component"]).drop("component")
