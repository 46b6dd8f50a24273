"""Graph algorithms whose iteration count grows only logarithmically with path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, min_by, xxhash64

from rolemirror.operators.joins import left_lookup
from rolemirror.operators.rows import union_all
from rolemirror.runtime.workspace import materialize

_JUMPS_PER_PASS = 3
_WALK_STRUCT_EXPR = "struct(last, target, steps, has_ended)"


def follow_chains(edges: DataFrame) -> DataFrame:
    """Follow ``target`` pointers from each ``node`` until reaching a target that is not a node.

    Both ``edges`` and the result have one row per non-null ``node``. In the result, ``last`` is the
    final node of the walk, ``steps`` is the number of hops to it, and ``target`` is what it points
    to, possibly null. All three are null for a walk that enters a cycle.

    Each pass uses pointer jumping: an active walk is extended by the walks it reaches, multiplying
    its length. The shortest active walk that can terminate always does so in the next pass, so once
    a pass completes none, only cycles remain. No chain is ever collected into a single task.
    """
    initial_exprs = (
        "node",
        "node AS last",
        "target",
        "0L AS steps",
        "target IS NULL AS has_ended",
    )
    current = materialize(edges.selectExpr(*initial_exprs), "walks")
    completed: list[DataFrame] = []
    prev_active_count = None
    while True:
        completed.append(current.filter("has_ended"))
        active = current.filter("NOT has_ended")
        active_count = active.count()
        if active_count in (0, prev_active_count):
            return union_all([*completed, active.select("node")]).drop("has_ended")
        jump_table = union_all([*completed[:-1], current]).selectExpr(
            "node AS at", f"{_WALK_STRUCT_EXPR} AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, jump_table)
        current = materialize(active, "walks")
        prev_active_count = active_count


def _jump_pointers(walks: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Extend each active walk by the walk that starts at its target, or end it if there is none."""
    # Completed walks would all skew onto one join key, so each looks up its own node instead.
    probes = walks.selectExpr("*", "if(has_ended, node, target) AS at")
    joined = left_lookup(probes, jump_table, ["at"])
    return joined.withColumn("onward", expr("if(has_ended, NULL, onward)")).selectExpr(
        "node",
        "coalesce(onward.last, last) AS last",
        "if(onward IS NULL, target, onward.target) AS target",
        "steps + coalesce(onward.steps + 1, 0) AS steps",
        "coalesce(onward.has_ended, true) AS has_ended",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge ``(a, b)`` to another node.

    The label is one of the component's nodes. Each pass merges neighbouring nodes into groups and
    keeps only the edges between different groups, so the graph shrinks geometrically (randomised
    contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges.filter("a <> b"), "edges")
    while not edges.isEmpty():
        contractions.append(_group_neighbours(edges, seed=len(contractions)))
        for _ in ("a", "b"):
            # Relabel one endpoint and reverse the edge, so that both joins share their right side.
            relabeled = left_lookup(
                edges.withColumnRenamed("a", "node"), contractions[-1], ["node"]
            )
            edges = relabeled.selectExpr("b AS a", "component AS b")
        cross_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(cross_edges.distinct(), "edges")

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("a AS node", "b AS component")
    )
    for contraction in reversed(contractions):
        joined = left_lookup(
            contraction, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _group_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by following each node's lowest-hash neighbour for a few hops.

    Such a walk soon alternates between two nodes, and the smaller one becomes the group label.
    A star of any size therefore becomes one group, and a path splits into groups of several nodes.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, next)")
    min_neighbour = min_by("next", xxhash64("next", lit(seed))).alias("next")
    walks = pointers = materialize(
        symmetric_edges.groupBy("node").agg(min_neighbour), "steps"
    )
    for _ in range(2):
        walks = left_lookup(
            walks, pointers.toDF("next", "onward"), ["next"]
        ).selectExpr("node", "least(next, onward) AS component", "onward AS next")
    return materialize(walks.drop("next"), "groups")
