"""Reporting lines in the staff directory and in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when

from rolemirror.config import SyncConfig
from rolemirror.functions.people import is_account_open
from rolemirror.operators.graphs import follow_chains
from rolemirror.operators.joins import anti_join, flag_present
from rolemirror.operators.rows import keep_first
from rolemirror.plans.directory import deduplicate_staff
from rolemirror.sources.layouts import SUPERVISOR_COLUMNS


def missing_supervisors(directory: DataFrame) -> DataFrame:
    """Return supervisors missing from the directory, with their reference count at each level."""
    references = directory.unpivot(
        [], list(SUPERVISOR_COLUMNS), "level", "hr_id"
    ).dropna()
    level_counts = [
        count_if(col("level") == column).alias(column.replace("hr_id", "rows"))
        for column in SUPERVISOR_COLUMNS
    ]
    missing = anti_join(
        references.groupBy("hr_id").agg(*level_counts), directory, ["hr_id"]
    )
    return missing.withColumnRenamed("hr_id", "supervisor_hr_id")


def supervisor_chains(directory: DataFrame) -> DataFrame:
    """Classify how each reporting line ends: at the ``top``, a ``missing`` person or a ``loop``."""
    staff = deduplicate_staff(directory.filter("hr_id IS NOT NULL"))
    chains = follow_chains(staff.selectExpr("hr_id AS node", "n1_hr_id AS target"))
    ending = (
        when(isnull("last"), "loop").when(isnull("target"), "top").otherwise("missing")
    )
    return chains.withColumn("ending", ending).selectExpr(
        "node AS hr_id", "ending", "last AS last_hr_id", "int(steps) AS depth"
    )


def nearest_open_supervisor(
    profiles: DataFrame, grants: DataFrame, config: SyncConfig
) -> DataFrame:
    """Return each closed account with its cost centre count and its nearest open supervisor."""
    users = keep_first(profiles.filter("username IS NOT NULL"), ["username"], "line_no")
    closed_users = users.filter(~is_account_open(config))
    chains = follow_chains(
        closed_users.selectExpr(
            "username AS node", "primary_supervisor_username AS target"
        )
    )
    # Traversal only stops at a supervisor who is not closed, so if that user exists, they are open.
    flagged = flag_present(
        chains, profiles.selectExpr("username AS target"), ["target"], "is_user"
    )
    replacements = flagged.selectExpr(
        "node AS username",
        "if(is_user, target, NULL) AS replacement",
        "if(is_user, int(steps) + 1, NULL) AS hops",
    )
    centre_counts = grants.groupBy("username").agg(
        count_distinct("cost_centre_code").alias("centres")
    )
    return replacements.join(centre_counts, "username", "left").fillna({"centres": 0})
