"""Estimate the distribution of roles across users with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from rolemirror.config import SyncConfig
from rolemirror.plans.roster import get_valid_mentions
from rolemirror.runtime.workspace import materialize

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def people_per_entity(archive: DataFrame, config: SyncConfig) -> DataFrame:
    """Estimate distinct role holders per entity, by week and overall (null ``week_date``).

    HyperLogLog sketches are built once per week and merged for the overall estimate.
    """
    sketch = hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch")
    weekly_sketches = (
        get_valid_mentions(archive, config).groupBy("entity", "week_date").agg(sketch)
    )
    grouped = weekly_sketches.groupingSets(
        [["entity", "week_date"], ["entity"]], "entity", "week_date"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("people"))


def workload_quantiles(grants: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the cost centre count per account for each target role."""
    valid_grants = grants.select("role", "username", "cost_centre_code").dropna()
    workloads = (
        valid_grants.distinct()
        .groupBy("role", "username")
        .agg(count("*").alias("load"))
    )
    quantiles = percentile_approx("load", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return workloads.groupBy("role").agg(
        count("*").alias("holders"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("load").alias("max_load"),
    )


def heavy_usernames(grants: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find usernames that hold at least ``1 / inverse_support`` of the target's assignments.

    A frequent-items pass yields at most ``2 * inverse_support`` candidates with no false negatives.
    A second scan counts only those candidates, so the long tail of usernames is never shuffled.
    """
    usernames = grants.select("username").dropna()
    frequent_items = usernames.freqItems(["username"], 1 / (2 * inverse_support))
    candidates = broadcast(
        frequent_items.selectExpr("explode(username_freqItems) AS suspect")
    )
    # Non-candidate usernames fall into the null group, which counts only towards the total.
    joined = usernames.join(candidates, col("username") == col("suspect"), "left")
    counts = joined.groupBy("suspect").count().toDF("username", "estimated_rows")
    counts = materialize(counts, "suspects")
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.dropna().filter(col("estimated_rows") * inverse_support >= total)
