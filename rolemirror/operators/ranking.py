"""Rank rows within groups that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, shiftright


def rank_descending(
    df: DataFrame,
    group_col: str,
    score_col: str,
    id_col: str,
    rank_col: str,
    block_bits: int = 20,
) -> DataFrame:
    """Add a 1-based ``rank_col`` within each group, by descending score, then descending id.

    A plain window would sort a whole group in one task. Instead, each group is split into blocks by
    score and by ranges of ``2 ** block_bits`` ids. Rows are ranked within their block, then offset
    by a running total of block sizes per group. This suits low-cardinality scores. The group, score
    and id columns must be non-null, and ``id_col`` must be an integer unique within its group.
    """
    block_keys = [group_col, score_col, "_range"]
    bucketed = df.withColumn("_range", shiftright(id_col, block_bits))
    group_window = Window.partitionBy(group_col).orderBy(
        desc(score_col), desc("_range")
    )
    offsets = (
        bucketed.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(group_window) - col("count")).alias("_offset"),
        )
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*block_keys).orderBy(desc(id_col))
    )
    rank_in_group = (col("_offset") + rank_in_block).alias(rank_col)
    return bucketed.join(offsets, block_keys).select(*df.columns, rank_in_group)
