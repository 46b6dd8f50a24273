"""Partitioning helpers. Spark sizes tasks by input, which can under-parallelize expensive steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, unique_key: str) -> DataFrame:
    """Distribute rows across all shuffle partitions before a step that multiplies the row count."""
    # Without the hash, Spark would collapse this into an earlier shuffle and then coalesce that.
    return df.repartition(get_num_shuffle_partitions(df), xxhash64(unique_key))


def repartition_if_few_files(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file-based DataFrame across all cores if it has fewer files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 0 < len(df.inputFiles()) < num_cores:
        return df.repartition(num_cores, xxhash64(unique_key))
    return df


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition: the low 33 bits of Spark's monotonic id."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
