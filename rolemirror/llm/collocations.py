"""Collocations: frequent phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    row_number,
    size,
    spark_partition_id,
    split,
)

from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.phrase_counting import PhraseCounts
from rolemirror.operators.joins import inner_join
from rolemirror.operators.partitions import get_num_shuffle_partitions
from rolemirror.runtime.session import session_settings

_FAN_IN = 64


def score_collocations(counts: PhraseCounts, covered_percent: int = 100) -> DataFrame:
    """Score each frequent phrase of two or more words by its minimum lift over all split points.

    Returns ``lang``, ``phrase``, its ``count``, the ``left_count`` and ``right_count`` of the two
    parts, the language's ``n_words`` and the ``score``. The score is 1000 times the ratio of the
    observed count to the count expected if the parts were independent, computed in exact arithmetic
    and rounded down. Ties go to the first split point. A phrase is excluded if a longer phrase
    containing it accounts for at least ``covered_percent`` of its occurrences.
    """
    phrases = counts.phrases.withColumn("size", size(split("phrase", " ")))
    splits = phrases.filter("size > 1").withColumn(
        "cut", expr("explode(sequence(1, size - 1))")
    )
    for side, n_words_expr in (("left", "cut"), ("right", "cut - size")):
        part_counts = counts.phrases.toDF("lang", side, f"{side}_count")
        splits = inner_join(
            splits.withColumn(side, _slice_phrase(n_words_expr)),
            part_counts,
            ["lang", side],
        )
    score_expr = (
        "cast(count AS decimal(19)) * n_words * 1000"
        " div (cast(left_count AS decimal(19)) * right_count) AS score"
    )
    min_score_split = expr(
        f"min(struct({score_expr}, cut, left_count, right_count)) AS weakest"
    )
    scored_df = inner_join(splits, counts.languages, ["lang"])
    scored_df = scored_df.groupBy("lang", "phrase", "count", "n_words").agg(
        min_score_split
    )

    # A phrase is never more frequent than its subphrases, so only check phrases one word longer.
    subphrase = explode(
        array(_slice_phrase("size - 1"), _slice_phrase("1 - size"))
    ).alias("phrase")
    coverage = (
        phrases.filter("size > 2")
        .select("lang", subphrase, "count")
        .groupBy("lang", "phrase")
    )
    coverage = coverage.agg(F.max("count").alias("covered"))
    return (
        scored_df.join(coverage, ["lang", "phrase"], "left")
        .filter(f"covered IS NULL OR 100 * covered < {covered_percent:d} * count")
        .select("*", "weakest.*")
        .select(
            "lang", "phrase", "count", "left_count", "right_count", "n_words", "score"
        )
    )


def select_top_collocations(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` collocations per language, with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in byte order.
    Per-partition results are merged in a tree reduction, so a task merges at most ``_FAN_IN`` lists
    per language, however many partitions that language spans.
    """

    def top_k_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        ranked_df = df.withColumn("rank", row_number().over(window))
        return ranked_df.filter(col("rank") <= top_k)

    df, n_lists = scored_df.withColumn(
        "heat", spark_partition_id()
    ), get_num_shuffle_partitions(scored_df)
    while n_lists > _FAN_IN:
        n_lists = -(-n_lists // _FAN_IN)
        df = top_k_per_group(
            df.withColumn("heat", expr(f"heat div {_FAN_IN}")), "lang", "heat"
        )
    top_df = top_k_per_group(df.drop("heat", "rank"), "lang")
    # Up to this threshold, Spark applies the rank limit per partition before shuffling by language.
    settings = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_k)}
    with session_settings(scored_df.sparkSession, settings):
        return checkpoint_rows(top_df, "collocations")


def _slice_phrase(n_words_expr: str) -> Column:
    """Take ``n_words_expr`` words from the start of ``phrase``, or from its end if negative."""
    return expr(f"substring_index(phrase, ' ', {n_words_expr})")
