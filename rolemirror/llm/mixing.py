"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Targets are marginal distributions over dimensions such as source, language and topic, rather than
a joint distribution. Raking (Deming and Stephan, 1940) fits one factor per dimension value, such
that sampling each document with the product of its factors meets all the targets at once.

``fit_mixture`` takes targets for explicitly listed values, so sampling needs only a projection. To
target every value in the corpus regardless of cardinality, use ``compute_smoothed_shares`` and
``fit_probabilities``, which return DataFrames.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rolemirror.llm.columns import string_array
from rolemirror.llm.packing import iter_rows, sum_vectors
from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.raking import MAX_SWEEPS, Cells, rake
from rolemirror.operators.joins import left_lookup

logger = logging.getLogger(__name__)

# Maps column -> value -> weight. ``REST`` covers null and all unlisted values.
Targets = Mapping[str, Mapping[str | None, float]]
REST = None
MAX_CELLS = 2_000_000

_RANDOM_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    Attributes:
        values: The values listed in the targets, by column.
        log_factors: Log factors by column: ``REST`` first, then each listed value.
        expected_tokens: Expected number of tokens in a sample.
        gap: Maximum absolute difference between a target share and its expected share. Close to 0
            unless the targets conflict on this corpus.
    """

    values: Mapping[str, Sequence[str]]
    log_factors: Mapping[str, Sequence[float]]
    expected_tokens: float
    gap: float

    def probability(self) -> Column:
        """Return the sampling probability as an expression over the fitted columns."""
        log_terms = (
            lit([*self.log_factors[column]])[_value_index(column, values)]
            for column, values in self.values.items()
        )
        return exp(least(sum(log_terms), lit(0.0)))


def is_sampled(doc_id: Column, probability: Column, seed: int = 0) -> Column:
    """Return a sampling predicate that hashes ``doc_id`` and the seed, so retries are repeatable.

    Rows with the same id get the same random number, as do all rows with a null id.
    """
    bits = shiftrightunsigned(
        xxhash64(lit(seed), doc_id.cast("long")), 64 - _RANDOM_BITS
    )
    return bits / (1 << _RANDOM_BITS) < probability


def compute_token_totals(
    docs: DataFrame, columns: Sequence[str], token_count: Column
) -> DataFrame:
    """Compute ``n_tokens`` per combination of values, treating null or negative counts as 0."""
    group_keys = (col(column).cast("string").alias(column) for column in columns)
    total = F.sum(greatest(token_count.cast("long"), lit(0))).alias("n_tokens")
    return checkpoint_rows(docs.groupBy(*group_keys).agg(total), "token-totals")


def compute_smoothed_shares(
    totals: DataFrame, exponent: float = 0.5, max_boost: float = 1.25
) -> DataFrame:
    """Compute smoothed targets by raising each token share to ``exponent`` and renormalizing.

    ``totals`` is the output of ``compute_token_totals``. Returns one row per ``dimension`` and
    ``value``, including null, with its ``n_tokens`` and target ``share``. Shares are capped at
    ``max_boost`` times their original size, since rare values have few tokens available. The excess
    is redistributed to the other values.
    """
    columns = totals.drop("n_tokens").columns
    marginals = checkpoint_rows(
        _group_by_dimension_value(totals, columns).agg(
            F.sum("n_tokens").alias("n_tokens")
        ),
        "values",
    )
    total = totals.agg(F.sum("n_tokens")).first()[0] or 1
    tokens = col("n_tokens")
    weight = when(tokens > 0, F.pow(tokens / total, exponent)).otherwise(0.0)
    cap = tokens / total * max_boost

    # Increase each dimension's scale factor until no additional value hits its cap.
    scales = dict.fromkeys(columns, 0.0)
    while True:
        scale = map_from_arrays(lit(columns), lit([*scales.values()]))[col("dimension")]
        is_capped = weight * scale > cap
        sums = marginals.groupBy("dimension").agg(
            F.sum(when(is_capped, tokens).otherwise(0)),
            _deterministic_sum(when(~is_capped, weight)),
        )
        new_scales = scales | {
            column: max(
                scales[column],
                (1 - max_boost * capped_tokens / total) / uncapped_weight,
            )
            for column, capped_tokens, uncapped_weight in sums.collect()
            if uncapped_weight
        }
        if new_scales == scales:
            return marginals.withColumn("share", least(weight * scale, cap))
        scales = new_scales


def add_nested_shares(
    totals: DataFrame,
    shares: DataFrame,
    column: str,
    within: str,
    exponent: float = 0.5,
    max_boost: float = 1.1,
) -> DataFrame:
    """Add targets for a low-cardinality ``column``, smoothed separately per ``within`` value.

    For example, most topics occur mainly in one language. Smoothing them across the corpus would
    conflict with the language targets in ``shares``; smoothing them per language never does.
    """
    parent_window = Window.partitionBy("value")
    ordered_window = parent_window.orderBy("n_tokens", column)
    pairs = totals.groupBy(col(within).alias("value"), column)
    pairs = pairs.agg(F.sum("n_tokens").alias("n_tokens"))
    pairs = pairs.withColumn(
        "part", try_divide("n_tokens", F.sum("n_tokens").over(parent_window))
    )
    weight = F.pow("part", exponent)
    cap = col("part") * max_boost
    # Each candidate scale assumes only the rarer values are capped; the maximum is the correct one.
    capped_share = F.sum(cap).over(ordered_window) - cap
    uncapped_weight = F.sum(weight).over(
        ordered_window.rowsBetween(0, Window.unboundedFollowing)
    )
    pairs = pairs.withColumn("scale", try_divide(1 - capped_share, uncapped_weight))
    pairs = pairs.withColumn(
        "part", least(weight * F.max("scale").over(parent_window), cap)
    )

    parent_shares = shares.filter(col("dimension") == within).select("value", "share")
    share = coalesce(_deterministic_sum(col("share") * col("part")), lit(0.0))
    grouped = _null_safe_lookup(pairs, parent_shares, ["value"]).groupBy(
        lit(column), column
    )
    return checkpoint_rows(
        shares.union(grouped.agg(F.sum("n_tokens"), share)), "shares"
    )


def collect_smoothed_targets(
    totals: DataFrame, exponent: float = 0.5, max_boost: float = 1.25
) -> Targets:
    """Collect all smoothed shares as targets for ``fit_mixture``; ``REST`` covers only null."""
    targets = {column: {} for column in totals.drop("n_tokens").columns}
    for row in _collect_shares(
        compute_smoothed_shares(totals, exponent, max_boost)
    ).to_pylist():
        targets[row["dimension"]][row["value"]] = row["share"]
    return targets


def fit_probabilities(
    totals: DataFrame,
    shares: DataFrame,
    fraction: float = 0.7,
    local_cells: int = 200_000,
) -> DataFrame:
    """Rake token ``totals`` to target ``shares`` and add a ``probability`` per combination.

    The sample is sized as in ``fit_mixture``; use ``compute_achieved_shares`` to check the fit. One
    dimension may have unbounded cardinality, and the others up to ``MAX_CELLS`` values in total.
    The combinations are checkpointed once, in groups of about ``local_cells``, so each sweep is
    read-only. A single group is collected and fitted on the driver, with identical results.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"cannot sample {fraction} of the tokens")
    columns = totals.drop("n_tokens").columns
    n_cells, total = totals.selectExpr("count(*)", "greatest(sum(n_tokens), 1)").first()
    dim_stats = shares.groupBy("dimension").agg(
        count("*"), F.min(try_divide("n_tokens", "share"))
    )
    dim_stats = {
        column: (n_values, max_tokens or 0.0)
        for column, n_values, max_tokens in dim_stats.collect()
    }
    sample_fraction = min(
        [fraction, *(max_tokens / total for _, max_tokens in dim_stats.values())]
    )
    lead_dim, *other_dims = sorted(
        columns, key=lambda column: -dim_stats.get(column, [0])[0]
    )

    other_shares = _collect_shares(shares.filter(col("dimension") != lead_dim))
    dim_tables = [
        other_shares.filter(pc.equal(other_shares["dimension"], column))
        for column in other_dims
    ]
    lead_shares = shares.filter(col("dimension") == lead_dim).select("value", "share")
    cells_df = _null_safe_lookup(
        totals, lead_shares.toDF(lead_dim, "_share"), [lead_dim]
    )
    n_groups = n_cells // (local_cells + 1) + 1
    group_key = pmod(xxhash64(lead_dim), lit(n_groups))
    sorted_cells = sort_array(collect_list(struct(*totals.columns, "_share"))).alias(
        "cells"
    )
    groups = checkpoint_rows(
        cells_df.groupBy(group_key).agg(sorted_cells).select("cells"), "raking-cells"
    )

    def read_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Cells]]:
        for row in iter_rows(batches):
            batch = pa.RecordBatch.from_struct_array(row["cells"].values)
            lead_codes = batch[lead_dim].dictionary_encode("encode").indices.to_numpy()
            lead_targets = (
                batch["_share"].to_numpy()[np.unique(lead_codes, return_index=True)[1]]
                * sample_fraction
            )
            axes = [
                pc.index_in(batch[c], table["value"]).to_numpy()
                for c, table in zip(other_dims, dim_tables)
            ]
            yield batch, Cells(
                batch["n_tokens"].to_numpy() / total, lead_codes, lead_targets, axes
            )

    def compute_distributed_margins(
        log_factors: Sequence[np.ndarray], dimension: int
    ) -> np.ndarray:
        def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                cells.margins(log_factors, dimension)
                for _, cells in read_groups(batches)
            )

        return sum_vectors(
            groups,
            compute_margins,
            2 * len(dim_tables[dimension]),
            len(groups.inputFiles()),
        )

    local_group = (
        next(read_groups(groups.toArrow().to_batches()), None)
        if n_groups == 1
        else None
    )
    targets = [table["share"].to_numpy() * sample_fraction for table in dim_tables]
    fitted_log_factors = _fit_log_factors(
        local_group[1].margins if local_group else compute_distributed_margins, targets
    )

    def add_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, cells in read_groups(batches):
            probabilities = pa.array(
                np.exp(cells.solved(fitted_log_factors)[1].clip(max=0))
            )
            yield batch.drop_columns("_share").append_column(
                "probability", probabilities
            )

    schema = totals.withColumn("probability", lit(0.0)).schema
    return checkpoint_rows(
        groups.mapInArrow(add_probabilities, schema), "probabilities"
    )


def compute_achieved_shares(probabilities: DataFrame, shares: DataFrame) -> DataFrame:
    """Return each target ``share`` with its expected sample share (``reached``) and the ``gap``.

    Gaps are close to 0 unless the targets conflict on this corpus.
    """
    columns = probabilities.drop("n_tokens", "probability").columns
    sampled = probabilities.withColumn("n_tokens", col("n_tokens") * col("probability"))
    total = sampled.agg(_deterministic_sum(col("n_tokens"))).first()[0] or 1
    achieved_share = (_deterministic_sum(col("n_tokens")) / total).alias("reached")
    joined = _null_safe_lookup(
        shares,
        _group_by_dimension_value(sampled, columns).agg(achieved_share),
        ["dimension", "value"],
    )
    return joined.withColumn("gap", F.abs(col("reached") - col("share")))


def with_probability(docs: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Join each row to its fitted ``probability``, replacing any existing column of that name."""
    columns = probabilities.drop("n_tokens", "probability").columns
    return _null_safe_lookup(
        docs.drop("probability"), probabilities.drop("n_tokens"), columns
    )


def _group_by_dimension_value(totals: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Unpivot ``columns`` and group ``n_tokens`` by ``dimension`` and ``value``."""
    pairs = (struct(lit(c).alias("dimension"), col(c).alias("value")) for c in columns)
    return totals.select(inline(array(*pairs)), "n_tokens").groupBy(
        "dimension", "value"
    )


def _collect_shares(shares: DataFrame) -> pa.Table:
    if shares.count() > MAX_CELLS:
        raise ValueError(f"cannot fetch the targets of over {MAX_CELLS} values")
    return shares.toArrow().sort_by("value").combine_chunks()


def _null_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with unique keys. The join key is an array so that nulls match."""
    join_key = array(*(col(column).cast("string") for column in key_columns)).alias(
        "key"
    )
    keyed_lookup = lookup_df.select(
        join_key, struct(*lookup_df.drop(*key_columns).columns).alias("found")
    )
    joined = left_lookup(
        df.select(join_key, struct("*").alias("row")), keyed_lookup, ["key"]
    )
    return joined.select("row.*", "found.*")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that rounding does not depend on row order."""
    return F.sum(values.cast("decimal(38, 20)")).cast("double")


def _fit_log_factors(
    margins_fn: Callable, targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    log_factors, converged = rake(margins_fn, targets)
    if not converged:
        logger.warning(
            "raking was still moving after %d sweeps; see its gap", MAX_SWEEPS
        )
    return log_factors


def fit_mixture(totals: DataFrame, targets: Targets, fraction: float = 0.7) -> Mixture:
    """Rake token ``totals`` to the targets, for a sample of ``fraction`` of all tokens.

    Sampling is without replacement. If a value has too few tokens for its share, the sample shrinks
    to preserve the shares. Values with no weight are excluded, and the weight of values with no
    tokens is redistributed. If no tokens remain, every probability is 0.
    """
    if not targets or any(
        weight < 0 for target in targets.values() for weight in target.values()
    ):
        raise ValueError("targets need at least one column, and no negative weight")
    if not 0 < fraction <= 1:
        raise ValueError(f"cannot sample {fraction} of the tokens")
    values = {
        column: [v for v in target if v is not REST]
        for column, target in targets.items()
    }
    if math.prod(len(categories) + 1 for categories in values.values()) > MAX_CELLS:
        raise ValueError(
            f"the targets have over {MAX_CELLS} combinations; leave some to REST"
        )

    index_columns = [
        _value_index(column, categories).alias(column)
        for column, categories in values.items()
    ]
    cells = (
        totals.groupBy(*index_columns)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .orderBy(*values)
    )
    cells = cells.toArrow()
    weights = [
        np.array(
            [targets[column].get(value, 0) for value in (REST, *categories)], float
        )
        for column, categories in values.items()
    ]
    log_factors, expected_tokens, gap = _fit_cells(
        cells["n_tokens"].to_numpy().astype(float),
        [cells[column].to_numpy() for column in values],
        weights,
        fraction,
    )
    return Mixture(
        values,
        dict(zip(values, (f.tolist() for f in log_factors))),
        expected_tokens,
        gap,
    )


def _value_index(column: str, values: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in ``values``, or 0 if null or unlisted."""
    position = array_position(string_array(values), col(column).cast("string"))
    return coalesce(position, lit(0))


def _fit_cells(
    tokens: np.ndarray,
    axes: list[np.ndarray],
    weights: list[np.ndarray],
    fraction: float,
) -> tuple[list[np.ndarray], float, float]:
    """Scale each dimension to its targets in turn, capping cell probabilities at 1.

    ``axes`` holds each cell's index per dimension. Returns log factors, expected tokens and gap.
    """

    def compute_margins(cell_tokens: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(axis, cell_tokens, len(w)) for axis, w in zip(axes, weights)
        ]

    eligible_tokens = tokens * np.all(
        [w[axis] > 0 for axis, w in zip(axes, weights)], axis=0
    )
    margins = compute_margins(eligible_tokens)
    if not eligible_tokens.any():
        return [np.full(len(w), -np.inf) for w in weights], 0.0, 0.0
    effective_weights = [w * (margin > 0) for w, margin in zip(weights, margins)]
    shares = [w / w.sum() for w in effective_weights]
    max_tokens = min(
        (margin[s > 0] / s[s > 0]).min() for s, margin in zip(shares, margins)
    )
    lead_targets, *targets = (
        min(fraction, max_tokens / tokens.sum()) * s for s in shares
    )

    cells = Cells(eligible_tokens / tokens.sum(), axes[0], lead_targets, axes[1:])
    other_log_factors = _fit_log_factors(cells.margins, targets)
    lead_log_factors, log_products = cells.solved(other_log_factors)
    sampled_tokens = eligible_tokens * np.exp(log_products.clip(max=0))
    expected_tokens = sampled_tokens.sum()
    gap = max(
        np.abs(margin / expected_tokens - s).max()
        for margin, s in zip(compute_margins(sampled_tokens), shares)
    )
    log_factors = [
        np.where(s > 0, f, -np.inf)
        for s, f in zip(shares, [lead_log_factors, *other_log_factors])
    ]
    return log_factors, float(expected_tokens), float(gap)
