"""Iterative proportional fitting (raking) with probabilities capped at 1.

One dimension, the *lead*, may have arbitrarily high cardinality. Its factors are never stored:
given the factors of the other dimensions, each is solved exactly, locally to its cells. A sweep
therefore only reads the cells, and only the other dimensions' margins are aggregated globally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 2000

_TOLERANCE = 1e-10
_FIXED_POINT_SCALE = 2.0**52
# Conflicting targets make the factors diverge; clipping keeps them within the range of a double.
_MAX_LOG_FACTOR = 300


class Cells(NamedTuple):
    """A partition of the contingency table that holds all cells for each of its lead values.

    Attributes:
        tokens: Each cell's fraction of the corpus tokens.
        leads: The index of each cell's lead value.
        lead_targets: The target fraction of the corpus tokens for each lead value.
        axes: For each non-lead dimension, the index of each cell's value.
    """

    tokens: np.ndarray
    leads: np.ndarray
    lead_targets: np.ndarray
    axes: Sequence[np.ndarray]

    def solved(
        self, log_factors: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit the lead targets. Return the log lead factors and each cell's log factor product."""
        log_terms = (factors[axis] for factors, axis in zip(log_factors, self.axes))
        other_factors = np.exp(
            sum(log_terms, np.zeros(len(self.leads))).clip(
                -_MAX_LOG_FACTOR, _MAX_LOG_FACTOR
            )
        )
        lead_factors = np.zeros(len(self.lead_targets))
        is_capped = np.zeros(len(self.leads), bool)
        # Increase each factor until no more cells hit the probability cap.
        while True:
            capped_tokens = np.bincount(
                self.leads, self.tokens * is_capped, len(lead_factors)
            )
            slope = np.bincount(
                self.leads, self.tokens * other_factors * ~is_capped, len(lead_factors)
            )
            np.divide(
                (self.lead_targets - capped_tokens).clip(0),
                slope,
                out=lead_factors,
                where=slope > 0,
            )
            products = lead_factors[self.leads] * other_factors
            if not (products[~is_capped] > 1).any():
                with np.errstate(divide="ignore"):
                    return np.log(lead_factors), np.log(products)
            is_capped |= products > 1

    def margins(self, log_factors: Sequence[np.ndarray], dimension: int) -> np.ndarray:
        """Return the sampled tokens per dimension value, followed by the log excess over the cap.

        Values are fixed-point integers, so summing across ``Cells`` is order-independent.
        """
        _, log_products = self.solved(log_factors)
        contributions = np.rint(
            self.tokens
            * [np.exp(log_products.clip(max=0)), log_products.clip(0)]
            * _FIXED_POINT_SCALE
        )
        sums = np.zeros((2, len(log_factors[dimension])), np.int64)
        for row, cell_values in zip(sums, contributions.astype(np.int64)):
            np.add.at(row, self.axes[dimension], cell_values)
        return sums.ravel()


def rake(
    compute_margins: Callable[[Sequence[np.ndarray], int], np.ndarray],
    targets: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], bool]:
    """Scale each non-lead dimension to its ``targets`` in turn until the sample converges.

    With conflicting targets the factors never converge, but the sample does. Returns the log
    factors and whether the sample converged within ``MAX_SWEEPS``.
    """
    log_factors = [np.zeros(len(target)) for target in targets]
    previous = [np.full((2, len(target)), np.inf) for target in targets]
    for _ in range(MAX_SWEEPS):
        max_delta = 0.0
        for dimension, target in enumerate(targets):
            current = (
                compute_margins(log_factors, dimension).reshape(2, -1)
                / _FIXED_POINT_SCALE
            )
            token_decrease, excess_decrease = previous[dimension] - current
            # For a fully sampled value, only the excess reflects a change.
            max_delta = np.max(
                [np.abs(token_decrease), excess_decrease], initial=max_delta
            )
            is_adjustable, previous[dimension] = (current[0] > 0) & (
                target > 0
            ), current
            log_factors[dimension][is_adjustable] += np.log(
                target[is_adjustable] / current[0, is_adjustable]
            )
        if max_delta < _TOLERANCE:
            return log_factors, True
    return log_factors, False
