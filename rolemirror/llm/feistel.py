"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, CT-RSA 2002).

    The network permutes a domain with an even bit width and at most ``4 * size`` values.
    Out-of-range outputs are permuted again until they fall in range, which keeps the mapping
    bijective. It is suitable for shuffling, but is not cryptographically secure.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._encipher)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._decipher)

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if ((indices < 0) | (indices >= self._size)).any():
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        values = indices.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ self._scramble(right, key)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ self._scramble(left, key), left
        return left << self._half_bits | right

    def _scramble(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = half + key
        for multiplier in _MIX_MULTIPLIERS:
            mixed = (mixed ^ mixed >> np.uint64(30)) * multiplier
        return mixed >> (np.uint64(64) - self._half_bits)
