"""Split texts into segments to partition a corpus's suffix array into independent buckets.

A text is a sequence of symbols, such as bytes or encoded words. The *window* of a suffix is its
first ``length`` symbols. Its *anchor* is the substring of ``width`` symbols with the smallest hash
in that window (a minimizer: Roberts et al., Bioinformatics 2004). Equal windows have equal anchors,
so all suffixes that can form a long repeat share a bucket. Adjacent suffixes usually share an
anchor and are shuffled as one segment, which holds their windows and the following symbol.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import xxhash

from rolemirror.llm.batches import concat_ranges, find_run_starts

# Sentinel for adjacent symbols that are not all equal. Text boundaries never match each other.
MULTIPLE_VALUES = -1
MAX_LENGTH = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Ranges of consecutive suffixes. A segment may cover an entire text.

    Attributes:
        symbols: The underlying text.
        starts: Each segment's start offset in ``symbols``.
        n_suffixes: The number of suffixes that start in each segment; at least one.
        lefts: The symbol before each segment's first suffix, or ``MULTIPLE_VALUES``.
        rights: The symbol after each segment's last window, or ``MULTIPLE_VALUES``.
    """

    symbols: np.ndarray
    starts: np.ndarray
    n_suffixes: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    def ends(self, length: int) -> np.ndarray:
        """Return each segment's end offset for the given window length."""
        return (
            self.starts
            + self.n_suffixes
            + length
            - 1
            + (self.rights != MULTIPLE_VALUES)
        )


def compute_anchor_widths(length: int) -> list[int]:
    """Return anchor widths for successively finer splits. The last gives one window per bucket."""
    min_width = max(length // 4, 1)
    return sorted({min_width, length - math.isqrt(length - min_width), length})


def iter_anchor_hashes(
    symbols: np.ndarray, length: int, width: int
) -> Iterator[np.ndarray]:
    """Yield every window's anchor hash, in chunks. Hash collisions do not affect correctness."""
    powers, inverses = _compute_hash_powers(_CHUNK_SIZE + length)
    for chunk_start in range(0, len(symbols) - length + 1, _CHUNK_SIZE):
        chunk = symbols[chunk_start : chunk_start + _CHUNK_SIZE + length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        min_hashes = (
            (prefix_sums[width:] - prefix_sums[:-width])
            * inverses[: len(prefix_sums) - width]
        ).view(np.int64)
        n_covered, n_candidates = 1, length - width + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        yield min_hashes


@cache
def _compute_hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64)) * np.uint64(_HASH_BASE)
    return powers, np.cumprod(np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64))


class Segmentation:
    """A split of texts into segments, or of segments into finer ones using a wider anchor.

    A segment ends where the anchor value changes. In periodic text it never changes, so each
    segment holds as many full periods as fit in the maximum segment size, which makes the segments
    identical. Equal texts are split the same way regardless of their position.

    Attributes:
        parts: The new segments.
        parents: The index of each new segment's parent segment.
        anchors: Each new segment's anchor hash.
        is_periodic: Whether each new segment may contain the same window twice, and so form a
            repeat on its own.
    """

    def __init__(self, segments: Segments, length: int, width: int) -> None:
        self._length, self._width = length, width
        self._text = segments.symbols.tobytes()
        self._unit = segments.symbols.itemsize
        symbols = segments.symbols
        parent_starts = segments.starts
        parent_ends = segments.starts + segments.n_suffixes
        run_starts, anchors = self._anchor_changes(symbols)
        bounds = np.sort(np.concatenate([run_starts, parent_starts, parent_ends]))
        parents = np.searchsorted(parent_starts, bounds[:-1], side="right") - 1

        sizes = np.diff(bounds) * (bounds[:-1] < parent_ends[parents])
        steps = self._steps(bounds[:-1], sizes)
        n_parts = -(-sizes // steps)
        steps = steps.repeat(n_parts)
        starts = bounds[:-1].repeat(n_parts) + steps * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        ends = np.minimum(starts + steps, bounds[1:].repeat(n_parts))
        self.parents = parents = parents.repeat(n_parts)
        self.anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]

        next_symbols = symbols.take(ends + length - 1, mode="clip")
        left_symbols = np.where(
            starts > parent_starts[parents],
            symbols[starts - 1],
            segments.lefts[parents],
        )
        right_symbols = np.where(
            ends < parent_ends[parents], next_symbols, segments.rights[parents]
        )
        self.parts = Segments(
            symbols, starts, ends - starts, left_symbols, right_symbols
        )
        self.is_periodic = self._periodic()

    def digests(self) -> np.ndarray:
        """Return hashes that distinguish the segments within a bucket.

        Single windows are hashed without their adjacent symbols so they cannot skew a bucket.
        """
        parts = self.parts
        content = memoryview(self.parts.symbols)
        ends, seeds = parts.starts + self._length, np.zeros_like(parts.starts)
        if self._width < self._length:
            ends = parts.ends(self._length)
            seeds = (
                self._width << 34
                | parts.lefts + 1 << 1
                | (parts.rights == MULTIPLE_VALUES)
            )
        texts = (
            content[start:end]
            for start, end in zip(parts.starts.tolist(), ends.tolist())
        )
        digests = map(xxhash.xxh3_64_intdigest, texts, seeds.tolist())
        return np.fromiter(digests, np.uint64, len(seeds)).view(np.int64)

    def _steps(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the number of suffixes per segment for each run of equal anchors."""
        text = self._text
        itemsize = self._unit
        max_suffixes = self._length - self._width + 1
        steps = np.full_like(sizes, max_suffixes)
        for run_index in np.flatnonzero(sizes > max_suffixes).tolist():
            start = itemsize * (
                starts[run_index] + (sizes[run_index] - max_suffixes) // 2
            )
            end = start + itemsize * self._length
            period = (
                text.find(text[start:end], start + 1, end + itemsize * max_suffixes)
                - start
            ) // itemsize
            steps[run_index] -= max_suffixes % max(period, 1)
        return steps

    def _periodic(self) -> np.ndarray:
        """Flag segments that may contain duplicate windows.

        All windows overlap in the segment's middle, which occurs twice if two windows are equal.
        """
        parts = self.parts
        text = self._text
        itemsize = self._unit
        last_starts = itemsize * (parts.starts + parts.n_suffixes - 1)
        window_bytes = itemsize * self._length
        window_starts = zip((itemsize * parts.starts).tolist(), last_starts.tolist())
        return last_starts != [
            text.find(text[last : first + window_bytes], first)
            for first, last in window_starts
        ]

    def _anchor_changes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor hash of each run of equal anchors."""
        runs = []
        for chunk_index, hashes in enumerate(
            iter_anchor_hashes(symbols, self._length, self._width)
        ):
            starts = find_run_starts(hashes)
            runs.append((starts + chunk_index * _CHUNK_SIZE, hashes[starts]))
        offsets, anchors = map(np.concatenate, zip(*runs))
        starts = find_run_starts(anchors)
        return offsets[starts], anchors[starts]
