"""Stack-based bottom-up traversal of a suffix bucket's longest common prefix (LCP) interval tree.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). An LCP interval of the suffix array holds *all* occurrences of a string that cannot be
extended to the right. It is a maximal repeat if the symbols before those occurrences differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from rolemirror.llm.batches import concat_ranges, find_run_starts
from rolemirror.llm.segments import MULTIPLE_VALUES, Segments, iter_anchor_hashes


class LcpInterval(NamedTuple):
    """The suffixes ranked ``first`` to ``last``, whose LCP is exactly ``length`` symbols."""

    length: int
    first: int
    last: int
    is_left_diverse: bool


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the LCP length in bytes. The XOR's highest set bit locates the first mismatch."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(
    lcp: Sequence[int], left_symbols: Sequence[int], min_length: int
) -> Iterator[LcpInterval]:
    """Yield the intervals with an LCP of at least ``min_length``, in post-order.

    ``lcp[i]`` is the LCP length of the suffixes ranked ``i`` and ``i + 1``, and ``left_symbols[i]``
    is the symbol before the suffix ranked ``i``.
    """
    stack = [[0, 0, MULTIPLE_VALUES]]
    for rank, (depth, left) in enumerate(zip([*lcp, 0], left_symbols)):
        first = rank
        while depth < stack[-1][0]:
            length, first, interval_left = stack.pop()
            left = left if left == interval_left else MULTIPLE_VALUES
            if length >= min_length:
                yield LcpInterval(length, first, rank, left == MULTIPLE_VALUES)
        if depth > stack[-1][0]:
            stack.append([depth, first, left])
        elif stack[-1][2] != left:
            stack[-1][2] = MULTIPLE_VALUES


class RepeatMarks(NamedTuple):
    """The repeats found in one segment, with offsets relative to the segment's start.

    Attributes:
        spans: Merged spans covered by repeats.
        shared: Merged spans covered by cross-document repeats.
        opens: Start offsets of maximal repeats.
        ends: End offsets of maximal repeats.
        n_groups: Number of offsets where a cross-document maximal repeat starts.
        largest_group: Occurrence count of the most frequent of those repeats.
    """

    spans: list[tuple[int, int]]
    shared: list[tuple[int, int]]
    opens: list[int]
    ends: list[int]
    n_groups: int
    largest_group: int


class BucketScan:
    """Find the maximal repeats in a concatenation of distinct segments.

    For each segment, ``copy_counts`` holds its number of copies and ``owners`` the document that
    contains them all, or else ``MULTIPLE_VALUES``. A repeat longer than a segment is detected in
    fragments: it starts in a left-diverse interval, continues at the first suffix of each following
    segment, and ends where its occurrences diverge.
    """

    def __init__(
        self,
        segments: Segments,
        copy_counts: np.ndarray,
        owners: np.ndarray,
        min_length: int,
    ) -> None:
        self._segments = segments
        self._min_length = min_length
        self._copies = copy_counts.tolist()
        self._owners = owners.tolist()
        self._text = segments.symbols.tobytes()
        self._ends = segments.ends(min_length)
        self._bounds = [0, *self._ends.tolist()]
        self._lefts = np.roll(segments.symbols, 1).astype(np.int64)
        self._lefts[segments.starts] = segments.lefts
        # Per offset: the longest fragment starting there, the longest cross-document one, the
        # occurrence count of a cross-document repeat starting there, and repeat start/end flags.
        self._reach, self._shared, self._group_sizes = np.zeros(
            (3, len(self._lefts)), np.int64
        )
        self._opens, self._closes = np.zeros((2, len(self._lefts)), bool)
        for offsets in self._subtrees():
            self._scan(offsets)

    def marks(self) -> Iterator[tuple[int, RepeatMarks]]:
        """Yield the index and ``RepeatMarks`` of each segment that contains a repeat."""
        segment_starts = self._segments.starts
        n_suffixes = self._segments.n_suffixes.tolist()
        for index in np.flatnonzero(
            np.maximum.reduceat(self._reach, segment_starts)
        ).tolist():
            # The symbol after the last window belongs to the next segment and is evaluated there.
            start = self._bounds[index]
            region = slice(start, start + n_suffixes[index] + self._min_length - 1)
            starts, lasts = (
                self._opens[region].nonzero()[0],
                self._closes[region].nonzero()[0],
            )
            sizes = [
                size for size in self._group_sizes[region][starts].tolist() if size
            ]
            spans = _find_covered_spans(self._reach[region])
            shared = _find_covered_spans(self._shared[region])
            offsets = starts.tolist(), (lasts + 1).tolist()
            yield index, RepeatMarks(
                spans, shared, *offsets, len(sizes), max(sizes, default=0)
            )

    def _subtrees(self) -> list[np.ndarray]:
        """Group suffix offsets by window hash, as the first pass of the suffix sort.

        Groups that cannot contribute a repeat are skipped: those whose window occurs only once,
        and those whose suffixes all follow the same symbol within their segments.
        """
        symbols, starts, sizes, _, _ = self._segments
        offsets = concat_ranges(starts, sizes)
        hashes = np.concatenate(
            [*iter_anchor_hashes(symbols, self._min_length, self._min_length)]
        )
        order = np.argsort(hashes[offsets])
        offsets = offsets[order]
        run_starts = find_run_starts(hashes[offsets])

        contexts = self._lefts.copy()
        contexts[starts] = MULTIPLE_VALUES
        contexts = contexts[offsets]
        mins = np.minimum.reduceat(contexts, run_starts)
        eligible = (mins == MULTIPLE_VALUES) | (
            mins != np.maximum.reduceat(contexts, run_starts)
        )
        is_repeated = (
            np.add.reduceat(np.repeat(self._copies, sizes)[order], run_starts) > 1
        )
        bounds = np.column_stack([run_starts, np.append(run_starts[1:], len(offsets))])
        return [
            offsets[start:end] for start, end in bounds[eligible & is_repeated].tolist()
        ]

    def _scan(self, offsets: np.ndarray) -> None:
        """Finish sorting one suffix group and mark all occurrences of each qualifying interval."""
        itemsize = self._segments.symbols.itemsize
        entries = []
        segment_indices = self._ends.searchsorted(offsets, side="right")
        for offset, index in zip(offsets.tolist(), segment_indices.tolist()):
            suffix = self._text[itemsize * offset : itemsize * self._bounds[index + 1]]
            entry = suffix, offset, offset == self._bounds[index], self._owners[index]
            entries.append((*entry, 1))
            # One extra entry for all remaining copies gives the same tree as one entry per copy.
            if self._copies[index] > 1:
                entries.append((*entry, self._copies[index] - 1))
        suffixes, sorted_offsets, is_first, owners, copy_counts = zip(*sorted(entries))
        lcp = [common_prefix_length(a, b) // itemsize for a, b in pairwise(suffixes)]
        # Prefix sums give the counts for any interval in constant time.
        cum_firsts, cum_copies = (
            [0, *accumulate(values)] for values in (is_first, copy_counts)
        )
        owner_changes = [
            0,
            *accumulate(a != b or a == MULTIPLE_VALUES for a, b in pairwise(owners)),
        ]
        suffix_array = np.array(sorted_offsets)
        intervals = list(
            iter_lcp_intervals(
                lcp, self._lefts[suffix_array].tolist(), self._min_length
            )
        )
        # Visit parents first, so that each suffix ends up with its longest fragment.
        for length, first, last, is_left_diverse in reversed(intervals):
            if is_left_diverse or cum_firsts[last + 1] > cum_firsts[first]:
                occurrences = suffix_array[first : last + 1]
                is_shared = owner_changes[last] > owner_changes[first]
                self._reach[occurrences] = length
                self._closes[occurrences + (length - 1)] = True
                if is_shared:
                    self._shared[occurrences] = length
                if is_left_diverse and not self._opens[sorted_offsets[first]]:
                    size = cum_copies[last + 1] - cum_copies[first]
                    self._opens[occurrences] = True
                    self._group_sizes[occurrences] = size * is_shared


def _find_covered_spans(lengths: np.ndarray) -> list[tuple[int, int]]:
    starts = lengths.nonzero()[0]
    return merge_spans(zip(starts.tolist(), (starts + lengths[starts]).tolist()))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
