"""A K^2-treap (Brisaboa, de Bernardo, Konow and Navarro, SPIRE 2014) with K = 2, and top-k search.

It is a max-heap-ordered quadtree over a sparse grid of positive values: each node stores the
maximum point of its submatrix and partitions the rest among its four quadrants. There is one node
per point, and a node's value is an upper bound for its subtree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rolemirror.llm.batches import find_run_starts


class K2Treap(NamedTuple):
    """A compact level-order encoding of the tree that can be searched without decompression.

    Attributes:
        height: The grid is ``2 ** height`` wide and high.
        quarters: A four-bit mask per node marking its non-empty quadrants. A child's index is
            found by counting the preceding set bits, so no pointers are stored.
        rows: The row of each node's point, relative to the node's submatrix.
        columns: The column of each node's point, relative to the node's submatrix.
        drops: Each node's delta: the parent's value minus its own. The root's is its negated value.
    """

    height: int
    quarters: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> K2Treap:
        """Build a tree from one or more points in distinct cells, with values below 2 ** 31."""
        height = int(max(rows.max(), columns.max())).bit_length()
        dilated = sum(
            (np.arange(1 << height) >> bit & 1) << 2 * bit for bit in range(height + 1)
        )
        morton_codes = dilated[rows] << 1 | dilated[columns]
        # Morton order (Z-order) keeps the points of each submatrix contiguous.
        order = np.argsort(morton_codes)
        morton_codes = morton_codes[order]
        rows = rows[order]
        columns = columns[order]
        points = values[order].astype(np.int64) << 32 | np.arange(len(morton_codes))

        levels = []
        level = (np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.uint8))
        for bits in range(height, -1, -1):
            blocks = morton_codes >> 2 * bits
            starts = find_run_starts(blocks)
            blocks = blocks[starts]
            max_points = np.maximum.reduceat(points, starts)
            parent_blocks, parent_values, parent_masks = level
            parents = np.searchsorted(parent_blocks, blocks >> 2)
            np.add.at(parent_masks, parents, (1 << (blocks & 3)).astype(np.uint8))

            indices = max_points & 0xFFFFFFFF
            mask = (1 << bits) - 1
            level = blocks, max_points >> 32, np.zeros(len(blocks), np.uint8)
            deltas = parent_values[parents] - level[1]
            levels.append(
                (level[2], rows[indices] & mask, columns[indices] & mask, deltas)
            )
            is_remaining = points != np.repeat(
                max_points, np.diff(starts, append=len(points))
            )
            morton_codes = morton_codes[is_remaining]
            points = points[is_remaining]
        child_masks, *node_arrays = map(np.concatenate, zip(*levels))
        return cls(
            height, child_masks, *(array.astype(np.int32) for array in node_arrays)
        )


class _Ranges(NamedTuple):
    """Ranges of ``2 ** bits`` columns, each with an upper bound on its query's score."""

    query: np.ndarray
    first: np.ndarray
    bits: np.ndarray
    bound: np.ndarray


class _Paths(NamedTuple):
    """For each range and query ``term``, the node whose submatrix contains the term's row.

    If a node's point lies in that row, it is propagated as an extra path flagged ``is_carried``,
    since the child submatrices no longer contain it.
    """

    range: np.ndarray
    term: np.ndarray
    node: np.ndarray
    value: np.ndarray
    is_carried: np.ndarray


class ColumnSearch:
    """Batched top-k search for the columns with the highest weighted sum over each query's rows.

    The paths for a query's rows are traversed together, bisecting a column range at each level.
    The weighted sum of their node values is an upper bound for the range, and ranges with the
    highest bounds are split first. The bound of a single column is its exact score.

    Args:
        tree: The grid to search.
        queries: Each term's query index, in ascending order.
        rows: Each term's row.
        weights: Each term's non-negative weight.
        batch_size: Maximum ranges split per query in each iteration. Only affects performance.
    """

    def __init__(
        self,
        tree: K2Treap,
        queries: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        batch_size: int = 64,
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._rows = rows
        self._weights = weights
        self._wave = batch_size
        n_children = np.bitwise_count(tree.quarters)
        self._first_child = np.cumsum(n_children, dtype=np.int32) - n_children + 1

    def best(self, top_k: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, column and score of each result in a query's top k.

        ``top_k`` has a row per query with its k best scores so far, in ascending order, and is
        updated in place. Ranges whose bound is below the lowest of those, or below 1, are pruned.
        Ties are broken by lowest column index.
        """
        ranges, paths = self._roots()
        leaves = []
        while len(ranges.query):
            leaves.append(_select_rows(ranges, ranges.bits == 0))
            _update_top_scores(top_k, leaves[-1])
            is_active = (ranges.bits > 0) & (
                ranges.bound >= np.maximum(top_k[ranges.query, 0], 1)
            )
            to_split = is_active & (
                _rank_within_groups(ranges.query, ranges.bound * is_active) < self._wave
            )
            child_ranges, child_paths = self._halved(
                *_filter_ranges(ranges, paths, to_split)
            )
            ranges, paths = _filter_ranges(ranges, paths, is_active & ~to_split)
            child_paths = child_paths._replace(
                range=child_paths.range + len(ranges.query)
            )
            ranges = _concat_tables(ranges, child_ranges)
            paths = _concat_tables(paths, child_paths)
        columns = _concat_tables(ranges, *leaves)
        columns = _select_rows(
            columns, columns.bound >= np.maximum(top_k[columns.query, 0], 1)
        )
        columns = _select_rows(columns, np.argsort(columns.first))
        best = _select_rows(
            columns, _rank_within_groups(columns.query, columns.bound) < top_k.shape[1]
        )
        return best.query, best.first, best.bound

    def _roots(self) -> tuple[_Ranges, _Paths]:
        queries, range_ids = np.unique(self._queries, return_inverse=True)
        terms = np.arange(len(range_ids), dtype=np.int32)
        values = np.full_like(terms, -self._tree.drops[0])
        paths = _Paths(
            range_ids, terms, np.zeros_like(terms), values, np.zeros(len(terms), bool)
        )
        first = np.zeros(len(queries), np.int32)
        return (
            _Ranges(
                queries, first, first + self._tree.height, self._bounds(paths, first)
            ),
            paths,
        )

    def _halved(self, ranges: _Ranges, paths: _Paths) -> tuple[_Ranges, _Paths]:
        """Split each range in half and return the child ranges and their paths."""
        tree = self._tree
        bits = (ranges.bits - 1)[paths.range]
        rows = self._rows[paths.term]
        is_in_row = paths.is_carried | (tree.rows[paths.node] == rows & (2 << bits) - 1)
        hits = _select_rows(paths, is_in_row)
        half = tree.columns[hits.node] >> bits[is_in_row] & 1
        children = [
            hits._replace(
                range=2 * hits.range + half, is_carried=np.ones(len(half), bool)
            )
        ]

        child_masks = np.where(paths.is_carried, 0, tree.quarters[paths.node])
        left_quadrant = (1 << 2 * (rows >> bits & 1)).astype(np.uint8)
        for half, quadrant in enumerate((left_quadrant, left_quadrant << 1)):
            path_indices = np.flatnonzero(child_masks & quadrant)
            parent = _select_rows(paths, path_indices)
            child_offset = np.bitwise_count(
                child_masks[path_indices] & quadrant[path_indices] - 1
            )
            node = self._first_child[parent.node] + child_offset
            value = parent.value - tree.drops[node]
            children.append(
                parent._replace(range=2 * parent.range + half, node=node, value=value)
            )

        paths = _concat_tables(*children)
        bits = np.repeat(ranges.bits - 1, 2)
        first = np.repeat(ranges.first, 2) + (
            np.arange(len(bits), dtype=np.int32) % 2 << bits
        )
        return (
            _Ranges(
                np.repeat(ranges.query, 2), first, bits, self._bounds(paths, first)
            ),
            paths,
        )

    def _bounds(self, paths: _Paths, range_starts: np.ndarray) -> np.ndarray:
        bounds = np.zeros(len(range_starts), np.int64)
        np.add.at(bounds, paths.range, self._weights[paths.term] * paths.value)
        return bounds


def _select_rows(table: tuple, indexer: np.ndarray) -> tuple:
    return type(table)(*(column[indexer] for column in table))


def _concat_tables(*tables: tuple) -> tuple:
    return type(tables[0])(*map(np.concatenate, zip(*tables)))


def _filter_ranges(
    ranges: _Ranges, paths: _Paths, mask: np.ndarray
) -> tuple[_Ranges, _Paths]:
    selected = _select_rows(paths, np.flatnonzero(mask[paths.range]))
    return _select_rows(ranges, mask), selected._replace(
        range=(np.cumsum(mask) - 1)[selected.range]
    )


def _rank_within_groups(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each score's zero-based descending rank within its group. Ties keep input order."""
    order = np.lexsort((-scores, groups))
    starts = find_run_starts(groups[order])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return ranks


def _update_top_scores(top_k: np.ndarray, columns: _Ranges) -> None:
    k = top_k.shape[1]
    candidates = _select_rows(columns, columns.bound > top_k[columns.query, 0])
    queries, groups = np.unique(candidates.query, return_inverse=True)
    ranks = _rank_within_groups(groups, candidates.bound)
    new_scores = np.zeros((len(queries), k), np.int64)
    new_scores[groups[ranks < k], ranks[ranks < k]] = candidates.bound[ranks < k]
    top_k[queries] = np.sort(np.hstack([top_k[queries], new_scores]))[:, k:]
