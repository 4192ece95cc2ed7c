"""Partition a vector space into cells with equal point counts using recursive median splits."""

from collections.abc import Iterator

import numpy as np


class KDTreePartitioner:
    """A balanced k-d tree whose leaf cells cover the whole space and are numbered from 0."""

    def __init__(self, points: np.ndarray, depth: int):
        self.count = 2**depth
        self._depth = depth
        # Node 1 is the root, and the children of node n are 2n and 2n + 1.
        self._axis = np.zeros(self.count, dtype=int)
        self._cut = np.zeros(self.count)
        points_by_node = {1: points}
        for node in range(1, self.count):
            subset = points_by_node.pop(node)
            if len(subset):
                self._axis[node] = subset.var(axis=0).argmax()
                self._cut[node] = np.median(subset[:, self._axis[node]])
            is_right = subset[:, self._axis[node]] > self._cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        row_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(self._depth):
            node = 2 * node + (points[row_idx, self._axis[node]] > self._cut[node])
        return node - self.count

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells closer than `radius` to each point, excluding the point's own cell.

        Returns parallel arrays of row indices and cell IDs.
        """
        row_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        cell_offsets = np.zeros_like(points)
        for _ in range(self._depth):
            axis = self._axis[node]
            split_offset = points[row_idx, axis] - self._cut[node]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(row_idx)), axis] = split_offset
            in_radius = np.linalg.norm(far_offsets, axis=1) < radius[row_idx]
            near_child = 2 * node + (split_offset > 0)
            row_idx = np.concatenate([row_idx, row_idx[in_radius]])
            node = np.concatenate([near_child, near_child[in_radius] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[in_radius]])
        return row_idx[len(points) :], node[len(points) :] - self.count


def required_depth(points: int, points_per_cell: int) -> int:
    """Return the minimum tree depth that leaves at most `points_per_cell` points in each cell."""
    return (max(points - 1, 0) // points_per_cell).bit_length()


def group_by_cell(
    row_idx: np.ndarray, cell_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of (cell ID, row indices) pairs, one per distinct cell."""
    order = np.argsort(cell_ids, kind="stable")
    unique_cells, starts = np.unique(cell_ids[order], return_index=True)
    return zip(unique_cells, np.split(row_idx[order], starts[1:]))
