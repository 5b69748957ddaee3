"""A kd-tree for incremental nearest-neighbour search, yielding points by increasing distance from a target."""

from collections.abc import Iterator

import numpy as np

from heliomark.llm.arrays import concat_ranges


class KdCells:
    """Partitions space with `depth` levels of median splits on the highest-variance axis. `lows` and `highs` bound each cell."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self._axes = np.zeros(1 << depth, np.intp)
        self._cuts = np.zeros(1 << depth)
        lows = np.full((2 << depth, points.shape[1]), -np.inf)
        highs = -lows
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            axis = node_points.var(axis=0).argmax() if len(node_points) else 0
            split = (
                np.median(node_points[:, axis])
                if len(node_points)
                else highs[node, axis]
            )
            self._axes[node], self._cuts[node] = axis, split
            left, right = 2 * node, 2 * node + 1
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = split
            points_by_node[left], points_by_node[right] = (
                node_points[node_points[:, axis] <= split],
                node_points[node_points[:, axis] > split],
            )
        self.lows = lows[1 << depth :]
        self.highs = highs[1 << depth :]

    def __len__(self) -> int:
        return len(self.lows)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell that contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - len(self)

    def squared_gaps(self, target: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from `target` to each cell."""
        return np.square(
            np.maximum(np.maximum(self.lows - target, target - self.highs), 0)
        ).sum(axis=1)


def depth_for(n_points: int, points_per_cell: int) -> int:
    return (max(n_points - 1, 0) // points_per_cell).bit_length()


class KdTree:
    """A kd-tree that stores points grouped by leaf cell."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self._cells = KdCells(points, depth_for(len(points), leaf_size))
        leaves = self._cells.locate(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._sizes = np.bincount(leaves, minlength=len(self._cells))
        self._starts = np.cumsum(self._sizes) - self._sizes

    def nearest_first(
        self, target: np.ndarray, batch_size: int = 1024
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances, nearest first. Leaves are visited lazily."""
        leaf_distances = self._cells.squared_gaps(target)
        leaves = np.argsort(leaf_distances)
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(leaves):
            next_leaves = leaves[n_visited : 2 * n_visited + 1]
            n_visited += len(next_leaves)
            positions = concat_ranges(
                self._starts[next_leaves], self._sizes[next_leaves]
            )
            offsets = self._points[positions] - target
            pending = np.concatenate([pending, positions])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )

            is_ready = distances <= (
                leaf_distances[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            )
            ready_indices = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            for begin in range(0, len(ready_indices), batch_size):
                batch = ready_indices[begin : begin + batch_size]
                yield self._rows[pending[batch]], distances[batch]
            pending = pending[~is_ready]
            distances = distances[~is_ready]
