"""Walking many rows down fitted decision trees with NumPy.

The trees of a forest are walked one after another, each by all rows of a batch at once.
The arrays of one tree fit into the processor's cache, so a step costs a few nanoseconds
a row; a walk that follows one row through the objects of all trees waits for memory
at nearly every node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


class PackedTrees:
    """Trees as arrays over all their nodes, from a table (tree, node, feature, threshold, left, right).

    ``node``, ``left`` and ``right`` number the nodes of a tree from 0; a leaf has a negative
    ``feature``.  A row goes left if its feature is below the threshold.  Nodes are kept with
    the two children of a node side by side, so that a step looks up one of them and a
    comparison gives the other.  A leaf leads to itself: it compares 0 with 1, so that all
    rows can take as many steps as the tree is deep.
    """

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"])
        self.roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        base = np.repeat(self.roots, np.diff(np.append(self.roots, len(nodes))))
        feature = nodes["feature"].to_numpy(dtype=np.intp)
        inner = np.flatnonzero(feature >= 0)
        sides = nodes[["left", "right"]].to_numpy(dtype=np.intp)[inner] + base[inner, None]
        rank = np.arange(len(inner)) - np.searchsorted(inner, base[inner])  # among the inner nodes of its tree
        place = np.arange(len(nodes))  # where each node of the sorted table is kept
        place[sides] = (base[inner] + 1 + 2 * rank)[:, None] + [0, 1]
        self.position = np.argsort(place)
        right = place + 1
        right[inner] = place[sides[:, 1]]
        self.right = right[self.position]
        self.column = np.maximum(feature + 1, 0)[self.position]  # column 0 holds the zeros that leaves compare
        self.threshold = np.where(feature < 0, 1.0, nodes["threshold"].to_numpy(dtype=float))[self.position]
        self.depths = [self._depth(root) for root in self.roots]

    def _depth(self, root: int) -> int:
        depth, level = 0, np.array([root])
        while len(level := level[self.column[level] > 0]):
            depth, level = depth + 1, np.concatenate([self.right[level] - 1, self.right[level]])
        return depth

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree in turn, the position in the sorted table of the leaf that every row of ``x`` reaches."""
        n = len(x)
        cells = np.concatenate([np.zeros(n), np.asarray(x, dtype=float).ravel(order="F")])
        row, first = np.arange(n), self.column * n
        node, cell, right = (np.empty(n, dtype=np.intp) for _ in range(3))
        value, threshold, goes_left = np.empty(n), np.empty(n), np.empty(n, dtype=bool)
        for root, depth in zip(self.roots, self.depths):
            node.fill(root)
            for _ in range(depth):  # all indices are in range; "clip" lets NumPy write into the given array directly
                first.take(node, out=cell, mode="clip")
                cells.take(np.add(cell, row, out=cell), out=value, mode="clip")
                self.threshold.take(node, out=threshold, mode="clip")
                self.right.take(node, out=right, mode="clip")
                np.subtract(right, np.less(value, threshold, out=goes_left), out=node)
            yield self.position.take(node)
