"""Trees walked in batches lead every row to the leaf that a walk node by node finds."""

import numpy as np
import pandas as pd

from fraudlens.operators.tree_walk import PackedTrees

# Made up for the test: a tree whose children are far apart, a single leaf, and a small tree.
NODES = pd.DataFrame(
    [(0, 0, 1, 0.5, 4, 1), (0, 1, 0, -1.0, 2, 3), (0, 2, -1, 0.0, -1, -1), (0, 3, -1, 0.0, -1, -1),
     (0, 4, 2, 2.0, 6, 5), (0, 5, -1, 0.0, -1, -1), (0, 6, -1, 0.0, -1, -1),
     (1, 0, -1, 0.0, -1, -1),
     (2, 0, 0, 0.0, 1, 2), (2, 1, -1, 0.0, -1, -1), (2, 2, -1, 0.0, -1, -1)],
    columns=["tree", "node", "feature", "threshold", "left", "right"])


def walk(tree, row):
    nodes = NODES[NODES["tree"] == tree]
    at = nodes.iloc[0]
    while at["feature"] >= 0:
        at = nodes.iloc[int(at["left"] if row[int(at["feature"])] < at["threshold"] else at["right"])]
    return at.name


def test_every_row_reaches_its_leaf():
    values = [-np.inf, -1.0, 0.0, 0.5, 2.0, np.inf, np.nan]
    rows = np.array(np.meshgrid(values, values, values)).reshape(3, -1).T
    trees = PackedTrees(NODES.sample(frac=1, random_state=1))
    assert trees.depths == [2, 0, 1]
    found = list(trees.leaves(rows))
    assert [list(leaf) for leaf in found] == [[walk(tree, row) for row in rows] for tree in range(3)]
    assert [len(leaf) for leaf in trees.leaves(rows[:0])] == [0, 0, 0]


def test_children_lie_side_by_side():
    trees = PackedTrees(NODES)
    inner = trees.column > 0
    assert sorted([*trees.right[inner], *(trees.right[inner] - 1), *trees.roots]) == list(range(len(NODES)))
