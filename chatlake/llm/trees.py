"""Decision tree ensembles, stored as arrays for vectorized traversal across rows."""

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A complete binary tree in level order. Rows above a node's threshold go right; unsplit nodes route all rows left."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray


def init_tree(depth: int) -> Tree:
    """Create an untrained tree of the given depth, with no splits and all leaf values set to zero."""
    return Tree(
        np.zeros(2**depth - 1, np.intp),
        np.full(2**depth - 1, np.inf),
        np.zeros(2**depth),
    )


def predict_ensemble(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return each feature row's prediction: the sum of its leaf values across all trees."""
    flat_features = features.ravel()
    row_offsets = np.arange(len(features)) * features.shape[1]
    predictions = np.zeros(len(features))
    for tree in trees:
        node = np.zeros(len(features), np.intp)
        for _ in range(len(tree.feature).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    flat_features[row_offsets + tree.feature[node]]
                    > tree.threshold[node]
                )
            )
        predictions += tree.leaf_value[node - len(tree.feature)]
    return predictions
