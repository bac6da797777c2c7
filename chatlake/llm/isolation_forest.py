"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal rows."""

import math

import numpy as np

from chatlake.llm.trees import Tree, predict_ensemble, init_tree


def fit_isolation_forest(
    features: np.ndarray, n_trees: int, rows_per_tree: int
) -> list[Tree]:
    """Fit trees whose leaves store normalized path lengths. Return an empty forest for fewer than two rows."""
    size = min(rows_per_tree, len(features))
    rng = np.random.default_rng(0)
    return [
        _grow_tree(rng.choice(features, size, replace=False), rng)
        for _ in range(n_trees if size > 1 else 0)
    ]


def compute_anomaly_scores(forest: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return scores in [0, 1], higher for shorter paths. The expected path length or an empty forest gives 0.5."""
    return (
        0.5 ** (predict_ensemble(forest, features) / len(forest))
        if forest
        else np.full(len(features), 0.5)
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    max_depth = math.ceil(math.log2(len(sample)))
    tree = init_tree(max_depth)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        low = rows.min(axis=0, initial=np.inf)
        high = rows.max(axis=0, initial=-np.inf)
        if depth == max_depth or not (low < high).any():
            leftmost_leaf = (node + 1 << max_depth - depth) - 2**max_depth
            tree.leaf_value[leftmost_leaf] = (
                depth + _expected_path_length(len(rows))
            ) / _expected_path_length(len(sample))
            continue
        feature = tree.feature[node] = rng.choice(np.flatnonzero(low < high))
        tree.threshold[node] = rng.uniform(low[feature], high[feature])
        goes_right = rows[:, feature] > tree.threshold[node]
        stack += [
            (2 * node + 1, depth + 1, rows[~goes_right]),
            (2 * node + 2, depth + 1, rows[goes_right]),
        ]
    return tree


def _expected_path_length(n_rows: int) -> float:
    """Return the average path length needed to isolate one of ``n_rows`` rows with random splits."""
    return 2 * sum(1 / count for count in range(2, n_rows + 1))
