"""Histogram-based gradient-boosted trees for binary classification, grown level by level."""

import numpy as np

from chatlake.llm.trees import Tree, predict_ensemble, init_tree

_BINS = 32
_L2_REGULARIZATION = 5.0
_MIN_GAIN = 0.1
_MIN_INCLUSION = 0.05


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> list[Tree]:
    """Fit an ensemble that predicts the log-odds of the label. Each tree is a Newton step on the logistic loss."""
    quantiles = np.arange(_BINS - 1) / (_BINS - 1)
    bin_edges = [
        np.unique(np.quantile(column, quantiles, method="lower"))
        for column in features.T
    ]
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    ).astype(np.uint8)
    log_odds = np.zeros(len(labels))
    ensemble = []
    rng = np.random.default_rng(0)
    for _ in range(trees):
        prob = 1 / (1 + np.exp(-log_odds))
        # Importance sampling: well-predicted rows are rarely sampled, and are upweighted to compensate.
        sample_prob = np.clip(2 * np.abs(labels - prob), _MIN_INCLUSION, 1)
        sampled = rng.random(len(labels)) < sample_prob
        residual, hessian = (
            (values / sample_prob)[sampled]
            for values in (labels - prob, prob * (1 - prob))
        )
        ensemble.append(
            _grow_tree(
                binned.compress(sampled, axis=1),
                bin_edges,
                residual,
                hessian,
                depth,
                rate,
            )
        )
        log_odds += predict_ensemble(ensemble[-1:], features)
    return ensemble


def _grow_tree(
    binned: np.ndarray,
    bin_edges: list[np.ndarray],
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    tree = init_tree(depth)
    rows = np.arange(len(residual))
    node = np.zeros(len(residual), np.intp)
    for level in range(depth):
        feature, last_left_bin = _find_best_splits(
            binned, node, 2**level, residual, hessian
        )
        for node_id, (split_feature, split_bin) in enumerate(
            zip(feature, last_left_bin), start=2**level - 1
        ):
            if split_bin < len(bin_edges[split_feature]):
                tree.feature[node_id], tree.threshold[node_id] = (
                    split_feature,
                    bin_edges[split_feature][split_bin],
                )
        node = 2 * node + (binned[feature[node], rows] > last_left_bin[node])
    tree.leaf_value[:] = (
        rate
        * np.bincount(node, residual, 2**depth)
        / (np.bincount(node, hessian, 2**depth) + _L2_REGULARIZATION)
    )
    return tree


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. All bins go left if the gain is too low."""

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node_offset + bins, values, num_nodes * _BINS).reshape(
                num_nodes, _BINS
            )
            for bins in binned
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    node_offset = node * _BINS
    left = np.stack(
        [build_cumulative_histograms(residual), build_cumulative_histograms(hessian)]
    )
    total = left[..., -1:]
    gain = (
        score_leaf(*left) + score_leaf(*(total - left)) - score_leaf(*total)
    ).reshape(num_nodes, -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > _MIN_GAIN, last_left_bin, _BINS)
