"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. The
tables are learned by cyclic boosting of shallow trees, each fitted to a single term.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

BINS = 64
LEARNING_RATE = 0.05
TREE_DEPTH = 2

# Added to each leaf's Hessian sum to limit the update from leaves with few rows.
L2_REGULARIZATION = 4.0

Term = tuple[int, ...]


class AdditiveModel(NamedTuple):
    """Bin ``edges`` per feature, and lookup ``tables`` with one axis per feature in the term."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(list(map(np.searchsorted, self.edges, features.T)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            total += table[*bins[list(term)]]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    cycles: int = 60,
    pairs: int = 8,
    prior: float = 0.5,
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions with the highest residual gain.

    ``prior`` acts as one pseudo-observation, so a model fitted on no rows predicts it.
    """
    base_rate = (labels.sum() + prior) / (len(labels) + 1)
    model = AdditiveModel(
        float(np.log(base_rate / (1 - base_rate))),
        list(map(_compute_bin_edges, features.T)),
        {},
    )
    bins = model.bins(features)
    log_odds = model.log_odds(features)

    def build_histograms(term: Term, probs: np.ndarray) -> np.ndarray:
        """Sum the logistic loss's negative gradient and Hessian per cell of a term's table."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bins[list(term)], shape)
        derivatives = (labels - probs, probs * (1 - probs))
        return np.stack(
            [np.bincount(cells, d, np.prod(shape)).reshape(shape) for d in derivatives]
        )

    def boost(terms: list[Term]) -> None:
        for term in terms * cycles:
            sums = build_histograms(term, sigmoid(log_odds))
            tree = (
                _fit_tree(sums, TREE_DEPTH)
                if len(term) == 1
                else _fit_interaction_tree(sums)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + LEARNING_RATE * tree
            log_odds[:] += LEARNING_RATE * tree[*bins[list(term)]]

    non_constant = [feature for feature, edges in enumerate(model.edges) if len(edges)]
    boost([(feature,) for feature in non_constant])
    probs = sigmoid(log_odds)
    gains = {
        pair: _fit_interaction_tree(build_histograms(pair, probs))[0]
        for pair in combinations(non_constant, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    gaps = np.diff(distinct).argsort(kind="stable")[-BINS // 8 :]
    lower_idx = np.union1d(
        np.minimum(distinct.searchsorted(quantiles), len(distinct) - 2), gaps
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to a single feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    n_bins = sums.shape[1]
    if not depth or n_bins == 1:
        return np.repeat(_leaf_value(total), n_bins)
    left = sums.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_gain(left) + _gain(total - left))
    return np.r_[
        _fit_tree(sums[:, :split], depth - 1), _fit_tree(sums[:, split:], depth - 1)
    ]


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree with one split on each of two features."""
    cumsum = sums.cumsum(axis=1).cumsum(axis=2)
    rows = cumsum[:, :, -1:]
    columns = cumsum[:, -1:, :]
    total = cumsum[:, -1:, -1:]
    quadrants = [
        cumsum,
        rows - cumsum,
        columns - cumsum,
        total - rows - columns + cumsum,
    ]
    gain = sum(map(_gain, quadrants))
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    leaves = np.array([_leaf_value(quadrant[:, row, column]) for quadrant in quadrants])
    row_idx, column_idx = np.indices(gain.shape, sparse=True)
    return gain[row, column], leaves[2 * (row_idx > row) + (column_idx > column)]
