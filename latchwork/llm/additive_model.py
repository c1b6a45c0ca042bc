"""A generalised additive classifier with pairwise interactions, as in Lou et al. (KDD 2012 and 2013).

The log-odds are an intercept plus one entry from each term's lookup table. A term is a single feature or a feature
pair, and its table is indexed by bin. Cyclic boosting adds the leaf values of a shallow tree to each table in turn.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 16

# L2 regularisation added to each leaf's Hessian sum, which keeps the values of pure leaves finite.
_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A model with an `intercept`, per-feature bin `edges` and lookup `tables` keyed by term."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def shape(self, term: Term) -> tuple[int, ...]:
        return tuple(
            min(len(self.edges[feature]) + 1, BINS if len(term) == 1 else PAIR_BINS)
            for feature in term
        )

    def cells(self, bins: list[np.ndarray], term: Term) -> np.ndarray:
        """Return each row's index into the flattened table for `term`. Pairwise tables merge adjacent bins."""
        shape = self.shape(term)
        merged_bins = [
            bins[feature] * size // (len(self.edges[feature]) + 1)
            for feature, size in zip(term, shape)
        ]
        return np.ravel_multi_index(merged_bins, shape)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of `features`."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[self.cells(bins, term)]
        return _sigmoid(logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    num_rounds: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects for `num_rounds` rounds, then the `pairs` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        intercept, [_compute_bin_edges(column) for column in features.T], {}
    )
    bins = model.bins(features)
    logits = np.full(len(labels), intercept)

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and Hessians of the loss per cell."""
        probs, shape = _sigmoid(logits), model.shape(term)
        sums = [
            np.bincount(cells, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(
        terms: Iterable[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        cells = {term: model.cells(bins, term) for term in terms}
        for term in list(cells) * num_rounds:
            update = learning_rate * fit_tree(build_histogram(term, cells[term]))
            model.tables[term] = model.tables.get(term, 0) + update
            logits[:] += update.ravel()[cells[term]]

    def score_interaction(pair: Term) -> float:
        return (
            _gain(
                _compute_quadrant_sums(build_histogram(pair, model.cells(bins, pair)))
            )
            .sum(axis=(0, 1))
            .max()
        )

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost(combinations(nonconstant_features, 1), _fit_interval_tree)
    boost(
        sorted(
            combinations(nonconstant_features, 2), key=score_interaction, reverse=True
        )[:pairs],
        _fit_quadrant_tree,
    )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return edges for up to `BINS` quantile bins of `column`, placed midway between adjacent distinct values."""
    values, counts = np.unique(column, return_counts=True)
    splits = np.arange(len(values) - 1)
    if len(values) > BINS:
        splits = np.intersect1d(
            splits,
            np.searchsorted(np.cumsum(counts), np.arange(1, BINS) * len(column) / BINS),
        )
    return (values[splits] + values[splits + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree of up to `depth` levels on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    left = np.cumsum(sums, axis=1)[:, :-1]
    gains = _gain(left) + _gain(total - left) - _gain(total)
    if not depth or gains.max(initial=0) <= 0:
        return np.repeat(_leaf_value(total), sums.shape[1])
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(sums, [gains.argmax() + 1], axis=1)
        ]
    )


def _compute_quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return quadrant sums for every pair of splits, indexed by (statistic, row side, column side, row, column)."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.moveaxis(
        np.array(
            [
                [top_left, top - top_left],
                [left - top_left, total - top - left + top_left],
            ]
        ),
        2,
        0,
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    quadrants = _compute_quadrant_sums(sums)
    row_split, col_split = np.unravel_index(
        _gain(quadrants).sum(axis=(0, 1)).argmax(), sums.shape[1:]
    )
    rows, cols = np.indices(sums.shape[1:])
    return _leaf_value(quadrants[..., row_split, col_split])[
        (rows > row_split).astype(int), (cols > col_split).astype(int)
    ]
