"""Cyclic gradient boosting of lookup tables for main effects and pairwise interactions.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise
interactions" (2013). Terms are updated round-robin, each by a small step from a shallow tree fitted
only on that term's bins, so a term's trees sum to a single table. Interaction pairs are then
selected by the gain of a tree fitted to the main-effect residuals.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np

NUM_BINS = 64

_LEARNING_RATE = 0.1
_L2_PENALTY = 1.0

Term = tuple[int, ...]


def fit_boosted_tables(
    bins: np.ndarray, labels: np.ndarray, cycles: int, pairs: int
) -> dict[Term, np.ndarray]:
    """Fit a log-odds lookup table for each term. ``bins`` has one row per feature.

    A term is a tuple of feature indices. The empty tuple is the intercept.
    """
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    tables = {(): np.array(intercept)}
    log_odds = np.full(len(labels), intercept)

    def fit_tree(term: Term) -> tuple[float, np.ndarray]:
        probs = sigmoid(log_odds)
        shape = (NUM_BINS,) * len(term)
        flat_bins = np.ravel_multi_index(bins[list(term)], shape)
        gradients, hessians = (
            np.bincount(flat_bins, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return _fit_best_tree(gradients, hessians)

    def boost_terms(terms: Sequence[Term]) -> None:
        for term in list(terms) * cycles:
            step = _LEARNING_RATE * fit_tree(term)[1]
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += lookup_term_scores(step, term, bins)

    boost_terms(list(combinations(range(len(bins)), 1)))
    pairs_by_gain = sorted(
        combinations(range(len(bins)), 2), key=lambda pair: -fit_tree(pair)[0]
    )
    boost_terms(pairs_by_gain[:pairs])
    return tables


def lookup_term_scores(table: np.ndarray, term: Term, bins: np.ndarray) -> np.ndarray:
    """Return a term's contribution to the log odds of each row."""
    return table[tuple(bins[feature] for feature in term)]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_best_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin Newton steps of the best tree with one split per axis."""
    grad_sums = _leaf_sums(gradients)
    hess_sums = _leaf_sums(hessians) + _L2_PENALTY
    gains = (grad_sums**2 / hess_sums).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    leaf_index = 0
    for bin_indices, split in zip(np.indices(gains.shape, sparse=True), splits):
        leaf_index = 2 * leaf_index + (bin_indices > split)
    return gains[splits], (grad_sums[:, *splits] / hess_sums[:, *splits])[leaf_index]


def _leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Sum the histogram bins in each leaf, for every combination of split points."""
    leaves = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for sums in left_sums
            for child in (sums, sums.take([-1], axis) - sums)
        ]
    return np.stack(leaves)
