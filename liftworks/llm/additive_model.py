"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are an intercept plus one table lookup per feature and per selected feature pair.
The tables are learned by cyclic boosting: each term in turn is updated with a shallow tree fitted to
its own bins. Each tree is added to its table immediately, so scoring needs no tree traversal.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `smoothing` is an L2 penalty that shrinks leaves with few examples."""

    cycles: int = 40
    learning_rate: float = 0.1
    smoothing: float = 1.0
    bins: int = 256
    pairs: int = 8
    pair_bins: int = 32


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bin_indices = [
            np.searchsorted(edges, examples[:, feature]) for feature, edges in axes
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, examples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(examples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(examples)]
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        terms = [(term.features, term.edges, term.table) for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        data = json.loads(text)
        terms = (
            Term(tuple(axes), tuple(map(np.array, edges)), np.array(table))
            for axes, edges, table in data["terms"]
        )
        return cls(data["intercept"], tuple(terms))


def fit_additive_model(
    examples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Return an intercept-only model unless both classes are present in `labels`.
    """
    n_positive = int(labels.sum())
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, ())

    log_odds = np.full(len(labels), intercept)
    features = range(examples.shape[1])
    main_effects = _init_terms(
        examples, [(feature,) for feature in features], params.bins
    )
    _boost(main_effects, examples, labels, log_odds, params)

    def compute_gain(term: Term) -> float:
        gradient, hessian = _compute_histograms(
            term, term.cells(examples), labels, log_odds
        )
        return float((_fit_tree(gradient, hessian, params.smoothing) * gradient).sum())

    candidates = _init_terms(
        examples, list(combinations(features, 2)), params.pair_bins
    )
    interactions = sorted(candidates, key=compute_gain, reverse=True)[: params.pairs]
    _boost(interactions, examples, labels, log_odds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _init_terms(
    examples: np.ndarray, feature_sets: Sequence[tuple[int, ...]], n_bins: int
) -> list[Term]:
    """Create zero-initialised terms. Bin edges are quantile midpoints, so any wide gap in the data contains one."""
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, n_bins), method="nearest"))
        for column in examples.T
    )
    edges = [(values[:-1] + values[1:]) / 2 for values in quantiles]
    return [
        Term(
            axes,
            tuple(edges[axis] for axis in axes),
            np.zeros([len(edges[axis]) + 1 for axis in axes]),
        )
        for axes in feature_sets
    ]


def _boost(
    terms: Sequence[Term],
    examples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the terms' tables and `log_odds` in place."""
    indexed_terms = [(term, term.cells(examples)) for term in terms]
    for _ in range(params.cycles):
        for term, cell_indices in indexed_terms:
            gradient, hessian = _compute_histograms(
                term, cell_indices, labels, log_odds
            )
            step = params.learning_rate * _fit_tree(gradient, hessian, params.smoothing)
            term.table[...] += step
            log_odds += step.ravel()[cell_indices]


def _compute_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient and negated Hessian in each cell of a term's table."""
    probability = _sigmoid(log_odds)
    return [
        np.bincount(cell_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probability, probability * (1 - probability))
    ]


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, smoothing: float
) -> np.ndarray:
    """Fit a depth-two tree over a table's cells and return the Newton step of each cell's leaf.

    With two features, the root split is evaluated jointly with the best child splits on the other
    feature. Evaluated alone, it would show no gain for a pure interaction.
    """
    histograms = np.stack([gradient, hessian])
    if gradient.ndim == 1:
        children = np.split(
            histograms,
            [_compute_split_gains(histograms, smoothing).argmax() + 1],
            axis=1,
        )
        return np.concatenate(
            [_fit_stump(child, smoothing) for child in children if child.size]
        )

    def split_rows_first(table: np.ndarray) -> np.ndarray:
        left_sums = table.cumsum(axis=1)
        sides = left_sums, left_sums[:, -1:] - left_sums
        split_row = sum(
            _compute_split_gains(side, smoothing).max(axis=-1) for side in sides
        ).argmax()
        is_left = np.arange(table.shape[1])[:, None] <= split_row
        return np.where(
            is_left, *(_fit_stump(side[:, split_row], smoothing) for side in sides)
        )

    return max(
        split_rows_first(histograms),
        split_rows_first(histograms.swapaxes(1, 2)).T,
        key=lambda step: (step * gradient).sum(),
    )


def _compute_split_gains(histograms: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the gain of splitting after each bin of the last axis. `histograms` stacks gradients, then Hessians."""
    left_sums = histograms.cumsum(axis=-1)
    return sum(
        gradient**2 / (hessian + smoothing)
        for gradient, hessian in (left_sums, left_sums[..., -1:] - left_sums)
    )


def _fit_stump(histograms: np.ndarray, smoothing: float) -> np.ndarray:
    is_left = (
        np.arange(histograms.shape[1])
        <= _compute_split_gains(histograms, smoothing).argmax()
    )
    steps = (
        gradient / (hessian + smoothing)
        for gradient, hessian in (histograms @ is_left, histograms @ ~is_left)
    )
    # The Hessian is near zero where the model is confidently wrong, so an unclipped Newton step would overshoot.
    return np.clip(np.where(is_left, *steps), -4, 4)
