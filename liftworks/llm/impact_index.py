"""An impact-ordered index over one block of integer vectors, searched score-at-a-time (Anh and Moffat, 2006).

Every non-zero component is a posting. Postings with the same dimension, sign and quantised
magnitude form a segment, so no per-posting value is stored. Segments are added to the accumulators in
tiers of descending impact.

After each tier, a vector's remaining score is the inner product of the query with its residual: the part not
yet accumulated, including quantisation error. By Cauchy-Schwarz, this is bounded by the product of the two
norms, so the index stores the residual norms. A vector whose accumulator plus this bound is below
k exact scores cannot be in the top k and is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Bounds are computed in floating point, so widen them by a margin well above the rounding error.
_SAFETY_MARGIN = 1e-9
# A query terminates early once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 8


class _Tier(NamedTuple):
    segments: list[tuple[int, float, np.ndarray]]
    residual_norms: np.ndarray


class SearchResult(NamedTuple):
    """One query's top-k rows and exact scores, with the number of tiers read and candidates rescored."""

    query: int
    rows: np.ndarray
    scores: np.ndarray
    tiers_read: int
    rescored: int


class ImpactIndex:
    def __init__(self, vectors: np.ndarray, levels: int):
        self._vectors = vectors
        residual = vectors.astype(float)
        self._norms = np.linalg.norm(residual, axis=1)
        dimensions, rows = np.nonzero(vectors.T)
        values = residual[rows, dimensions]
        # Square-root quantisation gives fine resolution where most postings lie, and few levels for rare large values.
        sqrt_magnitudes = np.sqrt(np.abs(values))
        posting_levels = np.ceil(
            sqrt_magnitudes / sqrt_magnitudes.max(initial=1) * levels
        )

        self._tiers = []
        for level in np.unique(posting_levels)[::-1]:
            segments = []
            for sign in (1, -1):
                if (mask := (posting_levels == level) & (values * sign > 0)).any():
                    impact = values[mask].mean()
                    residual[rows[mask], dimensions[mask]] -= impact
                    unique_dims, starts = np.unique(dimensions[mask], return_index=True)
                    posting_lists = np.split(rows[mask], starts[1:])
                    segments += [
                        (dim, impact, postings)
                        for dim, postings in zip(
                            unique_dims, posting_lists, strict=True
                        )
                    ]
            self._tiers.append(
                _Tier(
                    segments,
                    np.linalg.norm(residual, axis=1) + _SAFETY_MARGIN * self._norms,
                )
            )
        self._tiers = self._tiers or [_Tier([], self._norms)]

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> Iterator[SearchResult]:
        """Yield each query's top-k rows, skipping those where `excluded[row, query]`. Ties go to the earlier row."""
        weights = queries.T.astype(float)
        query_ids = np.arange(len(queries))
        query_norms = np.linalg.norm(weights, axis=0)
        if (
            query_norms.max(initial=0)
            * self._norms.max(initial=0)
            * (1 + _SAFETY_MARGIN)
            >= 2**63
        ):
            raise OverflowError("inner products of these vectors may not fit 64 bits")

        accumulators = np.where(excluded, -np.inf, 0.0)
        for tiers_read, tier in enumerate(self._tiers, 1):
            for dimension, impact, rows in tier.segments:
                accumulators[rows] += impact * weights[dimension]
            estimates = np.ascontiguousarray(accumulators.T)
            upper_bounds = estimates + np.outer(
                query_norms[query_ids], tier.residual_norms
            )
            is_candidate = (
                upper_bounds
                >= self._score_to_beat(queries[query_ids], estimates, k)[:, None]
            )
            is_done = (is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * k) | (
                tiers_read == len(self._tiers)
            )
            for query_id, candidates in zip(
                query_ids[is_done],
                map(np.flatnonzero, is_candidate[is_done]),
                strict=True,
            ):
                scores = self._vectors[candidates] @ queries[query_id]
                top_k = np.argsort(-scores, kind="stable")[:k]
                yield SearchResult(
                    query_id,
                    candidates[top_k],
                    scores[top_k],
                    tiers_read,
                    len(candidates),
                )
            if is_done.all():
                return
            if is_done.any():
                query_ids = query_ids[~is_done]
                weights = weights.compress(~is_done, axis=1)
                accumulators = accumulators.compress(~is_done, axis=1)

    def _score_to_beat(
        self, queries: np.ndarray, estimates: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the lowest exact score among its top k rows by estimate.

        The threshold is below any possible score if the query has fewer than k eligible rows.
        """
        min_score = np.finfo(float).min
        if k > len(self._vectors):
            return np.full(len(queries), min_score)
        top_rows = np.argpartition(estimates, -k, axis=1)[:, -k:]
        exact_scores = np.einsum("qkd,qd->qk", self._vectors[top_rows], queries)
        return np.where(
            np.take_along_axis(estimates, top_rows, axis=1) > -np.inf,
            exact_scores,
            min_score,
        ).min(axis=1)
