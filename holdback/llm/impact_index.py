"""Exact top-k inner product search over an impact-ordered index of one block of vectors.

A posting records the quantization level of a vector's component in one dimension. Postings with the
same dimension and level form a segment, which adds the same amount (its impact) to all their scores.
A query processes segments in descending order of absolute impact. An upper bound on the remaining
segments and the quantization error safely prunes most vectors from the top-k candidates.
"""

import numpy as np

_LEVELS = 48
# Postings are processed in this many equal batches, with pruning after each batch.
_STEPS = 8
# Traversal stops once at most k + n // _RESCORE_DIVISOR of the n vectors remain candidates.
_RESCORE_DIVISOR = 16


class ImpactIndex:
    """An impact-ordered index of integer vectors, given as matrix rows with unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        values = vectors.astype(np.float64)
        self._norms = np.linalg.norm(values, axis=1)
        self._unit = max(np.ceil(np.abs(values).max(initial=0) / _LEVELS), 1)
        levels = np.rint(values / self._unit).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        keys = dimensions * (2 * _LEVELS + 1) + levels[rows, dimensions] + _LEVELS
        segment_keys, self._lengths = np.unique(keys, return_counts=True)
        self._segments = np.split(
            rows[np.argsort(keys, kind="stable")], np.cumsum(self._lengths)
        )
        self._dimensions, shifted_levels = np.divmod(segment_keys, 2 * _LEVELS + 1)
        self._values = (shifted_levels - _LEVELS) * self._unit

    def top(
        self, query: np.ndarray, k: int, without: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and exact scores, excluding ``without``. Ties go to smaller ids."""
        weights = query.astype(np.float64)
        eligible = self._ids != without
        if np.linalg.norm(weights) * self._norms[eligible].max(initial=0) >= 2**63:
            raise OverflowError("scores may not fit 64 bits; choose a smaller scale")
        candidates = self.possible_members(weights, k, eligible)
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the eligible rows that remain top-k candidates after pruning."""
        target_count = k + len(self._ids) // _RESCORE_DIVISOR
        impacts = query[self._dimensions] * self._values
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_postings = np.cumsum(self._lengths[order])
        batch_boundaries = (
            np.arange(1, _STEPS + 1) / _STEPS * cumulative_postings.max(initial=0)
        )
        # Half a quantization step per dimension, plus a margin for floating-point error.
        error_bound = np.abs(query).sum() * self._unit * 0.501

        partial_scores = np.where(eligible, 0.0, -np.inf)
        candidates, start = np.flatnonzero(eligible), 0
        for end in np.searchsorted(cumulative_postings, batch_boundaries, "right"):
            if len(candidates) <= target_count:
                break
            if end == start:
                continue
            batch, remaining, start = order[start:end], order[end:], end
            rows = np.concatenate(
                [self._segments[segment] for segment in batch.tolist()]
            )
            partial_scores += np.bincount(
                rows, impacts[batch].repeat(self._lengths[batch]), len(partial_scores)
            )

            # A vector belongs to at most one segment per dimension.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining, self._dimensions[remaining], impacts[remaining]
            )
            top_rows = np.argpartition(partial_scores, -k)[-k:]
            threshold = (self._vectors[top_rows] @ query).min()
            candidates = candidates[
                partial_scores[candidates] + max_remaining.sum() + error_bound
                >= threshold
            ]
        return candidates
