"""A single shard of an impact-ordered index with score-at-a-time search (Anh and Moffat, 2006).

Each vector component is quantized to an impact, a multiple of the shard's step size. A segment is the
posting list for one (dimension, impact) pair. A query adds segments to per-vector accumulators in
descending order of absolute contribution, which progressively tightens the bound on the remaining score.
"""

from typing import NamedTuple

import numpy as np

# Fractions of postings processed at which the search checks for early termination.
_CHECKPOINTS = np.array([0.25, 0.5, 0.65, 0.75, 0.85, 1.0])

# Once at most this fraction of vectors are top-k candidates, rescoring is cheaper than scanning more postings.
_RESCORE_FRACTION = 0.03


class Segments(NamedTuple):
    """Parallel arrays holding the dimension, impact and posting list of each segment."""

    dimensions: np.ndarray
    impacts: np.ndarray
    postings: list[np.ndarray]


class Hits(NamedTuple):
    """Top-k row indices in rank order, their exact scores, and the number of postings scanned."""

    rows: np.ndarray
    scores: np.ndarray
    n_postings: int


def build_segments(vectors: np.ndarray, levels: int) -> tuple[Segments, int]:
    """Return the segments of an integer matrix and the maximum quantization error. Zero impacts are not stored."""
    step = -(-int(np.abs(vectors).max(initial=1)) // levels) | 1
    impacts = (vectors + step // 2) // step * step
    dimensions, rows = np.nonzero(impacts.T)
    order = np.lexsort((impacts[rows, dimensions], dimensions))
    dimensions, rows = dimensions[order], rows[order]
    impacts = impacts[rows, dimensions]
    starts = np.flatnonzero(
        np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
    )
    return (
        Segments(dimensions[starts], impacts[starts], np.split(rows, starts)[1:]),
        step // 2,
    )


class ImpactShard:
    """An index shard holding segments for pruning and the original vectors for exact rescoring."""

    def __init__(self, vectors: np.ndarray, segments: Segments, max_error: int):
        self._vectors = vectors
        self._segments = segments
        self._max_error = max_error
        self._lengths = np.array([len(rows) for rows in segments.postings], np.int64)

    def search(self, query: np.ndarray, k: int) -> Hits:
        """Return the top ``k`` rows by inner product, breaking ties by lowest row index."""
        dimensions, impacts, postings = self._segments
        weights = query[dimensions] * impacts.astype(float)
        order = np.argsort(-np.abs(weights))[: np.count_nonzero(weights)]
        cumulative_postings = np.cumsum(self._lengths[order])
        accumulators = np.zeros(len(self._vectors))
        n_scanned = 0
        for stop in np.searchsorted(
            cumulative_postings,
            _CHECKPOINTS * cumulative_postings.max(initial=0),
            "right",
        ):
            if stop > n_scanned:
                batch, n_scanned = order[n_scanned:stop], stop
                rows = np.concatenate([postings[segment] for segment in batch.tolist()])
                accumulators += np.bincount(
                    rows, weights[batch].repeat(self._lengths[batch]), len(accumulators)
                )
            candidates = self._possible_members(
                query, k, accumulators, order[n_scanned:]
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(accumulators)):
                break
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return Hits(
            candidates[top_k],
            scores[top_k],
            int(self._lengths[order[:n_scanned]].sum()),
        )

    def _possible_members(
        self, query: np.ndarray, k: int, accumulators: np.ndarray, unread: np.ndarray
    ) -> np.ndarray:
        """Return the rows whose score upper bound could still place them in the top ``k``."""
        if k >= len(accumulators):
            return np.arange(len(accumulators))
        score_threshold = (
            self._vectors[np.argpartition(accumulators, -k)[-k:]] @ query
        ).min()
        max_unread_impacts = np.zeros(len(query), np.int64)
        dimensions = self._segments.dimensions[unread]
        np.maximum.at(
            max_unread_impacts,
            dimensions,
            self._segments.impacts[unread] * np.sign(query[dimensions]),
        )
        slack = np.abs(query).astype(float) @ (max_unread_impacts + self._max_error)
        # Floating-point sums above 2^53 lose precision, but the error is far below this tolerance.
        tolerance = (
            1e-9 * np.abs(query).sum() * np.abs(self._segments.impacts).max(initial=0)
        )
        return np.flatnonzero(accumulators >= score_threshold - slack - tolerance)
