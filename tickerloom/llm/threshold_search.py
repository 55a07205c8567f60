"""Top-k inner product search within score ranges, using Fagin's threshold algorithm.

The index holds one sorted list of rows per dimension. An anchor scans a list in descending order
if its own component is positive, or ascending order if it is negative, and computes the full score
of each row it sees. The threshold, the anchor's inner product with the values at the current scan
depth, is an upper bound for all unseen rows. A range is complete once the threshold is below its
lower bound or its k-th score. The comparison is strict because an equal score with a smaller id
could still displace the k-th row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickerloom.llm.batches import spread

_INITIAL_DEPTH = 4

# Below this limit, doubles represent integers exactly and are much faster to multiply.
_MAX_EXACT_DOUBLE_INT = 2**53


class SortedLists:
    """Per-dimension sorted index of fixed-width integer vectors. Ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._largest = int(np.abs(vectors).max())
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.stack([ascending, ascending[:, ::-1]])
        self.rows_scored = 0

    def best(
        self,
        anchors: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        candidate_mask: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the top ``k`` rows per score range as four arrays: anchor, range, row and score.

        ``lows`` and ``highs`` are the inclusive bounds of each anchor's score ranges, and
        ``candidate_mask`` marks the rows that are eligible for each anchor.
        """
        score_bound = self._largest * int(np.abs(anchors).sum(axis=1).max())
        weights = anchors.astype(
            np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else object
        )
        top_k = _TopKTracker(lows, highs, k)
        unseen = candidate_mask.copy()
        active = np.flatnonzero((lows <= highs).any(axis=1))
        dimensions = np.arange(anchors.shape[1])
        directions = (anchors > 0).astype(np.intp)
        for depth_slice in self._stretches():
            scanned = self._lists[directions[active], dimensions, depth_slice]
            is_new = np.zeros((len(active), len(self._vectors)), bool)
            is_new[np.arange(len(active))[:, None, None], scanned] = True
            is_new &= unseen[active]
            unseen[active] &= ~is_new
            top_k.offer(*self._scored(active, weights[active], is_new))

            thresholds = (
                weights[active] * self._vectors[scanned[..., -1], dimensions]
            ).sum(axis=1)
            active = active[
                top_k.are_open(active, thresholds) & unseen[active].any(axis=1)
            ]
            if not len(active):
                break
        return top_k.result()

    def _stretches(self) -> Iterator[slice]:
        """Yield depth slices that double in size, up to ``num_rows`` entries across all lists."""
        num_rows, num_dims = self._vectors.shape
        depth = 0
        while depth < num_rows:
            step = max(min(depth, num_rows // num_dims), _INITIAL_DEPTH)
            yield slice(depth, depth + step)
            depth += step

    def _scored(
        self, anchors: np.ndarray, weights: np.ndarray, is_new: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score newly seen rows by random access, fetching each row once for all anchors."""
        fetched = np.flatnonzero(is_new.any(axis=0))
        scores = weights @ self._vectors[fetched].astype(weights.dtype).T
        anchor_idx, fetched_idx = np.nonzero(is_new[:, fetched])
        self.rows_scored += len(anchor_idx)
        return (
            anchors[anchor_idx],
            fetched[fetched_idx],
            scores[anchor_idx, fetched_idx].astype(np.int64),
        )


class _TopKTracker:
    """Running top-k rows per score range. A full range's lower bound rises to its k-th score."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int) -> None:
        self._floors = lows.copy()
        self._highs = highs
        self._k = k
        self._held = np.empty((4, 0), np.int64)

    def offer(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the top k of each matching score range of their anchor."""
        is_candidate = scores >= self._least_wanted()[anchors]
        anchors = anchors[is_candidate]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
        lows = self._floors[anchors]
        highs = self._highs[anchors]
        match_idx, range_idx = np.nonzero(
            (lows <= scores[:, None]) & (scores[:, None] <= highs)
        )
        candidates = np.hstack(
            [
                self._held,
                [anchors[match_idx], range_idx, rows[match_idx], scores[match_idx]],
            ]
        )
        group_ids = candidates[0] * self._floors.shape[1] + candidates[1]
        candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[3], group_ids))
        ]
        _, ranks = spread(np.bincount(group_ids))
        self._held = candidates[:, ranks < self._k]
        anchor_idx, range_idx, _, kth_scores = candidates[:, ranks == self._k - 1]
        self._floors[anchor_idx, range_idx] = kth_scores

    def are_open(self, anchors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return whether a row scoring at most the threshold could still enter a range's top k."""
        return thresholds >= self._least_wanted()[anchors]

    def result(self) -> np.ndarray:
        """Return the top-k rows, sorted by anchor, range and descending score."""
        return self._held

    def _least_wanted(self) -> np.ndarray:
        return self._floors.min(
            axis=1, where=self._floors <= self._highs, initial=2**63 - 1
        )
