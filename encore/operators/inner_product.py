"""Exact search for the largest inner products.

An inner product is at most the product of both vectors' lengths.  Items are
therefore visited from the longest down, in growing steps, and a query stops
as soon as no later item can reach its k-th best score.

Scores are first estimated with a matrix product, whose rounding depends on the
library.  Every item that could belong to the result despite that rounding is
then scored again in float32, one coordinate after another, so results are those
of scoring every pair this way.
"""

from __future__ import annotations

import numpy as np

FIRST_STEP = 256
CELLS_PER_STEP = 1 << 22
# Bound on the relative rounding error of one float32 product sum, per coordinate.
ROUNDING = 2.0 ** -21


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of equal rows of both arrays, summed in coordinate order."""
    out = np.zeros(len(left), dtype=np.float32)
    for i in range(left.shape[1]):
        out += left[:, i] * right[:, i]
    return out


class LongestFirst:
    """Items by descending length.  ``ids`` must ascend; items with a
    coordinate that is not finite are never found."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = lengths(vectors)
        self.order = np.argsort(-np.where(np.isfinite(length), length, -1.0), kind="stable")
        self.order = self.order[:np.isfinite(length).sum()]
        self.ids, self.vectors, self.length = ids, vectors[self.order], length[self.order]
        self.place = np.full(len(ids), -1)
        self.place[self.order] = np.arange(len(self.order))

    def _places(self, excluded) -> tuple[np.ndarray, np.ndarray]:
        """Rows and places of all excluded pairs, ordered by place."""
        counts = [0 if ids is None else len(ids) for ids in excluded]
        if not sum(counts) or not len(self.ids):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        flat = np.concatenate([np.asarray(ids, dtype=np.int64) for ids in excluded if ids is not None and len(ids)])
        at = np.minimum(np.searchsorted(self.ids, flat), len(self.ids) - 1)
        known = self.ids[at] == flat
        rows, places = np.repeat(np.arange(len(counts)), counts)[known], self.place[at[known]]
        order = np.argsort(places, kind="stable")
        return rows[order], places[order]

    def search(self, queries: np.ndarray, k: int, excluded=None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """The ``k`` best items of every query, ties by ascending id.

        ``excluded`` holds ids never to be found, or None, for each query.
        Returns flat arrays of query row, item id, score and rank from 1, and
        the number of pairs whose score was estimated.
        """
        n, size = len(self.length), lengths(queries)
        banned_rows, banned_places = self._places(excluded if excluded is not None else [])
        slack = ROUNDING * queries.shape[1] * size * (self.length[0] if n else 0.0)
        best = np.full((len(queries), k), -np.inf, dtype=np.float32)
        active = np.flatnonzero(np.isfinite(size))
        row_of = np.full(len(queries), -1)
        found, estimated, start, step = [], 0, 0, FIRST_STEP
        while start < n and active.size:
            end = min(n, start + step)
            scores = queries[active] @ self.vectors[start:end].T
            estimated += scores.size
            lo, hi = np.searchsorted(banned_places, [start, end])
            row_of[:] = -1
            row_of[active] = np.arange(active.size)
            rows = row_of[banned_rows[lo:hi]]
            scores[rows[rows >= 0], banned_places[lo:hi][rows >= 0] - start] = -np.inf

            top = scores if end - start <= k else np.partition(scores, end - start - k, axis=1)[:, -k:]
            best[active] = np.partition(np.concatenate([best[active], top], axis=1), top.shape[1], axis=1)[:, -k:]
            least = best[active].min(axis=1) - 2 * slack[active]
            row, col = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
            found.append((active[row], col + start, scores[row, col]))
            if end < n:
                active = active[size[active] * self.length[end] >= least]
            start, step = end, max(1, min(2 * step, CELLS_PER_STEP // max(1, active.size)))

        if not found:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(0, np.float32), none, estimated
        row, place, score = map(np.concatenate, zip(*found))
        kept = score >= best.min(axis=1)[row] - 2 * slack[row]
        row, place = row[kept], place[kept]
        score, ids = products(queries[row], self.vectors[place]), self.ids[self.order[place]]
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(row.size) - np.searchsorted(row, row) + 1
        kept = rank <= k
        return row[kept], ids[kept], score[kept], rank[kept], estimated
