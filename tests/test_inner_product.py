"""Largest inner products against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from encore.operators.inner_product import LongestFirst


def brute_force(queries, ids, vectors, k, excluded):
    rows = []
    for q, query in enumerate(queries):
        banned = set(() if excluded[q] is None else excluded[q])
        scored = []
        for i, vector in zip(ids, vectors):
            score = np.float32(0)
            for a, b in zip(query, vector):
                score = np.float32(score + np.float32(a * b))
            if i not in banned and np.isfinite(score):
                scored.append((-score, i))
        rows += [(q, i, -s, rank) for rank, (s, i) in enumerate(sorted(scored)[:k], start=1)]
    return rows


@pytest.mark.parametrize("seed", range(12))
def test_equals_scoring_every_pair(seed):
    rng = np.random.default_rng(seed)
    n, width, k = int(rng.integers(0, 1500)), int(rng.integers(1, 12)), int(rng.integers(1, 25))
    vectors = rng.normal(size=(n, width)) * rng.exponential(size=(n, 1))
    if seed % 2:
        vectors = np.round(vectors)          # many equal scores and zero vectors
    queries = rng.normal(size=(7, width))
    queries[0] = 0
    if n:
        vectors[rng.integers(n)] = np.nan
    vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
    ids = np.arange(n, dtype=np.int64) * 3 + 1
    excluded = [None, [], *[rng.choice(ids, size=n // 3, replace=False).tolist() + [0] for _ in range(5)]]
    *found, _ = LongestFirst(ids, vectors).search(queries, k, excluded)
    assert list(zip(*[c.tolist() for c in found])) == [(q, i, float(s), r) for q, i, s, r in
                                                      brute_force(queries, ids, vectors, k, excluded)]
