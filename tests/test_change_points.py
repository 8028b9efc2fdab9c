"""Level changes against trying every cutting."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from basketlens.operators.change_points import cheapest_cuts


def plain_cuts(values):
    n = len(values)
    penalty = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    ways = []
    for cuts in range(n):
        for inner in combinations(range(1, n), cuts):
            edges = [0, *inner, n]
            ways.append((sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + cuts * penalty, cuts, edges[:-1]))
    least = min(cost for cost, _, _ in ways)
    return next(edges for cost, _, edges in ways if cost <= least + 1e-9 * (values**2).sum())


def test_cuts_equal_trying_all(spark):
    random = np.random.default_rng(6)
    seen = 0
    for _ in range(150):
        levels = np.repeat(random.normal(0, 20, 4), random.integers(1, 4, 4))[: random.integers(1, 11)]
        values = np.round(levels + random.normal(0, 1, len(levels)), 2)
        assert cheapest_cuts(values) == plain_cuts(values) == cheapest_cuts(values * 1000)
        seen += len(plain_cuts(values)) > 1
    assert seen > 20
    assert cheapest_cuts(np.full(9, 3.3)) == [0] and cheapest_cuts(np.array([5.0])) == [0]
