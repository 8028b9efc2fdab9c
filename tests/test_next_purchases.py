"""Lifetime value, purchase sequences, coherent forecasts and order plans against plain versions."""

from __future__ import annotations

import os
import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from basketlens.operators.lifetime import beta_nodes, expect_purchases
from basketlens.operators.recommend import recommend
from basketlens.operators import sequences
from basketlens.operators.sequences import common_sequences


def plain_likelihood(history, r, alpha, a, b):
    x, active, age = history
    beta = lambda p, q: math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    purchases = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    stayed = beta(a, b + x) - beta(a, b) + purchases - (r + x) * math.log(alpha + age)
    if not x:
        return stayed, 1.0
    left = beta(a + 1, b + x - 1) - beta(a, b) + purchases - (r + x) * math.log(alpha + active)
    total = np.logaddexp(stayed, left)
    return total, math.exp(stayed - total)


def test_lifetime_model_is_the_likeliest_and_follows_from_its_parameters(spark):
    random = np.random.default_rng(3)
    histories = []
    for _ in range(400):
        age, day, bought = int(random.integers(30, 600)), 0.0, set()
        rate, leaves = random.gamma(0.9, 1 / 20), random.beta(1.5, 4)
        while random.random() > leaves and (day := day + random.exponential(1 / rate)) < age:
            bought.add(math.ceil(day))
        histories.append((len(bought), max(bought, default=0), age))
    rows = expect_purchases(spark.createDataFrame(histories, "repeat_days long, active_span int, age int")).collect()
    assert len(rows) == len(histories) and len({(r.r, r.alpha, r.a, r.b) for r in rows}) == 1
    fitted = np.array([rows[0].r, rows[0].alpha, rows[0].a, rows[0].b])

    def mean(parameters):
        return np.mean([plain_likelihood(h, *parameters)[0] for h in histories])

    best = mean(fitted)
    for size in (0.01, 0.3, 2.0):
        assert all(mean(np.clip(fitted * np.exp(random.normal(0, size, 4)), 0.001, 10000)) <= best + 1e-5 for _ in range(40))
    r, alpha, a, b = fitted
    for row in rows[:60]:
        assert row.p_alive == pytest.approx(plain_likelihood((row.repeat_days, row.active_span, row.age), *fitted)[1], rel=1e-9)
        p = random.beta(a, b + row.repeat_days, 100_000)
        drawn = (1 - (1 + p * 90 / (alpha + row.age)) ** -(r + row.repeat_days)) / p
        assert row.expected_purchases == pytest.approx(row.p_alive * drawn.mean(), rel=0.02)


def test_beta_means_hold_at_the_limits():
    for a, b in ((0.001, 0.001), (1.0, 1.0), (0.4, 900.0), (10000.0, 10000.0)):
        points, weights = beta_nodes(a, b)
        assert weights.sum() == pytest.approx(1) and weights @ points == pytest.approx(a / (a + b), rel=1e-6)


def plain_sequences(bought, gap, needed):
    """Walk every sequence of every customer, longer ones from common ones only."""
    days = defaultdict(dict)
    for customer, product, when in bought:
        days[customer][product] = when
    found, level = {}, {(): None}
    while level:
        counts = defaultdict(int)
        for products in days.values():
            for start in level:
                ends = set().union(*products.values()) if not start else products.get(start[0], set())
                for following in start[1:]:
                    ends = {d for d in products.get(following, ()) if any(0 < d - e <= gap for e in ends)}
                for product, when in products.items():
                    if not start or any(0 < d - e <= gap for d in when for e in ends):
                        counts[start + (product,)] += 1
        level = {s: n for s, n in counts.items() if n >= needed}
        found |= {s: n for s, n in level.items() if len(s) > 1}
    return found


def test_sequences_equal_walking_all(spark):
    random = np.random.default_rng(8)
    bought = []
    for customer in range(60):
        for product in random.choice(50 if customer == 0 else 6, 45 if customer == 0 else 3, replace=False):
            bought.append((f"c{customer}", f"p{product}", {int(d) for d in random.integers(0, 40, 6)}))
    rows = common_sequences(spark.createDataFrame([(c, p, sorted(d)) for c, p, d in bought], "CustomerID string, StockCode string, days array<int>"), 60, 7, 0.2, 10).collect()
    found = {tuple(r.products): r.customers for r in rows}
    assert len(found) == len(rows) and found == plain_sequences(bought, 7, 12)
    assert max(map(len, found)) > 2 and all(r.support == r.customers / 60 for r in rows)


def test_sequences_store_one_row_per_customer(spark, scratch, monkeypatch):
    """What is stored on the way grows with the customers, not with the orders in which they bought things."""
    monkeypatch.setattr(sequences, "work_dir", lambda spark, name: scratch)
    bought = [(f"c{c}", f"p{p}", [p, p + 10]) for c in range(12) for p in range(5)]
    assert common_sequences(spark.createDataFrame(bought, "CustomerID string, StockCode string, days array<int>"), 12).count() > 20
    assert [spark.read.parquet(os.path.join(scratch, name)).count() for name in os.listdir(scratch)] == [12]


@pytest.mark.parametrize("block", [100_000, 33])
def test_recommendations_stay_in_the_customers_range(spark, block):
    random = np.random.default_rng(4)
    bought = {f"{group}{i}": {f"{group}-{p:02}" for p in random.choice(40, 20, replace=False)} for group in "xy" for i in range(100)}
    bought["x0"] = {f"x-{p:02}" for p in range(40)} | {f"y-{p:02}" for p in range(35)}
    bought["x1"] = {f"{g}-{p:02}" for g in "xy" for p in range(40)}
    rows = recommend(spark.createDataFrame([(c, p, 1) for c, ps in bought.items() for p in ps], "CustomerID string, StockCode string, times long"), block=block).collect()
    per_customer = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["rank"]):
        per_customer[row.CustomerID].append(row)
    assert {c: len(found) for c, found in per_customer.items()} == {c: 5 if c == "x0" else 10 for c in bought if c != "x1"}
    for customer, found in per_customer.items():
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and not bought[customer] & {r.StockCode for r in found}
        assert found == sorted(found, key=lambda r: (-r.score, r.StockCode))
    assert np.mean([r.CustomerID[0] == r.StockCode[0] for r in rows]) >= 0.95
