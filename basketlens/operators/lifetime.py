"""Repeat-purchase model of customers: who is still active, and how often they will buy.

The beta-geometric/NBD model of Fader, Hardie and Lee, "Counting Your
Customers the Easy Way" (2005): while active, a customer buys at random at a
rate of its own; after each purchase it leaves with a probability of its own.
The rates follow a gamma distribution (r, alpha), the probabilities a beta
distribution (a, b), shared by all customers.

Customers with equal histories count as one row with a number.  The
likelihood of many parameter settings is summed in one Spark job over these
rows; only the sums, and one count per number of purchase days, reach the
driver, where a damped Newton search picks the next settings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import work_dir
from basketlens.sources.files import stage_table

PARAMETERS = ["r", "alpha", "a", "b"]
LOWEST, HIGHEST = 0.001, 10_000.0


def _leaving_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Logarithm of the odds that a customer with repeat purchases left after the last one."""
    x = F.col("repeat_days")
    return F.log(a) - F.log(b + x - 1) + (r + x) * F.log((alpha + F.col("age")) / (alpha + F.col("active_span")))


class Likelihood:
    """Mean log-likelihood per customer of the histories (repeat_days, active_span, age, customers)."""

    def __init__(self, histories: DataFrame):
        self.histories = histories
        counts = histories.groupBy("repeat_days").agg(F.sum("customers").alias("n")).collect()  # a row per number of days at most
        customers = np.zeros(max((r.repeat_days for r in counts), default=0) + 1)
        for row in counts:
            customers[row.repeat_days] = row.n
        self.repeat_days = sorted(r.repeat_days for r in counts)
        self.total = customers.sum()
        self.beyond = self.total - np.cumsum(customers)[:-1]  # customers with over i repeat days

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """The value at each row of ``points``, which holds r, alpha, a and b."""
        spark = self.histories.sparkSession
        settings = spark.createDataFrame(pa.table({"i": np.arange(len(points)), **dict(zip(PARAMETERS, points.T.copy()))}))
        r, alpha, a, b = (F.col(name) for name in PARAMETERS)
        x, odds = F.col("repeat_days"), _leaving_odds(r, alpha, a, b)
        left = F.when(x > 0, F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))).otherwise(0.0)
        value = left - r * F.log1p(F.col("age") / alpha) - x * F.log(alpha + F.col("age"))
        sums = self.histories.crossJoin(F.broadcast(settings)).groupBy("i").agg(F.sum(F.col("customers") * value).alias("value")).collect()
        result = np.zeros(len(points))
        for row in sums:
            result[row.i] = row.value
        steps = np.arange(len(self.beyond))
        for i, (r_, _, a_, b_) in enumerate(points):
            result[i] += self.beyond @ (np.log(r_ + steps) + np.log(b_ + steps) - np.log(a_ + b_ + steps))
        return result / self.total


def _slopes(value, at: np.ndarray, width: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values, gradients and curvatures at each row of ``at``, from one call."""
    n, unit = at.shape[1], np.eye(at.shape[1]) * width
    pairs = [(i, j) for i in range(n) for j in range(i)]
    moves = np.vstack([np.zeros((1, n)), unit, -unit, [unit[i] + unit[j] for i, j in pairs], [-unit[i] - unit[j] for i, j in pairs]])
    found = value((at[:, None, :] + moves).reshape(-1, n)).reshape(len(at), -1)
    middle, up, down = found[:, 0], found[:, 1 : n + 1], found[:, n + 1 : 2 * n + 1]
    both_up, both_down = np.split(found[:, 2 * n + 1 :], 2, axis=1)
    curves = np.zeros((len(at), n, n))
    for i in range(n):
        curves[:, i, i] = (up[:, i] + down[:, i] - 2 * middle) / width**2
    for k, (i, j) in enumerate(pairs):
        mixed = both_up[:, k] + both_down[:, k] + 2 * middle - up[:, i] - down[:, i] - up[:, j] - down[:, j]
        curves[:, i, j] = curves[:, j, i] = mixed / (2 * width**2)
    return middle, (up - down) / (2 * width), curves


def maximise(likelihood, starts: int = 3, rounds: int = 40, tolerance: float = 1e-6) -> np.ndarray:
    """The parameters within their limits with the largest likelihood.

    A grid over the logarithms of all allowed values gives the starts; each
    climbs by Newton steps of several lengths, tried at once.
    """
    low, high = np.log(LOWEST), np.log(HIGHEST)

    def value(logs: np.ndarray) -> np.ndarray:
        return likelihood(np.exp(logs))

    axis = np.linspace(low, high, 7)[1:-1]
    grid = np.stack(np.meshgrid(*[axis] * len(PARAMETERS), indexing="ij"), axis=-1).reshape(-1, len(PARAMETERS))
    at = grid[np.argsort(-value(grid), kind="stable")[:starts]]
    dampings = 10.0 ** np.arange(-6, 3)
    for _ in range(rounds):
        now, gradients, curves = _slopes(value, at)
        tries = []
        for point, gradient, curve in zip(at, gradients, curves):
            free = ~(((point <= low) & (gradient < 0)) | ((point >= high) & (gradient > 0)))
            size, axes = np.linalg.eigh(curve[np.ix_(free, free)])
            for damping in dampings:
                step = np.zeros(len(point))
                step[free] = axes @ ((axes.T @ gradient[free]) / (np.abs(size) + damping))
                tries.append(np.clip(point + step * min(1.0, 3.0 / max(np.abs(step).max(), 1e-300)), low, high))
        tries = np.array(tries).reshape(len(at), len(dampings), -1)
        found = value(tries.reshape(-1, at.shape[1])).reshape(len(at), -1)
        best = found.argmax(axis=1)
        gains = found.max(axis=1) - now
        at = np.where((gains > 0)[:, None], tries[np.arange(len(at)), best], at)
        if gains.max() < tolerance:
            break
    return np.clip(np.exp(at[value(at).argmax()]), LOWEST, HIGHEST)


def beta_nodes(a: float, b: float, count: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights whose weighted sum gives a smooth function's mean under a beta distribution (Gauss-Jacobi)."""
    k, p, q = np.arange(1, count), b - 1.0, a - 1.0
    s = 2 * k + p + q
    middle = np.concatenate([[(q - p) / (p + q + 2)], (q * q - p * p) / (s * (s + 2))])
    share = np.concatenate([[1.0], (k[1:] + p + q) / (s[1:] - 1)])  # both are equal at the first step
    beside = np.sqrt(4 * k * (k + p) * (k + q) * share / (s * s * (s + 1)))
    points, axes = np.linalg.eigh(np.diag(middle) + np.diag(beside, 1) + np.diag(beside, -1))
    return np.clip((points + 1) / 2, 1e-12, 1.0), axes[0] ** 2


def expect_purchases(customers: DataFrame, days: int = 90) -> DataFrame:
    """Add p_alive, expected_purchases in the next ``days`` days, and the fitted r, alpha, a and b.

    ``customers`` has repeat_days (purchase days after the first), active_span
    (days from the first to the last) and age (days from the first until now).
    A table without rows stays so.
    """
    spark = customers.sparkSession
    histories = customers.groupBy("repeat_days", "active_span", "age").agg(F.count(F.lit(1)).alias("customers"))
    likelihood = Likelihood(stage_table(histories, work_dir(spark, "equal_histories")))
    fitted = maximise(likelihood) if likelihood.total else np.ones(len(PARAMETERS))
    r, alpha, a, b = (F.lit(float(v)) for v in fitted)
    nodes = []
    for x in likelihood.repeat_days:
        points, weights = beta_nodes(fitted[2], fitted[3] + x)
        nodes.append((x, [(float(p), float(w)) for p, w in zip(points, weights)]))
    leaving = spark.createDataFrame(nodes, "repeat_days long, nodes array<struct<p: double, w: double>>")
    x = F.col("repeat_days")
    alive = F.when(x > 0, 1 / (1 + F.exp(_leaving_odds(r, alpha, a, b)))).otherwise(1.0)
    # Purchases until leaving, for a customer who leaves with probability p after each.
    bought = F.aggregate("nodes", F.lit(0.0), lambda total, node: total - node.w * F.expm1(-(r + x) * F.log1p(node.p * days / (alpha + F.col("age")))) / node.p)
    return customers.join(leaving, "repeat_days").select(
        *customers.columns, alive.alias("p_alive"), (alive * bought).alias("expected_purchases"), *[F.lit(float(v)).alias(name) for name, v in zip(PARAMETERS, fitted)]
    )
