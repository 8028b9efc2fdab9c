"""Level changes of many series at once, by the cheapest of all cuttings."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from basketlens.session import ship_package


def cheapest_cuts(values: np.ndarray) -> list[int]:
    """First positions of the segments of the cheapest cutting, 0 included.

    A cutting costs the squared deviations from its segments' means and a penalty for
    every cut: twice the noise, taken from neighbouring differences, times the logarithm of the length.
    Of cuttings that cost the same but for rounding, the one with fewer cuts is taken.
    """
    n = len(values)
    values = values - values.mean()
    penalty = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
    cost = np.where(end > start, np.maximum(cost, 0.0), np.inf)  # of the values from start to before end
    close = 1e-9 * float(squares[-1])
    level, choices = cost[0], []
    best, best_cuts = float(level[-1]), 0
    for cuts in range(1, n):
        if cuts * penalty >= best - close:
            break
        ways = level[:-1, None] + cost[1:]
        choices.append(ways.argmin(axis=0) + 1)
        level = ways.min(axis=0)
        if level[-1] + cuts * penalty < best - close:
            best, best_cuts = float(level[-1] + cuts * penalty), cuts
    starts, at = [], n
    for choice in reversed(choices[:best_cuts]):
        at = int(choice[at - 1])
        starts.append(at)
    return [0, *reversed(starts)]


def _segments(rows: pd.DataFrame, key: str, date: str, value: str) -> pd.DataFrame:
    rows = rows.sort_values(date)
    dates, values = rows[date].to_numpy(), rows[value].to_numpy(float)
    starts = cheapest_cuts(values)
    ends = [*starts[1:], len(rows)]
    return pd.DataFrame(
        {
            key: rows[key].iloc[0],
            "first_week": dates[starts],
            "last_week": dates[[e - 1 for e in ends]],
            "weeks": [e - s for s, e in zip(starts, ends)],
            "mean_value": [values[s:e].mean() for s, e in zip(starts, ends)],
        }
    )


def level_changes(series: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Cut every series into stretches of one level: (key, first_week, last_week, weeks, mean_value).

    A series is one task's work; its length is bounded by the calendar.
    """
    ship_package(series.sparkSession)
    schema = f"`{key}` {series.schema[key].dataType.simpleString()}, first_week date, last_week date, weeks long, mean_value double"
    return series.select(key, date, value).groupBy(key).applyInPandas(partial(_segments, key=key, date=date, value=value), schema)
