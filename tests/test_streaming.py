"""Streaming jobs on small arriving batches, with a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from basketlens.streaming.upsert import read_table, upsert
from rows import line, lines_df

# Arriving lines below are made up for the tests.
DAY = dt.datetime(2024, 1, 1)

FIRST = [
    line(stock="a", qty=2, price=1.5, loaded=DAY),
    line(stock="a", qty=2, price=1.5, loaded=DAY),
    line(stock="b", qty=-1, loaded=DAY),
    line(stock="c", customer="c2", date="2011-11-01 08:00:00", loaded=DAY),
]
SECOND = [
    line(stock="a", qty=2, price=1.5, source="resend", loaded=DAY + dt.timedelta(days=30)),
    line(stock="d", customer="c2", date="2011-11-02 08:00:00", price=None, loaded=DAY + dt.timedelta(days=31)),
    line(stock="e", date="bad", loaded=DAY + dt.timedelta(days=31)),
]


def _arrive(spark, source, index, rows):
    lines_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(source, f"batch={index:04d}"))


def _schema(spark):
    return lines_df(spark, FIRST).schema.add("batch", "integer")


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_a_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "t")
    upsert(spark.createDataFrame([(str(i), i) for i in range(100)], "k string, v int"), table, ["k"], 0)
    change = spark.createDataFrame([*((str(i), -i) for i in range(90, 110)), (None, 7)], "k string, v int")
    for _ in range(2):
        upsert(change, table, ["k"], 1)
        got = {r.k: r.v for r in read_table(spark, table).collect()}
        assert len(got) == 111 and got["95"] == -95 and got["5"] == 5 and got[None] == 7
    assert read_table(spark, table, before=1).count() == 100


# Events made up for the test: user 1 pauses 30 minutes, then 31; a late event joins two visits; one row comes twice.
MINUTES = {1: [0, 30, 61], 2: [0, 50, 4000], 3: [10]}
LATE = {2: [25], 3: [3000]}


def plain_visits(minutes, gap):
    visits = []
    for m in sorted(minutes):
        if visits and m - visits[-1][1] <= gap:
            visits[-1] = (visits[-1][0], m, visits[-1][2] + 1)
        else:
            visits.append((m, m, 1))
    return visits
