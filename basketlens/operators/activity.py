"""Visits and silences of users, from events that may come in any order.

A visit is a run of one user's events with no pause longer than a gap.
Visits join like intervals, so parts found separately, in other batches or
tasks, give the same visits together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_pieces(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Parts of visits: a user's events within one slot of the gap's length belong together.

    Spark combines each slot before the shuffle, so a very active user costs one row per slot and task.
    """
    slot = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / (gap_minutes * 60_000_000))
    counts = F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases")
    return events.groupBy("user_id", slot.alias("slot")).agg(F.min("ts").alias("start"), F.max("ts").alias("end"), *counts).drop("slot")


def joined_visits(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """Join parts of visits (user_id, start, end, events, purchases) that lie no further apart than the gap."""
    by_start = Window.partitionBy("user_id").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > before + F.expr(f"interval {gap_minutes} minutes"), F.lit(True))
    numbered = pieces.withColumn("fresh", fresh.cast("int")).withColumn("visit", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "visit").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("visit")


def silences(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """Return (user_id, last_event, alert_at, resumed_at) for every pause longer than the gap that parts the visits.

    The clock is the latest event of any user.  A pause that still runs has no ``resumed_at``
    and counts once the clock has passed its alert.
    """
    pause = F.expr(f"interval {gap_minutes} minutes")
    clock = visits.agg(F.max("end").alias("clock"))
    following = F.lead("start").over(Window.partitionBy("user_id").orderBy("start"))
    ended = visits.select("user_id", F.col("end").alias("last_event"), (F.col("end") + pause).alias("alert_at"), following.alias("resumed_at"))
    return ended.crossJoin(F.broadcast(clock)).filter("resumed_at is not null or clock > alert_at").drop("clock")  # the clock is one row
