"""Customer features and revenue series from clean invoice lines.

All customer features come from one grouping by customer with algebraic
aggregates (max, count, exact sum).  Spark combines them map-side, so a
single account holding a large share of all lines costs no more than any
other key in the shuffle.  The report date ("anchor") is the maximum of the
per-customer last purchase, a one-row table broadcast to every customer;
because a maximum ignores repeats, Catalyst plans that side as a narrow
scan of three columns without the deduplication shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import month_after, week_start
from basketlens.functions.money import spend_total


def customer_totals(clean: DataFrame, distinct_invoices: bool = False) -> DataFrame:
    """Per customer: LastPurchase (latest parsed time), Frequency, Monetary.

    Frequency counts clean lines, or distinct invoices when
    ``distinct_invoices`` is set.
    """
    frequency = F.count_distinct("InvoiceNo") if distinct_invoices else F.count(F.lit(1))
    return clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        frequency.cast("long").alias("Frequency"),
        spend_total().alias("Monetary"),
    )


def report_anchor(totals_or_clean: DataFrame, time_col: str = "LastPurchase") -> DataFrame:
    """One row: AnchorDate, the first day of the month after the latest time."""
    return totals_or_clean.agg(month_after(F.max(time_col)).alias("AnchorDate"))


def _attach_anchor(totals: DataFrame, anchor: DataFrame | dt.date | None) -> DataFrame:
    """Give every row the report date: a literal when given, else the one-row table."""
    if anchor is None:
        return totals.crossJoin(F.broadcast(report_anchor(totals)))
    if isinstance(anchor, DataFrame):
        return totals.crossJoin(F.broadcast(anchor.agg(F.max("AnchorDate").alias("AnchorDate"))))
    return totals.withColumn("AnchorDate", F.lit(anchor).cast("date"))


def _recency(anchor: Column, last: Column) -> Column:
    return F.datediff(anchor, F.to_date(last)).cast("int")


def rfm_from_totals(totals: DataFrame, anchor: DataFrame | dt.date | None = None) -> DataFrame:
    """Recency (days from last purchase to the anchor), Frequency, Monetary."""
    return _attach_anchor(totals, anchor).select(
        "CustomerID",
        _recency(F.col("AnchorDate"), F.col("LastPurchase")).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def rfm_features(clean: DataFrame, anchor: DataFrame | dt.date | None = None, distinct_invoices: bool = False) -> DataFrame:
    """RFM per customer of the clean lines."""
    return rfm_from_totals(customer_totals(clean, distinct_invoices), anchor)


def churn_from_totals(totals: DataFrame, days: int = 60, anchor: DataFrame | dt.date | None = None) -> DataFrame:
    """LastPurchase as a date; is_churned = 1 when the anchor is more than ``days`` later."""
    with_anchor = _attach_anchor(totals, anchor)
    last = F.to_date("LastPurchase")
    churned = F.when(F.datediff(F.col("AnchorDate"), last) > days, F.lit(1)).otherwise(F.lit(0))
    return with_anchor.select("CustomerID", last.alias("LastPurchase"), churned.cast("int").alias("is_churned"))


def churn_labels(clean: DataFrame, days: int = 60, anchor: DataFrame | dt.date | None = None) -> DataFrame:
    """Churn flag per customer of the clean lines."""
    return churn_from_totals(customer_totals(clean), days, anchor)


def weekly_revenue(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact spend per Monday-start week (and per key); empty weeks absent.

    Lines without a parsed time form one row with a null Date.
    """
    return (
        clean.groupBy(*keys, week_start("InvoiceDate").alias("Date"))
        .agg(spend_total().alias("Weekly_Revenue"))
    )


def weekly_active_customers(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per week (HyperLogLog++ sketch).

    The sketch is merged map-side, so memory per week stays fixed however
    many lines or customers a week holds.
    """
    return (
        clean.filter(F.col("InvoiceDate").isNotNull())
        .groupBy(week_start("InvoiceDate").alias("Date"))
        .agg(F.approx_count_distinct("CustomerID", rsd=relative_error).cast("long").alias("active_customers"))
    )


def spend_quartiles(labeled: DataFrame, group: str = "Segment_Label", value: str = "Monetary", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of a value per group (Greenwald-Khanna summaries).

    Rank error is at most ``1 / accuracy`` of the group size; each result
    is an actual value of the group.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        labeled.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(q.alias("_q"))
        .select(group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    )


def late_line_report(parsed: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per invoice week: lines, lines loaded more than ``late_hours`` late, largest delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("LoadedAt"))
    return (
        parsed.filter(F.col("InvoiceDate").isNotNull())
        .groupBy(week_start("InvoiceDate").alias("Date"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count(F.when(delay > F.lit(late_hours * 3_600_000_000), F.lit(1))).cast("long").alias("late_lines"),
            (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )
