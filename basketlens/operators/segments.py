"""Rule segments, segment profiles and label numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import MONEY_TYPE
from basketlens.functions.rules import DEFAULT_RULES, SegmentRules, segment_label, segment_number


def rule_labels(rfm: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """RFM rows plus ``Segment_Label`` from the five-way rule."""
    return rfm.withColumn("Segment_Label", segment_label(rules=rules))


def with_rule_segment_number(labeled: DataFrame) -> DataFrame:
    """``Customer_Segment`` = position of the rule label in the segment order."""
    return labeled.withColumn("Customer_Segment", segment_number("Segment_Label"))


def segment_profiles(assigned: DataFrame, rules: SegmentRules = DEFAULT_RULES, segment: str = "Customer_Segment") -> DataFrame:
    """Mean R, F, M and customer count per segment, labelled from the means.

    A segment is labelled by applying the rules to its averages, not by a
    vote of its members, so two segments may share a label.  Spend is
    averaged from an exact decimal total, so the mean does not depend on
    the order customers are summed in.
    """
    money = F.col("Monetary").cast(MONEY_TYPE)
    summary = assigned.groupBy(segment).agg(
        F.avg("Recency").alias("Avg_Recency"),
        F.avg("Frequency").alias("Avg_Frequency"),
        (F.sum(money).cast("double") / F.count(money)).alias("Avg_Monetary"),
        F.count(F.lit(1)).cast("long").alias("Customer_Count"),
    )
    label = segment_label("Avg_Recency", "Avg_Frequency", "Avg_Monetary", rules)
    return summary.withColumn("Segment_Label", label).orderBy(segment)


def label_counts(labeled: DataFrame, label: str = "Segment_Label") -> DataFrame:
    """Customers and their share per label; the few label rows are totalled in one window."""
    counts = labeled.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("share", F.col("customers") / total)


def label_index(labeled: DataFrame, label: str = "Segment_Label") -> DataFrame:
    """Label numbers: most customers first, ties by label text; 0.0, 1.0, ...

    Returns one row per label.  Labels are classes of a classifier, so the
    table is small.
    """
    counts = labeled.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col(label).asc())
    indexed = counts.withColumn("label", (F.row_number().over(order) - 1).cast("double")).drop("_n")
    return indexed


def with_label_index(labeled: DataFrame, label: str = "Segment_Label", index: DataFrame | None = None) -> DataFrame:
    """Attach the label number of each row (rows whose label has no number drop out)."""
    idx = index if index is not None else label_index(labeled, label)
    return labeled.join(idx, label)
