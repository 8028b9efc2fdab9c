"""Ranks and running totals over a whole table without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here the ordering key is cut into ranges at approximate quantiles
(``RANGES`` of them, computed by one sketch aggregate); each
range computes its local running totals in parallel, and the offsets of
earlier ranges (one small row per range) are added afterwards.  Range
numbers are a pure function of the key, so a recomputed task gets the same
answer.  The result equals a global running total, at any scale.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000


def _ranges(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``_range``: index of the key's quantile range (0 .. < buckets)."""
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(key, probabilities, 10_000).alias("b")).first()["b"] or []
    inner = sorted({float(b) for b in bounds if b is not None and b == b}) or [0.0]
    splits = [float("-inf")] + inner + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=key, outputCol="_range", handleInvalid="keep")
    return bucketizer.transform(df)


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], ascending: bool = True, buckets: int = RANGES) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over rows strictly earlier in order.

    Rows with equal ``order_col`` get the same total (ties are not earlier
    than each other); rows with a null ``order_col`` get null.
    """
    key = F.col(order_col).cast("double") if ascending else -F.col(order_col).cast("double")
    tied = df.filter(F.col(order_col).isNotNull()).groupBy(key.alias("_key")).agg(*[F.sum(c).alias(c) for c in value_cols])
    ranged = _ranges(tied, "_key", buckets)
    earlier = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("_range", "_key", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_local") for c in value_cols])
    range_sums = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}_range") for c in value_cols])
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sums.select("_range", *[F.coalesce(F.sum(f"_{c}_range").over(before_range), F.lit(0)).alias(f"_{c}_offset") for c in value_cols])
    totals = local.join(F.broadcast(offsets), "_range").select(
        "_key", *[(F.col(f"_{c}_local") + F.col(f"_{c}_offset")).alias(f"{c}_before") for c in value_cols]
    )
    return df.withColumn("_key", key).join(totals, "_key", "left").drop("_key")


def rank_descending(df: DataFrame, score: str, rank_col: str = "rank") -> DataFrame:
    """``rank`` = 1 + number of rows with a strictly higher score (ties share a rank)."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(counted, score, ["_one"], ascending=False)
    return ranked.withColumn(rank_col, (F.col("_one_before") + 1).cast("int")).drop("_one", "_one_before")


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: area under the ROC curve, ties counted as half; null if a class is empty.

    Equals the share of (positive, negative) pairs in which the positive
    scores higher.  Counts stay integers until the final division.
    """
    per_score = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_score"),
        F.when(F.col(label) == 1, 1).otherwise(0).cast("long").alias("_pos"),
        F.when(F.col(label) == 1, 0).otherwise(1).cast("long").alias("_neg"),
    )
    grouped = per_score.groupBy("_score").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    with_below = running_totals(grouped, "_score", ["_neg"])
    stats = with_below.agg(
        F.sum(F.col("_pos") * (2 * F.col("_neg_before") + F.col("_neg"))).alias("_u2"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    denominator = 2 * F.col("_p") * F.col("_n")
    return stats.select(F.when(denominator > 0, F.col("_u2").cast("double") / denominator.cast("double")).cast("double").alias("auc"))
