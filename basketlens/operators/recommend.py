"""Products to recommend, from a factorisation of who bought what.

MLlib's alternating least squares for implicit feedback gives every customer
and product a short vector; their inner product tells how well they fit.
Every customer is scored against the whole catalogue, one block of products
at a time, so that a task holds one block however large the catalogue is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import ensure_checkpoint_dir, ship_package, work_dir
from basketlens.sources.files import stage_table

PRODUCTS_PER_BLOCK = 100_000
SCORES_AT_ONCE = 4_000_000


def numbered(values: DataFrame, column: str, path: str) -> DataFrame:
    """The distinct values with numbers from 0 in their order, without gaps.

    Each task numbers its own range; the tasks' offsets are one row per task.
    """
    placed = stage_table(values.select(column).distinct().orderBy(column).withColumn("_place", F.monotonically_increasing_id()), path)
    task = F.shiftright("_place", 33)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("_start")).select("_task", "_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return placed.withColumn("_task", task).join(F.broadcast(offsets), "_task").select(column, (F.col("_place") - F.col("_start") + F.col("_before")).cast("int").alias("id"))


def best_of_block(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row up to ``count`` columns from the highest score on, equal scores from the left; minus infinity is never chosen."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        best = scores.argmax(axis=1)
        found = scores[rows, best]
        yield rows[found > -np.inf], best[found > -np.inf], found[found > -np.inf]
        scores[rows, best] = -np.inf


def recommend(bought: DataFrame, count: int = 10, rank: int = 16, rounds: int = 10, block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """The ``count`` best products per customer among those never bought: CustomerID, rank, StockCode, score.

    ``bought`` has a row per CustomerID and StockCode with ``times``, how often
    the one bought the other.  Customers who bought everything have no row.
    """
    spark = bought.sparkSession
    ensure_checkpoint_dir(spark)
    base = work_dir(spark, "recommendations")
    customers = stage_table(numbered(bought, "CustomerID", os.path.join(base, "customer_places")), os.path.join(base, "customers"))
    products = stage_table(numbered(bought, "StockCode", os.path.join(base, "product_places")), os.path.join(base, "products"))
    ids = bought.join(customers.withColumnRenamed("id", "customer"), "CustomerID").join(products.withColumnRenamed("id", "product"), "StockCode")
    ratings = stage_table(ids.select("customer", "product", F.log1p("times").cast("float").alias("rating")), os.path.join(base, "ratings"))
    if ratings.isEmpty():
        return spark.createDataFrame([], "CustomerID string, rank int, StockCode string, score double")
    model = ALS(rank=rank, maxIter=rounds, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=7, userCol="customer", itemCol="product", ratingCol="rating").fit(ratings)
    owned = ratings.groupBy("customer").agg(F.collect_list("product").alias("owned"))
    tastes = stage_table(model.userFactors.withColumnRenamed("id", "customer").join(owned, "customer"), os.path.join(base, "tastes"))
    catalogue = stage_table(model.itemFactors, os.path.join(base, "catalogue"))
    ship_package(spark)

    def scored(first: int) -> DataFrame:
        rows = catalogue.filter(F.col("id").between(first, first + block - 1)).orderBy("id").toPandas()
        shared = spark.sparkContext.broadcast((rows["id"].to_numpy(), np.stack(rows["features"]).astype(np.float64)))

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            numbers, factors = shared.value
            step = max(1, SCORES_AT_ONCE // len(numbers))
            for frame in frames:
                for start in range(0, len(frame), step):
                    part = frame.iloc[start : start + step]
                    scores = (np.stack(part["features"]).astype(np.float64) @ factors.T).astype(np.float32)
                    for row, own in enumerate(part["owned"]):
                        scores[row, np.flatnonzero(np.isin(numbers, own))] = -np.inf
                    for chosen, best, found in best_of_block(scores, count):
                        yield pd.DataFrame({"customer": part["customer"].to_numpy()[chosen], "product": numbers[best], "score": found.astype(np.float64)})

        return tastes.mapInPandas(score, "customer int, product int, score double")

    size = products.count()
    blocks = [scored(first) for first in range(0, size, block)]
    found = blocks[0]
    for other in blocks[1:]:
        found = found.union(other)
    place = F.row_number().over(Window.partitionBy("customer").orderBy(F.desc("score"), "product"))  # a few rows per block and customer
    best = found.withColumn("rank", place).filter(F.col("rank") <= count)
    named = best.join(customers.withColumnRenamed("id", "customer"), "customer").join(products.withColumnRenamed("id", "product"), "product")
    return named.select("CustomerID", "rank", "StockCode", "score")
