"""Current rows of a table whose changes arrive in batches.

Each batch's changed rows are appended to plain Parquet under its number, and
the row of the latest batch counts for each key.  A replayed batch replaces its
own rows, so that a job stopped at any moment loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert(changes: DataFrame, table_path: str, keys: list[str], batch: int) -> None:
    """Record ``changes``, one row per key, as those of the given batch."""
    rows = changes.select(F.struct(*keys).alias("_key"), F.struct(*changes.columns).alias("_row"))
    rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch}")


def read_table(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The current row of each key, or those that held before a batch."""
    rows = spark.read.parquet(table_path)
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    return rows.groupBy("_key").agg(F.max_by("_row", "batch").alias("_row")).select("_row.*")
