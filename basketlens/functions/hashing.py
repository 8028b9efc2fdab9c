"""Repeatable customer splits.

``randomSplit`` depends on how rows are partitioned, so a rerun on a
different cluster gives a different split.  Here a customer's bucket is a
pure function of its id: the first eight hex digits of ``md5(seed:id)`` as
an integer, modulo 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column | str = "CustomerID", seed: int = 42) -> Column:
    """Bucket 0..99 of a key, independent of partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_name(bucket: Column | str = "bucket", train_percent: int = 80) -> Column:
    """``'train'`` for buckets below ``train_percent``, else ``'test'``."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(b < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(bucket: Column | str = "bucket", folds: int = 3) -> Column:
    """Cross-validation fold of a training row: its bucket modulo ``folds``."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return (b % folds).cast("int")
