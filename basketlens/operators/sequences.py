"""Products that customers buy one after another, with a limit on the time between.

Every customer is one row with the days on which they bought each product that is
common enough, so a sequence is followed inside one row and only its number of
customers is exchanged.  Sequences grow by one product at a time.  Only those
whose beginning and end are common are tried, since a rare part makes the whole
rare.  Common sequences are held by every task: their number follows from the
share asked for, not from the number of customers.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import ship_package, work_dir
from basketlens.sources.files import stage_table

#: A task hands on its counts when it holds so many.
COUNTS_HELD = 1_000_000


def _day_bits(days: list[list[int]], max_gap_days: int) -> list[int]:
    """Each product's days as bits of a number; longer pauses than the limit are cut to one day above it."""
    place, at, before = {}, 0, None
    for day in sorted({day for each in days for day in each}):
        at += min(day - before, max_gap_days + 1) if before is not None else 0
        place[day], before = at, day
    return [sum(1 << place[day] for day in each) for each in days]


def _days_after(ends: int, max_gap_days: int) -> int:
    """The days that follow a given one within the limit."""
    reached, width = ends << 1 if max_gap_days > 0 else 0, 1
    while width < max_gap_days:
        step = min(width, max_gap_days - width)
        reached, width = reached | reached << step, width + step
    return reached


def _count_shown(batches: Iterator[pa.RecordBatch], length: int, max_gap_days: int, followers: Broadcast) -> Iterator[pa.RecordBatch]:
    """Count the customers who show each sequence of ``length`` products that ``followers`` leads to."""

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([list(s) for s in counts], pa.list_(pa.int32())), pa.array(counts.values(), pa.int64())], ["sequence", "customers"])

    counts: dict[tuple[int, ...], int] = defaultdict(int)
    for batch in batches:
        for numbers, days in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = dict(zip(numbers, _day_bits(days, max_gap_days)))
            open_ = [((number,), ends) for number, ends in own.items()]
            while open_:
                sequence, ends = open_.pop()
                after = _days_after(ends, max_gap_days)
                for number in own.keys() & followers.value.get(sequence, ()):
                    if ends := after & own[number]:
                        if len(sequence) + 1 == length:
                            counts[*sequence, number] += 1
                        else:
                            open_.append(((*sequence, number), ends))
            if len(counts) >= COUNTS_HELD:
                yield counted()
                counts.clear()
    yield counted()


def common_sequences(bought: DataFrame, customers: int, max_gap_days: int = 30, min_share: float = 0.05, min_customers: int = 10) -> DataFrame:
    """Sequences of two or more products that enough of all ``customers`` show.

    ``bought`` has a row per CustomerID and StockCode with ``days``, the set of
    day numbers on which the one bought the other.  Returns products, customers, support.
    """
    spark = bought.sparkSession
    ship_package(spark)
    support = F.col("customers") / F.lit(float(max(customers, 1)))
    enough = (F.col("customers") >= min_customers) & (support >= min_share)

    common = bought.groupBy("StockCode").agg(F.count(F.lit(1)).alias("customers")).filter(enough)
    products = [row["StockCode"] for row in common.select("StockCode").orderBy("StockCode").collect()]
    numbered = spark.createDataFrame(list(enumerate(products)), T.StructType([T.StructField("number", T.IntegerType()), bought.schema["StockCode"]]))
    own = F.sort_array(F.collect_list(F.struct("number", "days"))).alias("own")
    histories = bought.join(F.broadcast(numbered), "StockCode").groupBy("CustomerID").agg(own).select("own.number", "own.days")
    histories = stage_table(histories, os.path.join(work_dir(spark, "sequences"), "histories"))

    found, length = [], 2
    followers = {(number,): set(range(len(products))) for number in range(len(products))}
    while True:
        shared = spark.sparkContext.broadcast(followers)
        shown = histories.mapInArrow(partial(_count_shown, length=length, max_gap_days=max_gap_days, followers=shared), "sequence array<int>, customers long")
        rows = shown.groupBy("sequence").agg(F.sum("customers").alias("customers")).filter(enough).collect()
        if not rows:
            break
        found += [([products[number] for number in row["sequence"]], row["customers"]) for row in rows]
        last = defaultdict(set)
        for *beginning, number in (row["sequence"] for row in rows):
            last[tuple(beginning)].add(number)
        # Beginnings lead to the sequences just found, and these to products that make their end a common sequence.
        followers = {s: after for s, after in followers.items() if len(s) < length - 1} | last
        followers |= {s: last[s[1:]] for s in (tuple(row["sequence"]) for row in rows) if s[1:] in last}
        length += 1
    result = spark.createDataFrame(found, T.StructType([T.StructField("products", T.ArrayType(bought.schema["StockCode"].dataType)), T.StructField("customers", T.LongType())]))
    return result.select("products", "customers", support.alias("support"))
