"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import exp

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import row_key, row_values, stored, whole_row
from basketlens.session import ship_package

#: Repetitions are drawn in steps of at most this mean, whose sum is again Poisson.
STEP_MEAN = 16.0


def poisson_steps(mean: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... events until they reach 1 in double precision."""
    term = total = exp(-mean)
    steps, k = [total], 0
    while total < 1 - 1e-15 and k < 40 + 10 * mean:
        k += 1
        term *= mean / k
        total += term
        steps.append(total)
    return steps


def _with_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = (frame["rate"] // STEP_MEAN + 1).astype(int)
        yield frame.assign(parts=parts, steps=[poisson_steps(rate / n) for rate, n in zip(frame["rate"], parts)])


def repetition_rates(docs: DataFrame, source_column: str, weights: Mapping[str | None, float] | None, power: float, total: float | None) -> DataFrame:
    """Return (source, rate): how often each document of a source is to appear on average.

    A source's share of the mix is its entry in ``weights``, none for sources left out; without weights it
    is its number of documents to the given power.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], f"name {docs.schema[source_column].dataType.simpleString()}, weight double")
        weighted = sizes.join(given, sizes["source"].eqNullSafe(given["name"]), "left").select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sums = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    wanted = F.col("all_n") if total is None else F.lit(float(total))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * wanted / F.col("n")).otherwise(0.0)
    return weighted.crossJoin(F.broadcast(sums)).select("source", rate.alias("rate"))  # sums is one row


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", weights: Mapping[str | None, float] | None = None, power: float = 0.5, total: float | None = None, seed: int = 11, copy_column: str | None = "copy"
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in one global shuffled order.

    Each document appears a Poisson-distributed number of times whose mean is
    its source's target documents over its present ones.  The number is drawn
    by inverting the distribution at a hash of the id and ``seed``, so a rerun
    gives the same mix.  ``total`` is the number of documents to aim at, as many
    as there are by default.  Returns the columns of ``docs`` and ``copy_column`` (none if
    it is None), counting each document's appearances from 1.  Null is a source of its own; rows
    equal in id and source are repeated alike, and those without an id if all their values are equal.  A source that is missing in ``weights``
    is left out, and an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    source_type = docs.schema[source_column].dataType.simpleString()
    rates = repetition_rates(docs, source_column, weights, power, total).mapInPandas(_with_steps, f"source {source_type}, rate double, parts int, steps array<double>")
    # Stored, so that the planner knows how small it is; beyond Spark's limit the join is a shuffle whose hot keys are split.
    rates = stored(rates, "repetition-rates")
    rows = docs.select(whole_row(docs).alias("row"), row_key(*row_values(docs))[0].alias("content"), F.col(source_column).alias("own"))
    joined = rows.join(rates, F.col("own").eqNullSafe(F.col("source")))
    key = F.col("row")[id_column]

    def draw(part: Column) -> Column:
        """The smallest count whose cumulative probability reaches a uniform number made from the id."""
        drawn = F.when(key.isNull(), F.xxhash64(F.lit(seed), part, "content")).otherwise(F.xxhash64(F.lit(seed), part, key))
        chance = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(1 << 53)
        return F.size(F.filter("steps", lambda step: step < chance))

    drawn = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda times, part: times + draw(part))
    copies = joined.withColumn("times", drawn).filter("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    place = F.xxhash64(F.lit(seed + 1), "content", "copy")
    columns = [F.col("row")[c].alias(c) for c in docs.columns if copy_column is None or c.lower() != copy_column.lower()]
    counted = [] if copy_column is None else [F.col("copy").alias(copy_column)]
    return copies.withColumn("place", place).select("row", "copy", "place").repartition("place").sortWithinPartitions("place").select(*columns, *counted)
