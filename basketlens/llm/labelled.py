"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of a sample, at least this share is left to either kind of label, so that a rare kind is learned too.
RARE_SHARE = 0.1


def _extract(batches: Iterator[pa.RecordBatch], features: Callable[[pa.Array], Iterator[tuple]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, count, text, feature, *value in features(batch.column(0)):
            ends = pa.array(np.searchsorted(text, np.arange(count + 1)), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32()))
            values = pa.ListArray.from_arrays(ends, pa.array(value[0], pa.float32())) if value else pa.nulls(count, pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*[c.slice(first, count) for c in batch.columns[1:]], lists, values], ["place", "text_hash", "label", "feature", "value"])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, allowed: Column, max_rows: int, features: Callable[[pa.Array], Iterator[tuple]]
) -> pd.DataFrame:
    """Label, features and values of up to ``max_rows`` labelled documents, drawn and ordered by a hash of the id.

    The order is the same on any layout of the tables, so that a fit on the
    sample is, too.  Labels above 0 and others are drawn in proportion, but a
    rare kind fills up to ``RARE_SHARE`` of the sample.

    Tasks read the whole texts; only their numbered features come back.
    ``features`` yields (first text, number of texts, text, feature) for runs of
    texts, ordered by text, and may add an array of values.

    ``allowed`` is a condition on the id column that a row must meet.  Rows
    with a null id or label take no part.  A document labelled twice with
    different values gives one row per value.
    """
    usable = (
        labels.filter(allowed & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"))
        .distinct()
    )
    share = usable.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0] or 0.0
    above = round(max_rows * min(max(share, RARE_SHARE), 1 - RARE_SHARE))
    kinds = [usable.filter(kind).orderBy(F.xxhash64("id"), "id", "label").limit(rows) for kind, rows in ((F.col("label") > 0, above), (F.col("label") <= 0, max_rows - above))]
    # At most max_rows short rows: safe to broadcast.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(kinds[0].union(kinds[1])), "id")
    found = texts.select("text", F.xxhash64("id").alias("place"), F.xxhash64("text").alias("text_hash"), "label").mapInArrow(
        partial(_extract, features=features), "place long, text_hash long, label long, feature array<int>, value array<float>"
    )
    return found.toArrow().to_pandas().sort_values(["place", "label", "text_hash"], ignore_index=True)[["label", "feature", "value"]]
