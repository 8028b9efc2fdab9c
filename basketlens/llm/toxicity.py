"""Toxicity severity by ordinal regression on sparse word features.

A cumulative-link model shares one weight per hashed word among all severity
thresholds: the chance that a text is worse than grade k is the logistic of
its weighted word counts less the k-th threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.labelled import labelled_sample
from basketlens.llm.words import mixed, words_of
from basketlens.session import ship_package

#: Words are hashed to this many bits.
FEATURE_BITS = 20
#: A word's first bytes are a feature of their own, for compounds and inflections.
STEM_BYTES = 6
#: Standard errors by which a feature's share among graded texts must differ from its share among clean ones.
TELLING = 5.0
#: ASCII signs and digits separate words here, so that marks around a word don't hide it.
NOT_LETTER = bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122))


class SeverityModel(NamedTuple):
    """Weight per hashed word, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, scores: np.ndarray) -> np.ndarray:
        """Probability that each text is worse than grade 0, 1, ..."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -500, 500)))


def word_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first text, number of texts, text, feature, value): a damped count of each text's words and word stems."""
    for words in words_of(texts, NOT_LETTER):
        long = words.end - words.start > STEM_BYTES
        stems = np.zeros(int(long.sum()), np.uint64)
        for i in range(STEM_BYTES):
            stems = stems << np.uint64(8) | words.data[words.start[long] + i]
        feature = (mixed(np.concatenate([words.hash, mixed(stems)])) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        distinct, count = np.unique(np.concatenate([words.text, words.text[long]]) << FEATURE_BITS | feature, return_counts=True)
        yield words.first, words.texts, distinct >> FEATURE_BITS, distinct & ((1 << FEATURE_BITS) - 1), np.log1p(count)


def telling_features(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """How many standard errors more often each feature occurs in toxic texts; 0 below ``TELLING`` either way."""
    size = 1 << FEATURE_BITS
    seen = [np.bincount(np.concatenate([rows[i][0] for i in np.flatnonzero(toxic == kind)] or [np.zeros(0, np.int64)]), minlength=size) for kind in (False, True)]
    n = [max(int((toxic == kind).sum()), 1) for kind in (False, True)]
    pooled = (seen[0] + seen[1] + 1) / (n[0] + n[1] + 2)
    apart = (seen[1] / n[1] - seen[0] / n[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n[0] + 1 / n[1]))
    return np.where((np.abs(apart) > TELLING) & (seen[0] + seen[1] > 3), apart, 0)


def graded(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, top: int) -> np.ndarray:
    """Severity grades for texts only marked toxic or not.

    A toxic text has grade 1 with up to one word that tells it from clean
    ones, and one more each time the number of such words doubles.
    """
    telling = telling_features(rows, toxic) > 0
    marks = np.array([np.expm1(value[telling[feature]]).sum() for feature, value in rows])
    return np.where(toxic, np.minimum(1 + np.log2(np.maximum(marks, 1) + 1e-9).astype(int), top), 0)


def fit_severity(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, top: int, rounds: int = 30, rate: float = 0.3, decay: float = 1e-4, seed: int = 3) -> SeverityModel:
    """Fit grades 0 to ``top`` by stochastic descent with a step size per feature (Adagrad).

    Only features that tell graded from clean texts get a weight.
    """
    telling = telling_features(rows, grades > 0) != 0
    rows = [(feature[telling[feature]], value[telling[feature]]) for feature, value in rows]
    worse = grades[:, None] > np.arange(top)
    share = (worse.sum(axis=0) + 0.5) / (len(rows) + 1)
    weights, thresholds = np.zeros(1 << FEATURE_BITS), np.log((1 - share) / share)
    steps, threshold_steps = np.full(1 << FEATURE_BITS, 1e-3), np.full(top, 1.0)
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            feature, value = rows[i]
            error = 1 / (1 + np.exp(np.clip(thresholds - weights[feature] @ value, -500, 500))) - worse[i]
            slope = error.sum() * value + decay * weights[feature]
            steps[feature] += slope * slope
            weights[feature] -= rate * slope / np.sqrt(steps[feature])
            threshold_steps += error * error
            thresholds = np.maximum.accumulate(thresholds + rate * error / np.sqrt(threshold_steps))
    return SeverityModel(weights, thresholds)


def _score(batches: Iterator[pa.RecordBatch], model: SeverityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        exceeds = np.tile(model.exceeds(np.zeros(1)), (batch.num_rows, 1))
        for first, count, text, feature, value in word_counts(batch.column(1)):
            exceeds[first : first + count] = model.exceeds(np.bincount(text, model.weights[feature] * value, count))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exceeds.sum(axis=1)), pa.array(exceeds[:, 0])], ["id", "severity", "toxic_probability"])


def toxicity_severity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", learn_from: Column | None = None, top: int = 3, max_rows: int = 12_000) -> DataFrame:
    """Return (id, severity, toxic_probability, toxic) for every document.

    ``severity`` is the expected grade from 0 (clean) to ``top``;
    ``toxic`` says whether a grade above 0 is likelier than not.  Learns from
    up to ``max_rows`` labelled documents, of which toxic ones fill a tenth where there are enough.  Labels above 1 are taken as grades;
    if there are only 0 and 1, toxic texts are graded by how many telling words
    they hold.  Without labels every text scores the same.  Null and empty
    texts score as texts without known words.  Repeated rows and null ids
    stay; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = labelled_sample(docs, labels, id_column, text_column, label_column, F.lit(True) if learn_from is None else learn_from, max_rows, word_counts)
    rows, marks = list(zip(sample["feature"], sample["value"])), sample["label"].to_numpy(dtype=np.int64)
    grades = np.clip(marks, 0, top) if len(marks) and marks.max() > 1 else graded(rows, marks == 1, top)
    model = spark.sparkContext.broadcast(fit_severity(rows, grades, top))
    id_type = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(lambda batches: _score(batches, model.value), f"id {id_type}, severity double, toxic_probability double")
    return scored.select(F.col("id").alias(id_column), "severity", "toxic_probability", (F.col("toxic_probability") > 0.5).alias("toxic"))
