"""Document quality by a support vector machine on naive Bayes scaled n-grams.

Binary n-gram indicators are scaled by the log ratio of the n-gram's counts
in good and bad documents; a linear hinge-loss model on them is then fitted by
dual coordinate descent.  The n-grams run over words and over word shapes
(letter case, trailing marks, repetition of a recent word), so that layout
junk counts whatever its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.labelled import labelled_sample
from basketlens.llm.tables import whole_row
from basketlens.llm.words import mixed, words_of
from basketlens.session import ship_package

#: N-grams are hashed to this many bits.
FEATURE_BITS = 18
SHAPE_GRAM = 3


class QualityModel(NamedTuple):
    """Weight per hashed n-gram, and slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        """Weighted sum of each text's indicators, scaled to unit length."""
        size = np.bincount(text, minlength=texts)
        return np.bincount(text, weights=self.weights[feature], minlength=texts) / np.sqrt(np.maximum(size, 1))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


_KIND = np.zeros(256, np.uint64)  # 0 sign, 1 lower case or beyond ASCII, 2 upper case, 3 digit
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


def indicators(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first text, number of texts, text, feature): the distinct hashed n-grams of each text."""
    for words in words_of(texts, lower=False):
        n = len(words.hash)
        first, last = words.data[words.start], words.data[words.end - 1]
        second = words.data[np.minimum(words.start + 1, words.end - 1)]
        shape = _KIND[first] * np.uint64(4) + _KIND[second]
        mark = np.where(_KIND[last] == 0, last, 0).astype(np.uint64)
        repeat = np.zeros(n, np.uint64)
        repeat[1:] = words.hash[1:] == words.hash[:-1]
        shapes = words._replace(hash=mixed((shape * np.uint64(256) + mark) * np.uint64(2) + repeat))
        codes, owners = [words.hash], [words.text]
        for k in range(1, SHAPE_GRAM + 1):
            grams, whole = shapes.grams(k)
            codes.append(grams[whole] + np.uint64(k))
            owners.append(words.text[: len(grams)][whole])
        feature = (mixed(np.concatenate(codes)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        distinct = np.unique(np.concatenate(owners) << FEATURE_BITS | feature)
        yield words.first, words.texts, distinct >> FEATURE_BITS, distinct & ((1 << FEATURE_BITS) - 1)


def dual_coordinate_descent(examples: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Weights of the linear support vector machine with hinge loss, one dual variable at a time."""
    weights, alpha = np.zeros(size), np.zeros(len(examples))
    norms = [max(float(v @ v), 1e-12) for _, v in examples]
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in random.permutation(len(examples)):
            index, value = examples[i]
            step = min(max(alpha[i] - (signs[i] * (weights[index] @ value) - 1) / norms[i], 0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[index] += step * signs[i] * value
    return weights


def fit_quality(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, smoothing: float = 1.0) -> QualityModel:
    """Fit on the indicators of texts marked good (true) or not; a fifth of them calibrates the probabilities.

    With fewer than two kinds of label the model gives every text the
    smoothed share of good ones.
    """
    size = 1 << FEATURE_BITS
    share = (good.sum() + 1) / (len(good) + 2)
    constant = QualityModel(np.zeros(size), 1.0, float(np.log(share / (1 - share))))
    spare = np.arange(len(good)) % 5 == 0
    if len(set(good[~spare].tolist())) < 2:
        return constant
    ratio = np.zeros(size)
    for kind, sign in ((True, 1), (False, -1)):
        counts = smoothing + np.bincount(np.concatenate([rows[i] for i in np.flatnonzero((good == kind) & ~spare)]), minlength=size)
        ratio += sign * np.log(counts / counts.sum())
    signs = np.where(good, 1.0, -1.0)
    fitted = np.flatnonzero(~spare)
    examples = [(rows[i], ratio[rows[i]] / np.sqrt(max(len(rows[i]), 1))) for i in fitted]
    weights = ratio * dual_coordinate_descent(examples, signs[fitted], size, cost)
    model = QualityModel(weights, 1.0, 0.0)
    held = np.array([model.weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in np.flatnonzero(spare)])
    return model._replace(**_calibrated(held, good[spare]))


def _calibrated(margins: np.ndarray, good: np.ndarray) -> dict[str, float]:
    """Slope and offset of a logistic curve through smoothed labels (Platt's method), by Newton steps."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    point = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ point, -500, 500)))
        slope = x.T @ (p - target) + 1e-3 * (point - [1, 0])
        point = point - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
    return {"slope": float(max(point[0], 1e-3)), "offset": float(point[1])}


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.full(batch.num_rows, model.probabilities(np.zeros(1))[0])
        for first, count, text, feature in indicators(batch.column(1)):
            scores[first : first + count] = model.probabilities(model.margins(text, feature, count))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "score"])


def quality_model(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str = "quality", learn_from: Column | None = None, max_rows: int = 8000) -> Broadcast:
    """Fit on up to ``max_rows`` documents labelled 0 or 1 whose id meets the condition ``learn_from``."""
    ship_package(docs.sparkSession)
    allowed = F.lit(True) if learn_from is None else learn_from
    sample = labelled_sample(docs, labels, id_column, text_column, label_column, allowed, max_rows, indicators)
    return docs.sparkSession.sparkContext.broadcast(fit_quality(sample["feature"].tolist(), sample["label"].to_numpy() == 1))


def _scored(docs: DataFrame, row: Column, row_type: T.DataType, text_column: str, model: Broadcast) -> DataFrame:
    """Return (row, score) for every document."""
    return docs.select(row.alias("row"), F.col(text_column).alias("text")).mapInArrow(lambda batches: _score(batches, model.value), T.StructType().add("row", row_type).add("score", "double"))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings: Column | int | str) -> DataFrame:
    """Return (id, score): for every document the probability that it is of good quality.

    ``settings`` are those of ``quality_model``.  Only whole texts are read for
    a score.  A null, empty or blank text scores as the model's offset, and
    without any usable label all documents score the same.  Repeated rows and
    null ids stay; other columns are ignored.
    """
    model = quality_model(docs, labels, id_column, text_column, **settings)
    scored = _scored(docs, F.col(id_column), docs.schema[id_column].dataType, text_column, model)
    return scored.select(F.col("row").alias(id_column), "score")


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.7, **settings: Column | int | str) -> DataFrame:
    """Keep the documents whose quality score reaches ``threshold``, with all their columns."""
    model = quality_model(docs, labels, id_column, text_column, **settings)
    scored = _scored(docs, whole_row(docs), docs.schema, text_column, model)
    return scored.filter(F.col("score") >= threshold).select(*[F.col("row")[c].alias(c) for c in docs.columns])
