"""Language identification by a small convolutional network over bytes.

Each byte has a learned vector; filters of several widths slide over a window
of text, each filter's largest response in the window is kept, and a softmax
layer turns these into languages.  The network is trained with NumPy on
windows of labelled documents and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import texts_of
from basketlens.session import ship_package

WINDOW = 128
WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 8
BYTE_VECTOR = 4
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint8)  # letters without case; all other ASCII signs alike
_FOLD[1:65] = 32
_FOLD[65:91] += 32
_FOLD[91:97] = _FOLD[123:128] = 32


class LanguageModel(NamedTuple):
    """Byte vectors, filters over the widest width, and the layer from responses to languages."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    layer: np.ndarray
    layer_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses at every position: (windows, positions, filters)."""
        width = max(WIDTHS)
        embedded = self.vectors[windows].reshape(len(windows), -1)
        spans = sliding_window_view(embedded, width * BYTE_VECTOR, axis=1)[:, ::BYTE_VECTOR]
        return (spans.reshape(-1, width * BYTE_VECTOR) @ self.filters).reshape(len(windows), -1, self.filters.shape[1])

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language for each window."""
        best = self.responses(windows)
        while (n := best.shape[1]) > 4:  # halving beats one reduction over short rows
            best = np.maximum(best[:, : (n + 1) // 2], best[:, n // 2 :])
        pooled = np.maximum(best.max(axis=1) + self.bias, 0)
        return _log_softmax(pooled @ self.layer + self.layer_bias)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit_language_model(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 1500, batch: int = 64, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train on byte windows (rows of ``WINDOW`` folded bytes, zero after the text) by Adam.

    Every step also cuts its windows at random lengths, so that short texts
    are learned too.
    """
    random = np.random.default_rng(seed)
    width, count = max(WIDTHS), len(WIDTHS) * FILTERS_PER_WIDTH
    used = np.repeat([np.repeat([i < w for i in range(width)], BYTE_VECTOR) for w in WIDTHS], FILTERS_PER_WIDTH, axis=0).T
    shapes = (256, BYTE_VECTOR), (width * BYTE_VECTOR, count), (count,), (count, len(languages)), (len(languages),)
    parts = [random.normal(0, 0.3 if len(shape) > 1 else 0, shape).astype(np.float32) for shape in shapes]
    parts[1] *= used
    parts[0][0] = 0
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1 if len(windows) else 1):
        chosen = random.integers(0, len(windows), batch)
        x = windows[chosen].copy()
        x[np.arange(WINDOW) >= random.integers(4, 2 * WINDOW, (batch, 1))] = 0
        model = LanguageModel(languages, *parts)
        response = model.responses(x)
        at = response.argmax(axis=1)
        pooled = np.take_along_axis(response, at[:, None], 1)[:, 0] + parts[2]
        active = np.maximum(pooled, 0)
        error = np.exp(_log_softmax(active @ parts[3] + parts[4]))
        error[np.arange(batch), labels[chosen]] -= 1
        error /= batch
        back = (error @ parts[3].T) * (pooled > 0)
        # Only the winning span of each filter carries a gradient.
        spans = x[np.arange(batch)[:, None, None], at[:, :, None] + np.arange(width)]
        inputs = parts[0][spans].reshape(batch, count, -1)
        by_byte = np.zeros_like(parts[0])
        np.add.at(by_byte, spans, (back[:, :, None] * parts[1].T).reshape(batch, count, width, BYTE_VECTOR))
        by_byte[0] = 0
        slopes = [by_byte, np.einsum("bf,bfk->kf", back, inputs) * used, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        for i, slope in enumerate(slopes):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.001 * (slope * slope - second[i])
            parts[i] = (parts[i] - rate * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, *parts)


def windows_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, text of each window, windows): whole texts cut into fixed lengths; each text has one at least."""
    for first, offsets, data in texts_of(column, 1 << 20):
        counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
        begins = np.concatenate([[0], np.cumsum(counts)])
        cells = np.zeros(begins[-1] * WINDOW, np.uint8)
        cells[np.arange(len(data)) + np.repeat(begins[:-1] * WINDOW - offsets[:-1], np.diff(offsets))] = _FOLD[data]
        yield first, np.repeat(np.arange(len(counts)), counts), cells.reshape(-1, WINDOW)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, object)
    for batch in batches:
        best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
        for first, text, windows in windows_of(batch.column(1)):
            total = np.zeros((text[-1] + 1, len(names)))
            filled = (windows != 0).sum(axis=1)
            for i in range(0, len(windows), 64):
                part = slice(i, i + 64)
                np.add.at(total, text[part], model.log_probabilities(windows[part]) * filled[part, None])
            mean = _log_softmax(total / np.maximum(np.bincount(text, filled), 1)[:, None])
            best[first : first + len(mean)] = mean.argmax(axis=1)
            score[first : first + len(mean)] = np.exp(mean.max(axis=1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score), batch.column(2)], ["id", "lang_pred", "score", "lettered"])


def _sample_windows(frames: Iterator[pd.DataFrame], per_text: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"]):
            cells = [w for _, _, windows in windows_of(pa.array([text])) for w in windows]
            chosen = np.random.default_rng(len(text)).permutation(len(cells))[:per_text]
            yield pd.DataFrame({"window": [cells[i].tobytes() for i in chosen], "label": label})


def training_windows(docs: DataFrame, text_column: str, lang_column: str, learn_from: Column, texts_per_language: int, windows_per_text: int = 2) -> pd.DataFrame:
    """A bounded sample of labelled windows: some of up to about ``texts_per_language`` distinct texts of each language."""
    usable = docs.filter(learn_from).select(F.col(text_column).alias("text"), F.col(lang_column).alias("label")).filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["label"]: row["count"] for row in usable.select(F.xxhash64("text"), "label").distinct().groupBy("label").count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts_per_language / n))]) if sizes else F.lit(None)
    if not sizes:
        return pd.DataFrame({"window": [], "label": []})
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # Copies are drawn together and count once.
    return usable.filter(draw < share[F.col("label")]).distinct().mapInPandas(lambda frames: _sample_windows(frames, windows_per_text), "window binary, label string").toPandas()


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", learn_from: Column | None = None, texts_per_language: int = 1000) -> DataFrame:
    """Return (id, lang_pred, score): the language of every whole text and its probability.

    Trains on windows of about ``texts_per_language`` texts of each language
    named in ``lang_column``, taken from rows that meet ``learn_from``.  A null
    text or one without any letter is ``und`` with score 0, and so is every
    text when no language is named at all.  Repeated rows and null ids stay;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = training_windows(docs, text_column, lang_column, F.lit(True) if learn_from is None else learn_from, texts_per_language).sort_values(["label", "window"])
    languages = sorted(sample["label"].unique()) or [UNDETERMINED]
    cells = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    labels = np.searchsorted(languages, sample["label"]) if len(sample) else np.zeros(0, np.int64)
    model = spark.sparkContext.broadcast(fit_language_model(cells, labels, languages))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    id_type = docs.schema[id_column].dataType.simpleString()
    found = texts.mapInArrow(lambda batches: _predict(batches, model.value), f"id {id_type}, lang_pred string, score double, lettered boolean")
    return found.select(
        F.col("id").alias(id_column),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered") & (F.col("lang_pred") != UNDETERMINED), F.col("score")).otherwise(0.0).alias("score"),
    )
