"""Segment and churn classifiers on MLlib.

Splits and cross-validation folds come from a hash of the customer id, so
they are repeatable on any cluster layout.  Label numbers are computed once
over all customers, before splitting, so a rare class absent from one fold
still has its number.  Every model is seeded.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.hashing import split_bucket, split_name

log = logging.getLogger("basketlens")

FAMILIES = ["RandomForest", "LogisticRegression", "DecisionTree"]

# Grid parameter names each family accepts, and the estimator parameter each maps to.
GRID_PARAMS = {
    "RandomForest": {"max_depth": "maxDepth", "num_trees": "numTrees"},
    "LogisticRegression": {"regParam": "regParam"},
    "DecisionTree": {"max_depth": "maxDepth"},
}
INTEGER_PARAMS = {"maxDepth", "numTrees"}


def with_split(df: DataFrame, key: str = "CustomerID", seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Add ``bucket`` (0..99) and ``split`` ('train' / 'test') from a hash of the key."""
    return df.withColumn("bucket", split_bucket(key, seed)).withColumn("split", split_name("bucket", train_percent))


def classifier(family: str, seed: int = 42, **params) -> object:
    """A configured estimator of one family reading ``vec`` and ``label``."""
    common = {"featuresCol": "vec", "labelCol": "label"}
    if family == "RandomForest":
        settings = {"numTrees": 20, "maxDepth": 5, "impurity": "gini", "maxBins": 32, "seed": seed}
        settings.update(params)
        return RandomForestClassifier(**common, **settings)
    if family == "LogisticRegression":
        settings = {"maxIter": 100, "regParam": 0.0, "family": "multinomial"}
        settings.update(params)
        return LogisticRegression(**common, **settings)
    if family == "DecisionTree":
        settings = {"maxDepth": 5, "impurity": "gini", "maxBins": 32, "seed": seed}
        settings.update(params)
        return DecisionTreeClassifier(**common, **settings)
    raise ValueError(f"unknown classifier family {family!r}")


def model_input(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the ``vec`` vector column MLlib reads."""
    return df.withColumn("vec", array_to_vector(F.col(features)))


def predictions(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Predicted label number and the probability of that class."""
    scored = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        *keep,
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        F.element_at(probs, F.col("prediction").cast("int") + 1).cast("double").alias("probability"),
    )


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label (null if none)."""
    return pred.agg(F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)).alias("accuracy"))


@dataclass
class Grid:
    """Search space per family, with the entries that were rejected."""

    families: dict[str, dict[str, list[float]]] = field(default_factory=dict)
    rejected: list[str] = field(default_factory=list)


def read_grid(grid_table: DataFrame) -> Grid:
    """Turn a (model, param, grid_values) table into a search space.

    Equal rows count once.  Family names must match
    exactly and parameters must be known to the family; anything else is
    reported and skipped.  Null values are dropped.
    """
    rows = grid_table.select("model", "param", "grid_values").distinct().collect()
    grid = Grid()
    for row in sorted(rows, key=lambda r: (str(r["model"]), str(r["param"]))):
        family, param = row["model"], row["param"]
        if family not in GRID_PARAMS:
            grid.rejected.append(f"unknown family {family!r} (parameter {param!r})")
            continue
        if param not in GRID_PARAMS[family]:
            grid.rejected.append(f"unknown parameter {param!r} for {family}")
            continue
        values = [float(v) for v in (row["grid_values"] or []) if v is not None]
        current = grid.families.setdefault(family, {}).setdefault(param, [])
        current.extend(v for v in values if v not in current)
    for message in grid.rejected:
        log.warning("tuning grid: %s", message)
    return grid


def settings_of(family: str, space: dict[str, list[float]]) -> list[dict[str, float]]:
    """All settings of a family's space in grid order (parameters by name)."""
    names = sorted(p for p, values in space.items() if values)
    if not names:
        return [{}]
    return [dict(zip(names, combo)) for combo in itertools.product(*[space[n] for n in names])]


def estimator_params(family: str, setting: dict[str, float]) -> dict:
    out = {}
    for name, value in setting.items():
        target = GRID_PARAMS[family][name]
        out[target] = int(value) if target in INTEGER_PARAMS else float(value)
    return out


def params_text(family: str, setting: dict[str, float]) -> str:
    """``name=value`` pairs sorted by name; whole numbers for integer parameters."""
    parts = []
    for name in sorted(setting):
        value = setting[name]
        shown = str(int(value)) if GRID_PARAMS[family][name] in INTEGER_PARAMS else repr(float(value))
        parts.append(f"{name}={shown}")
    return ", ".join(parts)


def without_summary(model):
    """A copy of a fitted model without its training summary.

    The summary holds the session; a model that keeps it cannot be shipped
    to executors inside a scoring task.
    """
    return model.copy()


def fit_family(train: DataFrame, family: str, setting: dict[str, float] | None = None, seed: int = 42):
    return without_summary(classifier(family, seed, **estimator_params(family, setting or {})).fit(train))


def churn_pipeline(feature_cols: list[str], seed: int = 42, trees: int = 20, depth: int = 5) -> Pipeline:
    """Assemble the given numeric columns and fit a seeded random forest."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="vec", handleInvalid="error")
    forest = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler, forest])


def positive_probability() -> Column:
    """Probability of class 1 from the ``probability`` vector (0 if the model saw one class)."""
    probs = vector_to_array(F.col("probability"))
    return F.when(F.size(probs) > 1, probs[1]).otherwise(F.lit(0.0)).cast("double")


def label_pipeline(customers: DataFrame, features: list[str], label_name: str = "Segment_Label") -> Callable[[Model], PipelineModel]:
    """What a classifier needs to name the label of customers with unscaled features.

    ``customers`` are those whose deviations scaled the classifier's input, with
    their label name and number.  The returned function puts a classifier
    between feature scaling and label names, as one model to save.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="vec", withMean=False, withStd=True)
    prepare = Pipeline(stages=[assembler, scaler]).fit(customers.select(*features))
    names = [row[label_name] for row in customers.select("label", label_name).distinct().orderBy("label").collect()]
    named = IndexToString(inputCol="prediction", outputCol="Predicted_Label", labels=names)
    return lambda model: PipelineModel(stages=[*prepare.stages, model, named])


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path
