"""The run log as a table: one row per logged metric, parameter or tag.

Columns: run_id, experiment_id, run_name, start_time, end_time, status,
kind ('metric' / 'param' / 'tag'), key, step, value, text, logged_at.

Every "latest value" below is a ``max_by`` aggregate, which Spark combines
map-side, so a run that logged a large share of all rows does not pile up
in one task as it would under a window.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ranking import rank_descending

METRICS = ["accuracy", "auc", "final_silhouette_score", "WCSS", "silhouette_score"]
PARAMS = ["optimal_k", "model_type", "max_depth", "num_trees", "regParam"]

# Display names of model runs, matched without regard to case.
DISPLAY_NAMES = {
    "randomforest": "Random Forest",
    "logisticregression": "Logistic Regression",
    "decisiontree": "Decision Tree",
}

RUN_LOG_SCHEMA = (
    "run_id string, experiment_id string, run_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "status string, kind string, key string, step bigint, value double, text string, logged_at timestamp_ntz"
)


def _latest_metric_order() -> Column:
    """Ordering of metric rows: highest step, then latest logged_at, then larger value."""
    return F.struct("step", "logged_at", "value")


def metric_values(log: DataFrame, keys: list[str] | None = None, per_step: bool = False) -> DataFrame:
    """The chosen value per run and metric key (per step too when ``per_step``)."""
    metrics = log.filter(F.col("kind") == "metric")
    if keys is not None:
        metrics = metrics.filter(F.col("key").isin(keys))
    group = ["run_id", "key"] + (["step"] if per_step else [])
    order = F.struct("logged_at", "value") if per_step else _latest_metric_order()
    return metrics.groupBy(*group).agg(F.max_by("value", order).alias("value"))


def param_values(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The text of the latest logged row per run and parameter key."""
    params = log.filter(F.col("kind") == "param")
    if keys is not None:
        params = params.filter(F.col("key").isin(keys))
    return params.groupBy("run_id", "key").agg(F.max_by("text", F.struct("logged_at", "text")).alias("text"))


def run_attributes(log: DataFrame) -> DataFrame:
    """Name, status, times and experiment per run, all from the run's latest row."""
    attributes = F.struct("run_name", "status", "start_time", "end_time", "experiment_id")
    return log.groupBy("run_id").agg(F.max_by(attributes, F.struct("logged_at", "start_time", "status", "run_name")).alias("_a")).select("run_id", "_a.*")


def runs_wide(log: DataFrame, metrics: list[str] = METRICS, params: list[str] = PARAMS) -> DataFrame:
    """One row per run with its latest value of each known metric and parameter."""
    m = metric_values(log, metrics).groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in metrics]
    )
    p = param_values(log, params).groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("text"))).alias(k) for k in params]
    )
    return run_attributes(log).join(m, "run_id", "left").join(p, "run_id", "left").select(
        "run_id", "run_name", "status", "start_time", *metrics, *params
    )


def latest_runs(log: DataFrame) -> DataFrame:
    """Per run name (compared exactly): the run with the latest start, ties by larger id."""
    named = log.filter(F.col("run_name").isNotNull())
    best = named.groupBy("run_name").agg(
        F.max_by(F.struct("run_id", "start_time", "status"), F.struct("start_time", "run_id")).alias("_r")
    )
    return best.select("run_name", "_r.run_id", "_r.start_time", "_r.status")


def metric_curve(log: DataFrame, run_ids: DataFrame, x_key: str = "WCSS", y_key: str = "silhouette_score") -> DataFrame:
    """Per run and step: the x metric and the y metric at the same step (paired by step)."""
    chosen = metric_values(log.join(run_ids.select("run_id"), "run_id"), [x_key, y_key], per_step=True)
    x = chosen.filter(F.col("key") == x_key).select("run_id", "step", F.col("value").alias(x_key))
    y = chosen.filter(F.col("key") == y_key).select("run_id", "step", F.col("value").alias(y_key))
    return x.join(y, ["run_id", "step"], "left")


def display_name(name: Column) -> Column:
    """Readable model names for known run names, compared without regard to case."""
    lowered = F.lower(name)
    out = name
    for raw, shown in DISPLAY_NAMES.items():
        out = F.when(lowered == raw, F.lit(shown)).otherwise(out)
    return out


def leaderboard(log: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Runs that have the metric, with readable names, ranked by score (1 = best)."""
    values = metric_values(log, [metric]).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    runs = run_attributes(log).select("run_id", "run_name")
    named = values.join(runs, "run_id").select(
        "run_id",
        display_name(F.coalesce(F.col("run_name"), F.col("run_id"))).alias("Model_Label"),
        F.col("value").alias("Score"),
    )
    return rank_descending(named, "Score").select("run_id", "Model_Label", "Score", "rank")


def metrics_long(
    results: DataFrame,
    run_name: str,
    metric_cols: list[str] = (),
    step_col: str | None = None,
    params: dict[str, object] | None = None,
    run_id: str | None = None,
    experiment_id: str = "0",
    status: str = "FINISHED",
    started: dt.datetime | None = None,
) -> DataFrame:
    """Turn a result table into run-log rows: one metric row per value, one row per param.

    ``step_col`` names the column that gives each row's step (the k of a
    sweep, say); without it every metric is logged at step 0.  ``started`` is
    when the run began, by default now.
    """
    spark = results.sparkSession
    rid = run_id or uuid.uuid4().hex
    now = dt.datetime.now()
    step = F.col(step_col).cast("long") if step_col else F.lit(0).cast("long")
    frames = []
    if metric_cols:
        stacked = results.select(step.alias("step"), *[F.col(c).cast("double").alias(c) for c in metric_cols]).unpivot(
            "step", list(metric_cols), "key", "value"
        )
        frames.append(stacked.select(F.lit("metric").alias("kind"), "key", "step", "value", F.lit(None).cast("string").alias("text")))
    if params:
        rows = [("param", k, 0, None, str(v)) for k, v in params.items()]
        frames.append(spark.createDataFrame(rows, "kind string, key string, step bigint, value double, text string"))
    if not frames:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    body = frames[0]
    for f in frames[1:]:
        body = body.unionByName(f)
    return body.select(
        F.lit(rid).alias("run_id"),
        F.lit(experiment_id).alias("experiment_id"),
        F.lit(run_name).alias("run_name"),
        F.lit(started or now).cast("timestamp_ntz").alias("start_time"),
        F.lit(now).cast("timestamp_ntz").alias("end_time"),
        F.lit(status).alias("status"),
        "kind",
        "key",
        "step",
        "value",
        "text",
        F.lit(now).cast("timestamp_ntz").alias("logged_at"),
    )


def run_results(log: DataFrame) -> DataFrame:
    """One row per run and step: the run's attributes, and maps of its ``metrics`` there and of its ``params``.

    A value that was logged again counts once, with its latest value.  A run without metrics has a row at step 0.
    """
    entries = F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "value"))))
    metrics = metric_values(log, per_step=True).groupBy("run_id", "step").agg(entries.alias("metrics"))
    params = param_values(log).withColumnRenamed("text", "value").groupBy("run_id").agg(entries.alias("params"))
    ended = log.groupBy("run_id").agg(F.max("logged_at").alias("logged_at"))
    runs = run_attributes(log).join(ended, "run_id").join(params, "run_id", "left").join(metrics, "run_id", "left")
    return runs.withColumn("step", F.coalesce("step", F.lit(0).cast("long")))


def results_long(results: DataFrame) -> DataFrame:
    """Turn a table of results, as ``run_results`` gives it, into run-log rows: one per metric and step, one per run and parameter."""
    attributes = ["run_id", "experiment_id", "run_name", "start_time", "end_time", "status"]
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    metrics = results.select(*attributes, F.lit("metric").alias("kind"), "step", "logged_at", F.explode("metrics").alias("key", "value")).withColumn("text", text)
    once = results.groupBy("run_id").agg(F.min_by(F.struct(*attributes[1:], "logged_at", "params"), "step").alias("_r")).select("run_id", "_r.*")
    params = once.select(*attributes, F.lit("param").alias("kind"), F.lit(0).cast("long").alias("step"), "logged_at", F.explode("params").alias("key", "text")).withColumn("value", number)
    return metrics.unionByName(params).select(*attributes, "kind", "key", "step", "value", "text", "logged_at")


def append_run_log(rows: DataFrame, path: str) -> None:
    """Append run-log rows to the Parquet run log at ``path``."""
    rows.write.mode("append").parquet(path)
