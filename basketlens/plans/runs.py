"""Reports over the run log: runs side by side, newest runs, cost curves, leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import runs as rl
from basketlens.operators.clustering import elbow_point
from basketlens.session import lasting_dir, path_exists
from basketlens.sources.tables import read_table

CLUSTERING_RUN = "Customer_Clustering"

# Latest metric value per run and key: highest step, latest log time, larger value (DuckDB).
LATEST_METRIC_CTE_SQL = """m AS (
  SELECT run_id, key, value, row_number() OVER (
    PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value DESC NULLS LAST) AS rn
  FROM run_log WHERE kind = 'metric'
)"""

# The latest row of each run, for its name, status and times (DuckDB).
RUN_ATTRIBUTES_CTE_SQL = """a AS (
  SELECT run_id, experiment_id, run_name, start_time, end_time, status, logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC NULLS LAST, start_time DESC NULLS LAST, status DESC NULLS LAST, run_name DESC NULLS LAST) AS rn FROM run_log
  ) r WHERE rn = 1
)"""

RUNS_WIDE_SQL = f"""
WITH {LATEST_METRIC_CTE_SQL},
p AS (
  SELECT run_id, key, text, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, text DESC NULLS LAST) AS rn
  FROM run_log WHERE kind = 'param'
),
{RUN_ATTRIBUTES_CTE_SQL},
mw AS (
  SELECT run_id,
         max(value) FILTER (WHERE key = 'accuracy') AS accuracy,
         max(value) FILTER (WHERE key = 'auc') AS auc,
         max(value) FILTER (WHERE key = 'final_silhouette_score') AS final_silhouette_score,
         max(value) FILTER (WHERE key = 'WCSS') AS WCSS,
         max(value) FILTER (WHERE key = 'silhouette_score') AS silhouette_score
  FROM m WHERE rn = 1 GROUP BY run_id
),
pw AS (
  SELECT run_id,
         max(text) FILTER (WHERE key = 'optimal_k') AS optimal_k,
         max(text) FILTER (WHERE key = 'model_type') AS model_type,
         max(text) FILTER (WHERE key = 'max_depth') AS max_depth,
         max(text) FILTER (WHERE key = 'num_trees') AS num_trees,
         max(text) FILTER (WHERE key = 'regParam') AS regParam
  FROM p WHERE rn = 1 GROUP BY run_id
)
SELECT a.run_id, a.run_name, a.status, a.start_time, accuracy, auc, final_silhouette_score, WCSS, silhouette_score,
       optimal_k, model_type, max_depth, num_trees, regParam
FROM a LEFT JOIN mw USING (run_id) LEFT JOIN pw USING (run_id)"""

LATEST_RUN_CTE_SQL = """lr AS (
  SELECT run_name, run_id, start_time, status FROM (
    SELECT run_name, run_id, start_time, status,
           row_number() OVER (PARTITION BY run_name ORDER BY start_time DESC, run_id DESC) AS rn
    FROM (SELECT DISTINCT run_name, run_id, start_time, status FROM run_log WHERE run_name IS NOT NULL) d
  ) r WHERE rn = 1
)"""

LATEST_RUN_PER_NAME_SQL = f"WITH {LATEST_RUN_CTE_SQL} SELECT * FROM lr"

ELBOW_METRIC_CURVE_SQL = f"""
WITH {LATEST_RUN_CTE_SQL},
v AS (
  SELECT key, step, value, row_number() OVER (PARTITION BY key, step ORDER BY logged_at DESC, value DESC NULLS LAST) AS rn
  FROM run_log
  WHERE run_id = (SELECT run_id FROM lr WHERE run_name = 'Customer_Clustering') AND kind = 'metric'
    AND key IN ('WCSS', 'silhouette_score')
)
SELECT w.step AS k, w.value AS WCSS, s.value AS Silhouette
FROM (SELECT * FROM v WHERE key = 'WCSS' AND rn = 1) w
LEFT JOIN (SELECT * FROM v WHERE key = 'silhouette_score' AND rn = 1) s USING (step)"""

MODEL_LEADERBOARD_SQL = f"""
WITH {LATEST_METRIC_CTE_SQL},
v AS (SELECT run_id, value FROM m WHERE rn = 1 AND key = 'accuracy' AND value IS NOT NULL AND NOT isnan(value)),
{RUN_ATTRIBUTES_CTE_SQL}
SELECT run_id,
       CASE lower(coalesce(run_name, run_id)) WHEN 'randomforest' THEN 'Random Forest'
            WHEN 'logisticregression' THEN 'Logistic Regression' WHEN 'decisiontree' THEN 'Decision Tree'
            ELSE coalesce(run_name, run_id) END AS Model_Label,
       value AS Score,
       CAST(rank() OVER (ORDER BY value DESC) AS INTEGER) AS rank
FROM v JOIN a USING (run_id)"""

ELBOW_CHOICE_SQL = """
WITH w AS (
  SELECT run_id, step, value, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, value DESC) AS rn
  FROM run_log
  WHERE run_name = 'Customer_Clustering' AND kind = 'metric' AND key = 'WCSS' AND value IS NOT NULL AND NOT isnan(value)
),
p AS (SELECT run_id, step, value FROM w WHERE rn = 1),
e AS (
  SELECT run_id, min(step) AS k0, max(step) AS k1, arg_min(value, step) AS c0, arg_max(value, step) AS c1
  FROM p GROUP BY run_id HAVING count(*) >= 3
),
d AS (
  SELECT p.run_id, p.step,
         abs((k1 - k0) * (value - c0) - (c1 - c0) * (step - k0)) / sqrt((k1 - k0) * (k1 - k0) + (c1 - c0) * (c1 - c0)) AS distance
  FROM p JOIN e USING (run_id)
)
SELECT run_id, step AS k, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY distance DESC, step ASC) AS rn FROM d
) r WHERE rn = 1"""


# Every logged value once, the latest (DuckDB).
RUN_METRICS_LONG_SQL = f"""
WITH v AS (
  SELECT run_id, kind, key, step, value, text,
         row_number() OVER (PARTITION BY run_id, kind, key, CASE WHEN kind = 'metric' THEN step END ORDER BY logged_at DESC, value DESC NULLS LAST, text DESC NULLS LAST) AS rn
  FROM run_log WHERE kind IN ('metric', 'param')
),
{RUN_ATTRIBUTES_CTE_SQL}
SELECT run_id, experiment_id, run_name, start_time, end_time, status, kind, key, CASE WHEN kind = 'metric' THEN step ELSE 0 END AS step,
       CASE WHEN kind = 'metric' THEN value END AS value, CASE WHEN kind = 'param' THEN text END AS text, logged_at
FROM v JOIN a USING (run_id) WHERE rn = 1"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def training_log(spark: SparkSession) -> str:
    """Path of the run log that all trainings on this cluster append to."""
    return lasting_dir(spark, "run_log")


def every_run(spark: SparkSession, tables_dir: str, run_log: str | None = None) -> DataFrame:
    """The ``run_log`` table together with what trainings have appended to ``run_log`` (by default the cluster's own) so far."""
    log, path = _log(spark, tables_dir), run_log or training_log(spark)
    return log.unionByName(spark.read.schema(rl.RUN_LOG_SCHEMA).parquet(path)) if path_exists(spark, path) else log


def runs_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with the latest value of each known metric and parameter."""
    return rl.runs_wide(_log(spark, tables_dir))


def latest_run_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run of each run name."""
    return rl.latest_runs(_log(spark, tables_dir))


def elbow_metric_curve(spark: SparkSession, tables_dir: str, run_name: str = CLUSTERING_RUN) -> DataFrame:
    """WCSS and silhouette per k of the newest clustering sweep, paired by step."""
    return newest_curve(_log(spark, tables_dir), run_name)


def newest_curve(log: DataFrame, run_name: str = CLUSTERING_RUN) -> DataFrame:
    """(k, WCSS, Silhouette) of a log's newest run of that name."""
    newest = rl.latest_runs(log).filter(F.col("run_name") == run_name).select("run_id")
    curve = rl.metric_curve(log, newest)
    return curve.select(F.col("step").alias("k"), "WCSS", F.col("silhouette_score").alias("Silhouette"))


def model_leaderboard(spark: SparkSession, tables_dir: str, metric: str = "accuracy") -> DataFrame:
    """Runs ranked by a metric, with readable model names."""
    return rl.leaderboard(_log(spark, tables_dir), metric)


def clustering_curves(log: DataFrame, run_name: str = CLUSTERING_RUN) -> DataFrame:
    """Per clustering run and step: the latest finite WCSS."""
    wcss = log.filter(
        (F.col("run_name") == run_name) & (F.col("kind") == "metric") & (F.col("key") == "WCSS")
        & F.col("value").isNotNull() & ~F.isnan("value")
    )
    return rl.metric_values(wcss, per_step=True).select("run_id", "step", F.col("value").alias("WCSS"))


def elbow_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elbow k of every logged clustering sweep."""
    curves = clustering_curves(_log(spark, tables_dir))
    return elbow_point(curves, ["run_id"], "step", "WCSS").select("run_id", F.col("k").cast("long").alias("k"), "distance")


def run_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's metrics per step and its parameters as log rows, each value once and up to date."""
    return rl.results_long(rl.run_results(_log(spark, tables_dir)))
