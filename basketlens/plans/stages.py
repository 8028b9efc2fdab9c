"""The batch stages in order, with restart from the first unfinished stage.

Each stage reads the tables that earlier stages wrote, so the raw lines are
cleaned once.  It writes its outputs below ``<base>/<stage>`` and, once they are
complete, a one-row progress table at ``<base>/_progress/<stage>``.  A run
skips stages that already have a progress table and stops at the first
stage that raises; running again with the same ``base`` resumes there.
Progress lives on the same shared storage as the outputs, so a restart on
another machine sees it.
"""

from __future__ import annotations

import logging
import math
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.money import spend_total
from basketlens.operators.runs import append_run_log, metric_values, run_attributes
from basketlens.plans import customers, deliveries, forecasting, modeling
from basketlens.plans.cleaning import invoice_cleaning
from basketlens.plans.runs import training_log
from basketlens.session import path_exists, work_dir
from basketlens.sources.files import stage_table
from basketlens.sources.tables import read_table

log = logging.getLogger("basketlens")

Stage = tuple[str, Callable[[SparkSession, str, str], object]]


def _earlier(spark: SparkSession, out: str, *table: str) -> DataFrame:
    """A table that an earlier stage of the same run wrote."""
    return spark.read.parquet(os.path.join(os.path.dirname(out), *table))


def _features(spark: SparkSession, tables: str, out: str) -> object:
    return customers.customer_feature_build(spark, tables, out, clean=_earlier(spark, out, "invoice_cleaning"))


def _clusters(spark: SparkSession, tables: str, out: str) -> object:
    return modeling.customer_clustering(spark, tables, out, rfm=_earlier(spark, out, "customer_feature_build", "rfm_features"))


def _segments(spark: SparkSession, tables: str, out: str) -> object:
    clustered = _earlier(spark, out, "customer_clustering", "customer_segments")
    return modeling.segment_reporting(spark, tables, out, segments=clustered.drop("features"))


def _classifiers(spark: SparkSession, tables: str, out: str) -> object:
    return modeling.segment_classifier_training(spark, tables, out, rfm=_earlier(spark, out, "customer_feature_build", "rfm_features"))


def _churn(spark: SparkSession, tables: str, out: str) -> object:
    return modeling.churn_model_training(spark, tables, out, churn=_earlier(spark, out, "customer_feature_build", "churn_features"))


def _forecast(spark: SparkSession, tables: str, out: str) -> object:
    return forecasting.revenue_forecast(spark, tables, out, revenue=_earlier(spark, out, "customer_feature_build", "revenue_timeseries"))


# The metric by which each model's runs are compared.
MODEL_SCORES = {
    "RandomForest": "accuracy",
    "LogisticRegression": "accuracy",
    "DecisionTree": "accuracy",
    "Churn_Prediction": "auc",
    "Customer_Clustering_Final": "final_silhouette_score",
}

REPORTING_STAGES: list[Stage] = [
    ("invoice_cleaning", invoice_cleaning),
    ("customer_feature_build", _features),
    ("customer_clustering", _clusters),
    ("segment_reporting", _segments),
]

MODEL_STAGES: list[Stage] = [
    ("segment_classifier_training", _classifiers),
    ("churn_model_training", _churn),
    ("revenue_forecast", _forecast),
]

STAGES: list[Stage] = [("raw_delivery_ingest", deliveries.raw_delivery_ingest), *REPORTING_STAGES, *MODEL_STAGES]


def run_stages(spark: SparkSession, tables_dir: str, base: str, stages: list[Stage] = STAGES) -> DataFrame:
    """Run unfinished stages in order; return (stage, status, seconds) for this run."""
    report = []
    for name, stage in stages:
        marker = os.path.join(base, "_progress", name)
        if path_exists(spark, os.path.join(marker, "_SUCCESS")):
            report.append((name, "already done", 0.0))
            continue
        started = time.time()
        try:
            stage(spark, tables_dir, os.path.join(base, name))
        except Exception:
            log.exception("stage %s failed; later stages not run", name)
            raise
        seconds = round(time.time() - started, 3)
        spark.createDataFrame([(name, seconds)], "stage string, seconds double").coalesce(1).write.mode("overwrite").parquet(marker)
        log.info("stage %s done in %.1f s", name, seconds)
        report.append((name, "done", seconds))
    return spark.createDataFrame(report, "stage string, status string, seconds double")


def stage_run_with_restart(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Run all stages from ingest to forecast in a fresh (or given) folder."""
    return run_stages(spark, tables_dir, base or work_dir(spark, "stages"))


def training_run_record(spark: SparkSession, tables_dir: str, run_log: str | None = None) -> DataFrame:
    """Train every model once and append what each run logged to ``run_log``; return the new rows.

    By default all trainings on a cluster share one run log, which the
    dashboard reads.  Earlier rows of the run log stay.
    """
    base = work_dir(spark, "training")
    stages = [stage for stage in REPORTING_STAGES + MODEL_STAGES if stage[0] != "segment_reporting"]
    run_stages(spark, tables_dir, base, stages)
    logged = spark.read.parquet(*[os.path.join(base, name, "run_log") for name, _ in stages[2:]])
    append_run_log(logged, run_log or training_log(spark))
    return logged


def _scores(runs: DataFrame) -> DataFrame:
    """The finished runs of the main experiment with their model's score, if any: run_name, metric, run_id, start_time, score."""
    metric_of = F.create_map(*[F.lit(v) for pair in MODEL_SCORES.items() for v in pair])
    compared = F.col("run_name").isin(list(MODEL_SCORES)) & (F.col("experiment_id") == "0") & (F.col("status") == "FINISHED")
    attributes = run_attributes(runs).filter(compared).withColumn("metric", metric_of[F.col("run_name")])
    values = metric_values(runs, sorted(set(MODEL_SCORES.values()))).withColumnsRenamed({"key": "metric", "value": "score"})
    return attributes.join(values, ["run_id", "metric"], "left").select("run_name", "metric", "run_id", "start_time", "score")


def retraining_report(spark: SparkSession, tables_dir: str, run_log: str | None = None) -> DataFrame:
    """Train every model anew, add the runs to the log and compare each model's score with its earlier runs.

    A log that doesn't exist yet at ``run_log`` starts with the rows of the
    ``run_log`` table.  Models whose score fell are logged as warnings.
    """
    place = run_log or work_dir(spark, "retraining_log")
    if not path_exists(spark, place):
        append_run_log(read_table(spark, tables_dir, "run_log"), place)
    order = F.struct("start_time", "run_id")
    known = F.col("score").isNotNull() & ~F.isnan("score")
    earlier = _scores(spark.read.parquet(place)).filter(known).groupBy("run_name").agg(
        F.count(F.lit(1)).alias("earlier_runs"), F.max_by("run_id", order).alias("previous_run_id"), F.max_by("score", order).alias("previous_score"), F.max("score").alias("best_score")
    )
    earlier = stage_table(earlier, work_dir(spark, "earlier_scores"))  # before the new runs join the log
    new = _scores(training_run_record(spark, tables_dir, place)).select("run_name", "metric", F.col("run_id").alias("new_run_id"), F.col("score").alias("new_score"))
    compared = new.join(earlier, "run_name", "left").select(
        "run_name", "metric", "new_run_id", "new_score", F.coalesce("earlier_runs", F.lit(0)).cast("long").alias("earlier_runs"),
        "previous_run_id", "previous_score", "best_score", (F.col("new_score") - F.col("previous_score")).alias("change"),
    )
    report = stage_table(compared, work_dir(spark, "retraining_report"))
    for row in report.filter("change < 0").collect():  # one row per model at most
        log.warning("%s got worse: %s fell from %.4f to %.4f", row.run_name, row.metric, row.previous_score, row.new_score)
    return report


def stage_table_reconciliation(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Run the stages up to reporting and compare rows, customers and spend of the tables they wrote.

    Returns one row per written table: table_name, source_table, source_rows,
    rows_written, customers, spend.  Tables that should agree and don't are
    logged as warnings: spend of cleaned, rfm and weekly; customers of cleaned,
    rfm and churn; both of segments, labelled and summary.
    """
    base = base or work_dir(spark, "reconciliation")
    run_stages(spark, tables_dir, base, REPORTING_STAGES)
    each, monetary = F.count_distinct("CustomerID"), F.sum("Monetary")
    tables = {
        "cleaned": ("invoice_lines", "invoice_cleaning", each, spend_total()),
        "rfm": ("cleaned", "customer_feature_build/rfm_features", each, monetary),
        "churn": ("cleaned", "customer_feature_build/churn_features", each, F.lit(None)),
        "weekly": ("cleaned", "customer_feature_build/revenue_timeseries", F.lit(None), F.sum("Weekly_Revenue")),
        "segments": ("rfm", "customer_clustering/customer_segments", each, monetary),
        "labelled": ("segments", "segment_reporting/labeled_customers", each, monetary),
        "summary": ("segments", "segment_reporting/segment_summary", F.sum("Customer_Count"), F.sum(F.col("Avg_Monetary") * F.col("Customer_Count"))),
    }
    counted = {"invoice_lines": read_table(spark, tables_dir, "invoice_lines").count()}
    rows = []
    for name, (source, folder, customer_count, spend) in tables.items():
        written = spark.read.parquet(os.path.join(base, folder))
        found = written.agg(F.count(F.lit(1)), customer_count.cast("long"), F.coalesce(spend.cast("double"), F.lit(0.0)) if name != "churn" else F.lit(None).cast("double")).first()
        counted[name] = found[0]
        rows.append((name, source, counted[source], *found))
    result = {row[0]: row for row in rows}
    for column, what, groups in (
        (4, "customers", (("cleaned", "rfm", "churn"), ("segments", "labelled", "summary"))),
        (5, "spend", (("cleaned", "rfm", "weekly"), ("segments", "labelled", "summary"))),
    ):
        for first, *others in groups:
            for other in others:
                if not math.isclose(result[first][column] or 0, result[other][column] or 0, rel_tol=1e-9, abs_tol=1e-6):
                    log.warning("%s of %s and %s differ: %s, %s", what, first, other, result[first][column], result[other][column])
    return spark.createDataFrame(rows, "table_name string, source_table string, source_rows long, rows_written long, customers long, spend double")
