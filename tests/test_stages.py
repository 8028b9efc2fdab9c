"""Stage runs stop at the first failure and resume from the first unfinished stage."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from basketlens.operators.runs import append_run_log, metrics_long
from basketlens.plans import stages as st
from basketlens.plans.dashboard import dashboard_extract
from basketlens.plans.runs import every_run, training_log
from basketlens.plans.stages import run_stages
from pyspark.sql import functions as F


def test_resume_after_a_failure(spark, scratch):
    calls = []
    broken = {"fail": True}

    def writer(name):
        def stage(spark, tables, out):
            calls.append(name)
            if name == "second" and broken["fail"]:
                raise RuntimeError("made-up failure for the test")
            spark.range(3).write.mode("overwrite").parquet(out)

        return name, stage

    stages = [writer("first"), writer("second"), writer("third")]
    with pytest.raises(RuntimeError):
        run_stages(spark, "unused", scratch, stages)
    assert calls == ["first", "second"]
    broken["fail"] = False
    report = {r.stage: r.status for r in run_stages(spark, "unused", scratch, stages).collect()}
    assert report == {"first": "already done", "second": "done", "third": "done"}
    assert calls == ["first", "second", "second", "third"]
    assert os.path.isdir(os.path.join(scratch, "third"))


def test_tables_of_the_stages_reconcile(spark, small, scratch, caplog):
    rows = {r.table_name: r for r in st.stage_table_reconciliation(spark, small, scratch).collect()}
    assert list(rows) == ["cleaned", "rfm", "churn", "weekly", "segments", "labelled", "summary"]
    assert rows["cleaned"].spend == pytest.approx(rows["rfm"].spend) == pytest.approx(rows["weekly"].spend)
    assert rows["cleaned"].customers == rows["rfm"].rows_written == rows["churn"].rows_written
    assert rows["segments"].customers == rows["labelled"].customers == rows["summary"].customers
    assert "differ" not in caplog.text
    assert {r.status for r in run_stages(spark, small, scratch, st.REPORTING_STAGES).collect()} == {"already done"}


def test_training_runs_join_the_earlier_ones(spark, small, scratch):
    log = os.path.join(scratch, "run_log")
    rows = st.training_run_record(spark, small, log)
    append_run_log(rows.limit(1), log)  # stands for a later run
    assert spark.read.parquet(log).count() == rows.count() + 1
    logged = {(r.run_name, r.key): r for r in rows.collect()}
    assert {name for name, _ in logged} == {"Customer_Clustering", "Customer_Clustering_Final", "RandomForest", "LogisticRegression", "DecisionTree", "Churn_Prediction", "Revenue_Forecast"}
    assert rows.filter(F.col("run_name") == "Customer_Clustering").count() == 18
    assert 2 <= int(logged["Customer_Clustering_Final", "optimal_k"].text) <= 10
    assert rows.filter("start_time > logged_at or logged_at > end_time").isEmpty()
    assert rows.select("run_id").distinct().count() == rows.select("run_id", "start_time", "end_time").distinct().count() == 7

    panels = dashboard_extract(spark, small, log).collect()
    shown = {name: {r.key: json.loads(r.payload) for r in panels if r.panel == name} for name in {r.panel for r in panels}}
    earlier = spark.read.parquet(f"{small}/run_log.parquet").select("run_id").distinct().count()
    assert len(shown["runs"]) == earlier + 7
    forest = logged["RandomForest", "accuracy"]
    assert shown["leaderboard"][forest.run_id]["Score"] == forest.value
    sweep = {str(r.step): r.value for r in rows.filter("run_name = 'Customer_Clustering' and key = 'WCSS'").collect()}
    assert {k: row["WCSS"] for k, row in shown["elbow_curve"].items()} == sweep
    assert shown["segment_profiles"] and shown["forecast"]


def test_trainings_share_one_run_log(spark, small):
    row = spark.read.parquet(f"{small}/run_log.parquet").limit(1)
    before = every_run(spark, small).count()
    append_run_log(row, training_log(spark))
    append_run_log(row, training_log(spark))
    assert every_run(spark, small).count() == before + 2


def test_retraining_compares_with_earlier_runs(spark, small, scratch, monkeypatch, caplog):
    scores = {"RandomForest": ("accuracy", 0.5), "Churn_Prediction": ("auc", 2.0), "DecisionTree": ("accuracy", None)}

    def train(spark, tables, place):
        """Stands for a training; its scores are made up for the test."""
        runs = [metrics_long(spark.createDataFrame([(value,)], f"{metric} double"), name, [metric]) for name, (metric, value) in scores.items()]
        rows = spark.createDataFrame(runs[0].union(runs[1]).union(runs[2]).collect(), runs[0].schema)
        append_run_log(rows, place)
        return rows

    monkeypatch.setattr(st, "training_run_record", train)
    place = os.path.join(scratch, "run_log")
    first = {r.run_name: r for r in st.retraining_report(spark, small, place).collect()}
    runs = defaultdict(dict)
    for r in spark.read.parquet(f"{small}/run_log.parquet").filter("run_name = 'RandomForest' and experiment_id = '0' and status = 'FINISHED' and key = 'accuracy' and kind = 'metric'").collect():
        runs[r.run_id][r.step, r.logged_at] = (r.start_time, r.value)
    known = {run: values[max(values)] for run, values in runs.items() if values[max(values)][1] is not None and values[max(values)][1] == values[max(values)][1]}
    latest = max(known, key=lambda run: (known[run][0], run))
    forest = first["RandomForest"]
    assert (forest.earlier_runs, forest.previous_run_id, forest.previous_score, forest.best_score) == (len(known), latest, known[latest][1], max(v for _, v in known.values()))
    assert forest.change == 0.5 - forest.previous_score and "RandomForest got worse" in caplog.text and "Churn_Prediction" not in caplog.text
    second = {r.run_name: r for r in st.retraining_report(spark, small, place).collect()}
    assert set(first) == set(second) == set(scores)
    unscored = second.pop("DecisionTree")
    assert unscored.new_score is None and unscored.change is None and unscored.previous_run_id == first["DecisionTree"].previous_run_id
    for name, row in second.items():
        assert (row.previous_run_id, row.previous_score, row.earlier_runs) == (first[name].new_run_id, first[name].new_score, first[name].earlier_runs + 1)
