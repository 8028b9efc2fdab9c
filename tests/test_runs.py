"""Run-log reports on hand-made logs and against SQL statements."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from basketlens.operators import runs as rl
from basketlens.plans import runs
from oracle import compare

SQL_JOBS = [
    (runs.runs_wide, runs.RUNS_WIDE_SQL),
    (runs.latest_run_per_name, runs.LATEST_RUN_PER_NAME_SQL),
    (runs.elbow_metric_curve, runs.ELBOW_METRIC_CURVE_SQL),
    (runs.model_leaderboard, runs.MODEL_LEADERBOARD_SQL),
    (runs.elbow_choice, runs.ELBOW_CHOICE_SQL),
    (runs.run_metrics_long, runs.RUN_METRICS_LONG_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql_statement(spark, small, odd, job, sql):
    for tables in (small, odd):
        compare(job(spark, tables), tables, sql)


# Run-log rows below are made up for the tests.
T0 = dt.datetime(2024, 1, 1)


def _row(run, name, kind, key, step=0, value=None, text=None, logged=0, start=0):
    return (run, "0", name, T0 + dt.timedelta(hours=start), None, "FINISHED", kind, key, step, value, text, T0 + dt.timedelta(minutes=logged))


def _log(spark, rows):
    return spark.createDataFrame(rows, rl.RUN_LOG_SCHEMA)


def test_latest_value_per_step_and_key(spark):
    rows = [
        _row("r1", "RandomForest", "metric", "accuracy", 0, 0.5, logged=1),
        _row("r1", "RandomForest", "metric", "accuracy", 0, 0.7, logged=2),
        _row("r1", "RandomForest", "metric", "accuracy", 0, 0.7, logged=2),
        _row("r1", "RandomForest", "param", "max_depth", text="5", logged=1),
        _row("r1", "RandomForest", "param", "max_depth", text="10", logged=3),
        _row("r2", None, "metric", "accuracy", 0, float("nan")),
        _row("r3", "decisiontree", "metric", "accuracy", 1, 0.9),
        _row("r3", "decisiontree", "metric", "accuracy", 2, 0.8),
        _row("r4", "LogisticRegression (copy)", "metric", "accuracy", 0, 0.8),
    ]
    log = _log(spark, rows)
    wide = {r.run_id: r for r in rl.runs_wide(log).collect()}
    assert wide["r1"].accuracy == 0.7 and wide["r1"].max_depth == "10"
    assert math.isnan(wide["r2"].accuracy)
    assert wide["r3"].accuracy == 0.8
    board = {r.run_id: (r.Model_Label, r.Score, r.rank) for r in rl.leaderboard(log).collect()}
    assert board == {
        "r1": ("Random Forest", 0.7, 3),
        "r3": ("Decision Tree", 0.8, 1),
        "r4": ("LogisticRegression (copy)", 0.8, 1),
    }


def test_newest_run_per_name(spark):
    rows = [
        _row("a", "Customer_Clustering", "metric", "WCSS", 2, 10.0, start=1),
        _row("b", "Customer_Clustering", "metric", "WCSS", 2, 20.0, start=2),
        _row("c", "Customer_Clustering", "metric", "WCSS", 2, 30.0, start=2),
        _row("d", None, "metric", "WCSS", 2, 30.0, start=9),
    ]
    got = {r.run_name: r.run_id for r in rl.latest_runs(_log(spark, rows)).collect()}
    assert got == {"Customer_Clustering": "c"}


def test_curve_pairs_by_step_not_position(spark):
    rows = [
        _row("a", "Customer_Clustering", "metric", "WCSS", 2, 10.0),
        _row("a", "Customer_Clustering", "metric", "WCSS", 3, 8.0),
        _row("a", "Customer_Clustering", "metric", "silhouette_score", 3, 0.5),
    ]
    log = _log(spark, rows)
    curve = {r.step: (r.WCSS, r.silhouette_score) for r in rl.metric_curve(log, log.select("run_id").distinct()).collect()}
    assert curve == {2: (10.0, None), 3: (8.0, 0.5)}


def test_metrics_long_round_trip(spark):
    results = spark.createDataFrame([(2, 5.0, 0.1), (3, 4.0, 0.2)], "k int, WCSS double, silhouette_score double")
    long = rl.metrics_long(results, "Customer_Clustering", ["WCSS", "silhouette_score"], "k", params={"optimal_k": 3})
    wide = rl.runs_wide(long).first()
    assert (wide.WCSS, wide.silhouette_score, wide.optimal_k) == (4.0, 0.2, "3")


def test_results_of_several_runs_become_log_rows(spark):
    rows = [
        _row("r1", "Sweep", "metric", "WCSS", 2, 9.0, logged=1),
        _row("r1", "Sweep", "metric", "WCSS", 2, 8.0, logged=4),
        _row("r1", "Sweep", "metric", "WCSS", 3, 5.0, logged=2),
        _row("r1", "Sweep", "metric", "silhouette_score", 3, float("nan"), logged=2),
        _row("r1", "Sweep", "param", "seed", text="42", logged=1),
        _row("r2", "Empty", "param", "model_type", text="old", logged=1),
        _row("r2", "Empty", "param", "model_type", text="new", logged=2),
        _row("r3", "Tagged", "tag", "owner", text="me"),
    ]
    found = rl.results_long(rl.run_results(_log(spark, rows))).collect()
    assert sorted((r.run_id, r.run_name, r.kind, r.key, r.step, str(r.value), r.text) for r in found) == [
        ("r1", "Sweep", "metric", "WCSS", 2, "8.0", None),
        ("r1", "Sweep", "metric", "WCSS", 3, "5.0", None),
        ("r1", "Sweep", "metric", "silhouette_score", 3, "nan", None),
        ("r1", "Sweep", "param", "seed", 0, "None", "42"),
        ("r2", "Empty", "param", "model_type", 0, "None", "new"),
    ]


def test_run_attributes_come_from_one_row(spark):
    early, late = _row("r", "first name", "metric", "auc", 0, 0.5, logged=1, start=5), _row("r", "a later name", "metric", "auc", 0, 0.6, logged=2, start=1)
    run = rl.runs_wide(_log(spark, [early, late])).first()
    assert (run.run_name, run.start_time, run.auc) == ("a later name", late[3], 0.6)
