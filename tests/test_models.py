"""Fitted models: k-means, elbow, classifiers, churn and forecasts, checked by their laws."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from basketlens.operators import classification as cls
from basketlens.operators import clustering as clu
from basketlens.operators.segments import rule_labels
from basketlens.plans import modeling


def test_elbow_of_recorded_curve(spark):
    wcss = [8988.65, 7561.13, 4031.53, 4041.70, 2503.42, 1930.67, 2208.71, 1500.56, 1385.09]
    curve = spark.createDataFrame(list(zip(range(2, 11), wcss)), "k int, WCSS double")
    row = clu.elbow_point(curve.withColumn("c", F.lit(1)), ["c"], "k", "WCSS").first()
    assert row.k == 4
    assert row.distance == pytest.approx(3.216, abs=1e-3)
    k, distance = clu.elbow_of_points(list(zip(range(2, 11), wcss)))
    assert (k, distance) == (4, pytest.approx(row.distance, rel=1e-12))


def test_elbow_needs_three_points_and_prefers_smaller_k(spark):
    curves = spark.createDataFrame([("a", 1, 0.0), ("a", 2, 1.0), ("b", 1, 0.0), ("b", 2, 1.0), ("b", 3, 0.0), ("b", 4, 1.0), ("b", 5, 0.0)], "run string, k int, y double")
    got = {r.run: r.k for r in clu.elbow_point(curves, ["run"], "k", "y").collect()}
    assert got == {"b": 2}


def _planted(spark, n=60, seed=1):
    rnd = random.Random(seed)
    centres = [(0.0, 0.0, 0.0), (20.0, 0.0, 5.0), (0.0, 25.0, -5.0)]
    rows = []
    for c, centre in enumerate(centres):
        for i in range(n):
            rows.append((f"{c}-{i}", c, [v + rnd.gauss(0, 1) for v in centre]))
    return spark.createDataFrame(rows, "CustomerID string, truth int, features array<double>")


def test_kmeans_recovers_planted_clusters_and_is_layout_free(spark):
    points = clu.with_vector(clu.stable_layout(_planted(spark)))
    model = clu.fit_kmeans(points, 3)
    assigned = clu.assign_clusters(model, points)
    pairs = {(r.truth, r.Customer_Segment) for r in assigned.collect()}
    assert len(pairs) == 3 and len({t for t, _ in pairs}) == 3 and len({s for _, s in pairs}) == 3
    again = clu.with_vector(clu.stable_layout(_planted(spark).repartition(5)))
    reassigned = clu.assign_clusters(clu.fit_kmeans(again, 3), again)
    assert {r.CustomerID: r.Customer_Segment for r in assigned.collect()} == {r.CustomerID: r.Customer_Segment for r in reassigned.collect()}


def test_sweep_reports_metrics_of_the_assignment(spark, small):
    from basketlens.plans.customers import rfm_features

    vectors = modeling.scaled_customers(rfm_features(spark, small))
    curve, models = modeling.sweep(vectors, range(2, 5))
    total = clu.cluster_scores(vectors.withColumn("one", F.lit(0)), "one").first().wcss
    for row in curve.collect():
        assert 0 <= row.WCSS <= total * (1 + 1e-9)
        assert -1 <= row.Silhouette <= 1
        again = clu.cluster_scores(clu.assign_clusters(models[row.k], vectors), "Customer_Segment").first()
        assert again.wcss == pytest.approx(row.WCSS, rel=1e-6)


def test_clustering_stage_laws(spark, small, scratch):
    out = modeling.customer_clustering(spark, small, scratch)
    rows = out.collect()
    k = rows[0].k
    assert {r.Customer_Segment for r in rows} == set(range(k))
    assert os.path.isdir(os.path.join(scratch, "clustering_model"))
    logged = spark.read.parquet(os.path.join(scratch, "run_log"))
    assert logged.filter((F.col("key") == "WCSS")).count() == 9
    assert logged.filter(F.col("key") == "optimal_k").first().text == str(k)


def test_grid_rejects_unknown_entries(spark, small):
    grid = cls.read_grid(spark.read.parquet(os.path.join(small, "tuning_grid.parquet")))
    assert set(grid.families) == {"RandomForest", "LogisticRegression", "DecisionTree"}
    assert "max_leaves" not in grid.families["RandomForest"]
    assert any("decisiontree" in m for m in grid.rejected)
    assert cls.settings_of("RandomForest", grid.families["RandomForest"])[0] == {"max_depth": 5.0, "num_trees": 10.0}


def test_classifiers_beat_the_majority_class(spark, small):
    for job in (modeling.random_forest_segment_classifier, modeling.decision_tree_segment_classifier, modeling.logistic_segment_classifier):
        pred = job(spark, small).collect()
        assert pred
        accuracy = sum(r.label == r.prediction for r in pred) / len(pred)
        majority = max(sum(r.label == v for r in pred) for v in {r.label for r in pred}) / len(pred)
        assert accuracy >= majority
        assert all(0.0 <= r.probability <= 1.0 for r in pred)


def test_best_grid_row_has_the_highest_mean(spark, small):
    rows = modeling.classifier_grid_tuning(spark, small).collect()
    for family in {r.model for r in rows}:
        mine = [r for r in rows if r.model == family]
        best = [r for r in mine if r.is_best]
        assert len(best) == 1 and best[0].mean_accuracy == max(r.mean_accuracy for r in mine)


def test_reloaded_model_predicts_the_same(spark, small, scratch):
    scored = modeling.saved_model_scoring(spark, small, scratch)
    assert scored.count() > 0
    loaded = PipelineModel.load(os.path.join(scratch, "segment_forest"))
    data = modeling.classifier_input(spark, small)
    again = {r.CustomerID: r.prediction for r in loaded.transform(data.select("CustomerID", "Recency", "Frequency", "Monetary")).collect()}
    assert again == {r.CustomerID: r.prediction for r in scored.collect()}


def test_saved_classifier_names_segments_of_raw_features(spark, small, scratch):
    scored = modeling.scheduled_segment_scoring(spark, small, scratch)
    rows = rule_labels(scored).collect()
    assert len(rows) == len({r.CustomerID for r in rows}) >= 30 and all(0 < r.probability <= 1 for r in rows)
    assert sum(r.Predicted_Label == r.Segment_Label for r in rows) >= 0.8 * len(rows)
    alone = modeling.label_customers(os.path.join(scratch, "segment_forest"), scored.filter(scored.CustomerID == rows[0].CustomerID)).collect()
    assert tuple(alone[0]) == tuple(rows[0])[:6]


def test_churn_models(spark, small, scratch):
    scored = modeling.churn_model_training(spark, small, scratch).collect()
    assert all(0 <= r.churn_probability <= 1 and r.split == "test" for r in scored)
    assert os.path.isdir(os.path.join(scratch, "churn_model"))
    timed = modeling.churn_model_time_split(spark, small).collect()
    assert all(0 <= r.churn_probability <= 1 for r in timed)
    assert {r.split for r in timed} <= {"train", "test"}


def _series(spark, keyed_rows):
    return spark.createDataFrame(keyed_rows, "key string, ds date, y double")
