"""Rule segments, label numbers, splits and metrics against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from basketlens.functions.rules import SegmentRules
from basketlens.operators import clustering as clu
from basketlens.operators import ranking
from basketlens.operators import segments as seg
from basketlens.operators.classification import with_split
from basketlens.plans import segments
from oracle import compare

SQL_JOBS = [
    (segments.segment_profile_summary, segments.SEGMENT_PROFILE_SUMMARY_SQL),
    (segments.rule_label_counts, segments.RULE_LABEL_COUNTS_SQL),
    (segments.label_indexing, segments.LABEL_INDEXING_SQL),
    (segments.hashed_train_test_split, segments.HASHED_TRAIN_TEST_SPLIT_SQL),
    (segments.classification_accuracy, segments.CLASSIFICATION_ACCURACY_SQL),
    (segments.roc_auc, segments.ROC_AUC_SQL),
    (segments.feature_scaling, segments.FEATURE_SCALING_SQL),
    (segments.cluster_wcss, segments.CLUSTER_WCSS_SQL),
    (segments.cluster_silhouette, segments.CLUSTER_SILHOUETTE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql_statement(spark, small, odd, job, sql):
    for tables in (small, odd):
        compare(job(spark, tables), tables, sql, ordered=job is segments.segment_profile_summary)


def test_default_rules_first_match_wins(spark):
    rows = [("a", 29, 5, 8000.0), ("b", 30, 5, 8000.0), ("c", 90, 29, 999.0), ("d", 29, 29, 999.0), ("e", 89, 29, 999.0), ("f", 29, 29, 1000.0), ("g", None, 5, 9000.0)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency int, Frequency long, Monetary double")
    got = {r.CustomerID: r.Segment_Label for r in seg.rule_labels(df).collect()}
    assert got == {
        "a": "Champion", "b": "Loyal/High Value", "c": "At-Risk/Churned", "d": "New Customer",
        "e": "Standard", "f": "Standard", "g": "Standard",
    }


def test_thresholds_are_parameters(spark):
    df = spark.createDataFrame([("a", 100, 50, 2_000_000.0)], "CustomerID string, Recency int, Frequency long, Monetary double")
    scaled = SegmentRules(recent=120, lapsed=360, high_frequency=40, low_frequency=30, high_monetary=1_000_000, low_monetary=700_000)
    assert seg.rule_labels(df, scaled).first().Segment_Label == "Champion"


def test_label_numbers_by_count_then_text(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "c"), ("4", "c")], "CustomerID string, Segment_Label string")
    got = {r.Segment_Label: r.label for r in seg.label_index(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_split_bucket_is_md5_of_seeded_id(spark):
    ids = ["12345", "12345.0", "", "é", "5000"]
    df = spark.createDataFrame([(i,) for i in ids], "CustomerID string")
    got = {r.CustomerID: (r.bucket, r.split) for r in with_split(df).collect()}
    for i in ids:
        bucket = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == (bucket, "train" if bucket < 80 else "test")
    again = {r.CustomerID: r.bucket for r in with_split(df.repartition(3)).collect()}
    assert again == {k: v[0] for k, v in got.items()}


def test_scaling_divides_by_sample_deviation(spark):
    rows = [("a", 1, 5, 0.0), ("b", 2, 5, 0.0), ("c", 3, 5, 0.0), ("d", 6, 5, None)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency int, Frequency long, Monetary double")
    out = {r.CustomerID: r.features for r in clu.scale_features(df, keep=[]).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["c"] == pytest.approx([3.0, 0.0, 0.0])
    full = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 6.0)], "CustomerID string, x double")
    scaled = {r.CustomerID: r.features[0] for r in clu.scale_features(full, ["x"], keep=[]).collect()}
    assert scaled["a"] == pytest.approx(1 / 2.160247, rel=1e-6)


def _brute_silhouette(points, labels):
    scores = []
    for i, (p, c) in enumerate(zip(points, labels)):
        same = [q for j, (q, d) in enumerate(zip(points, labels)) if d == c and j != i]
        if not same:
            scores.append(0.0)
            continue

        def dist(q, p=p):
            return sum((x - y) ** 2 for x, y in zip(p, q))

        a = sum(map(dist, same)) / len(same)
        b = min(sum(map(dist, g)) / len(g) for g in ([q for q, d in zip(points, labels) if d == other] for other in set(labels) - {c}))
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_cluster_scores_equal_brute_force(spark):
    rnd = random.Random(7)
    points = [[rnd.gauss(c * 3, 1), rnd.gauss(-c, 0.5)] for c in (0, 1, 2) for _ in range(15)]
    labels = [c for c in (0, 1, 2) for _ in range(15)]
    points.append([9.0, 9.0])
    labels.append(3)
    df = spark.createDataFrame(list(zip(labels, points)), "seg int, features array<double>")
    got = clu.cluster_scores(df, "seg").first()
    means = {c: [sum(p[d] for p, l in zip(points, labels) if l == c) / labels.count(c) for d in range(2)] for c in set(labels)}
    wcss = sum(sum((x - m) ** 2 for x, m in zip(p, means[c])) for p, c in zip(points, labels))
    assert got.wcss == pytest.approx(wcss, rel=1e-9)
    assert got.silhouette == pytest.approx(_brute_silhouette(points, labels), rel=1e-9)
    one = spark.createDataFrame([(0, [1.0]), (0, [2.0])], "seg int, features array<double>")
    assert clu.cluster_scores(one, "seg").first().silhouette is None


def test_auc_counts_ties_as_half(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 5)), rnd.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    expected = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert ranking.roc_auc(df, "score", "label").first().auc == pytest.approx(expected, rel=1e-12)
    empty = spark.createDataFrame([(1.0, 1)], "score double, label int")
    assert ranking.roc_auc(empty, "score", "label").first().auc is None


def test_rank_is_one_plus_higher_scores(spark):
    rnd = random.Random(5)
    rows = [(str(i), float(rnd.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, score double")
    got = {r.id: r.rank for r in ranking.rank_descending(df, "score").collect()}
    for i, s in rows:
        assert got[i] == 1 + sum(1 for _, t in rows if t > s)


def test_running_totals_with_many_ranges(spark):
    rows = [(i % 37, 1) for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v long")
    got = {r.k: r.v_before for r in ranking.running_totals(df, "k", ["v"], buckets=16).distinct().collect()}
    for k in range(37):
        assert got[k] == sum(1 for kk, _ in rows if kk < k)


def test_label_counts_share_sums_to_one(spark, small):
    shares = [r.share for r in segments.rule_label_counts(spark, small).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_profile_labels_come_from_averages(spark):
    rows = [(0, 10, 10, 10000.0), (0, 40, 2, 10.0)]
    df = spark.createDataFrame(rows, "Customer_Segment int, Recency int, Frequency long, Monetary double")
    row = seg.segment_profiles(df).first()
    assert (row.Avg_Recency, row.Avg_Frequency, row.Avg_Monetary, row.Customer_Count) == (25.0, 6.0, 5005.0, 2)
    assert row.Segment_Label == "Standard"


def test_ranks_and_auc_of_empty_input(spark):
    empty = spark.createDataFrame([], "id string, score double, label int")
    assert ranking.rank_descending(empty, "score").count() == 0
    assert ranking.roc_auc(empty, "score", "label").first().auc is None
