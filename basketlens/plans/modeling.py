"""Model jobs: k-means segmentation, segment classifiers and churn models.

Model fits are the only eager steps.  Their inputs (one row per customer)
are laid out by a hash of the customer id and persisted for the duration of
the fits, so the many fits of a sweep or a grid read them from memory and
give the same result on any cluster layout.  Metrics are computed from the
returned assignments or predictions with the DataFrame metric operators,
and logged to a run log table next to the job's other outputs.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import month_after
from basketlens.functions.hashing import fold_of
from basketlens.functions.money import spend_total
from basketlens.functions.rules import DEFAULT_RULES, SegmentRules
from basketlens.operators import classification as cls
from basketlens.operators import clustering as clu
from basketlens.operators import features as feat
from basketlens.operators import ranking
from basketlens.operators import segments as seg
from basketlens.operators.runs import append_run_log, metrics_long
from basketlens.plans.cleaning import clean_invoice_lines
from basketlens.plans.customers import customer_rule_labels, rfm_features
from basketlens.session import work_dir
from basketlens.sources.files import stage_table, write_parquet
from basketlens.sources.tables import read_table

log = logging.getLogger("basketlens")


def _materialize(result: DataFrame, name: str, *cached: DataFrame) -> DataFrame:
    """Write a result to a fresh work folder, read it back and release cached inputs."""
    spark = result.sparkSession
    path = write_parquet(result, work_dir(spark, name))
    for df in cached:
        df.unpersist()
    return spark.read.parquet(path)


# ----------------------------------------------------------------- k-means


def scaled_customers(rfm: DataFrame) -> DataFrame:
    """Customers with complete RFM, scaled, with a vector column, in a stable layout.

    The customer table is written once first, so the passes that follow
    (deviations, row count, cache fill) read it instead of the raw lines.
    """
    customers = stage_table(clu.complete_rows(rfm), work_dir(rfm.sparkSession, "customers"))
    scaled = clu.scale_features(customers, keep=["Recency", "Frequency", "Monetary"])
    return clu.persist(clu.with_vector(clu.stable_layout(scaled)))


def kmeans_assignment(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Customer segments by k-means on scaled RFM (segments numbered by centre order)."""
    vectors = scaled_customers(rfm_features(spark, tables_dir))
    model = clu.fit_kmeans(vectors, k, seed)
    return _materialize(clu.assign_clusters(model, vectors).select("CustomerID", "Customer_Segment"), "kmeans_assignment", vectors)


def sweep(vectors: DataFrame, ks: range = range(2, 11), seed: int = 42) -> tuple[DataFrame, dict]:
    """Fit k-means for each k; WCSS and silhouette recomputed on each assignment.

    The fits are independent, so they are submitted as concurrent Spark jobs
    from a small thread pool and share the cluster's cores.
    """
    spark = vectors.sparkSession

    def fit_and_score(k: int):
        model = clu.fit_kmeans(vectors, k, seed)
        assigned = clu.assign_clusters(model, vectors).select("Customer_Segment", "features")
        scores = clu.cluster_scores(assigned, "Customer_Segment").first()
        log.info("k=%d WCSS=%.4f silhouette=%s", k, scores["wcss"], scores["silhouette"])
        return k, model, float(scores["wcss"]), scores["silhouette"]

    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        results = list(pool.map(fit_and_score, ks))
    rows = [(k, wcss, None if sil is None else float(sil)) for k, _, wcss, sil in results]
    models = {k: model for k, model, _, _ in results}
    curve = spark.createDataFrame(rows, "k int, WCSS double, Silhouette double")
    return curve, models


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WCSS and silhouette of k-means fits for k = 2..10."""
    vectors = scaled_customers(rfm_features(spark, tables_dir))
    curve, _ = sweep(vectors)
    vectors.unpersist()
    return curve


def customer_clustering(spark: SparkSession, tables_dir: str, out_dir: str | None = None, ks: range = range(2, 11), seed: int = 42, rfm: DataFrame | None = None) -> DataFrame:
    """The clustering stage: sweep k, choose the elbow, save the model, write segments.

    ``rfm`` is a table as the feature stage writes it; when absent it is computed.

    Logs WCSS and silhouette for every k, the chosen k and the final
    silhouette to the run log; the final assignment is the sweep's model
    at the chosen k.
    """
    started = dt.datetime.now()
    base = out_dir or work_dir(spark, "clustering")
    vectors = scaled_customers(rfm if rfm is not None else rfm_features(spark, tables_dir))
    curve, models = sweep(vectors, ks, seed)
    k = int(clu.elbow_of_points([(r.k, r.WCSS) for r in curve.collect()])[0])
    log.info("chosen k by the elbow rule: %d", k)
    model = models[k]
    model.write().overwrite().save(os.path.join(base, "clustering_model"))
    assigned = clu.assign_clusters(model, vectors)
    segments = assigned.select("CustomerID", "Recency", "Frequency", "Monetary", F.lit(k).alias("k"), "Customer_Segment", "features")
    path = write_parquet(segments, os.path.join(base, "customer_segments"))
    written = spark.read.parquet(path)
    final_silhouette = clu.cluster_silhouette(written, "Customer_Segment").first()["silhouette"]
    run_log = os.path.join(base, "run_log")
    append_run_log(metrics_long(curve.withColumnRenamed("Silhouette", "silhouette_score"), "Customer_Clustering", ["WCSS", "silhouette_score"], "k", started=started), run_log)
    final = spark.createDataFrame([(final_silhouette,)], "final_silhouette_score double")
    append_run_log(metrics_long(final, "Customer_Clustering_Final", ["final_silhouette_score"], params={"optimal_k": k}, started=started), run_log)
    vectors.unpersist()
    return written.drop("features")


def segment_reporting(spark: SparkSession, tables_dir: str, out_dir: str | None = None, segments: DataFrame | None = None, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Label clustered customers by rule, summarise each cluster, write three tables.

    Writes the labelled customer table, the drill-down table (same rows)
    and the cluster summary, and returns the summary.  ``segments`` is a
    table as the clustering stage writes it; when absent the stage runs.
    """
    base = out_dir or work_dir(spark, "segment_reports")
    clustered = segments if segments is not None else customer_clustering(spark, tables_dir, os.path.join(base, "clustering"))
    labeled = seg.rule_labels(clustered, rules)
    labeled_path = write_parquet(labeled, os.path.join(base, "labeled_customers"))
    labeled = spark.read.parquet(labeled_path)
    write_parquet(labeled, os.path.join(base, "customer_drilldown"))
    summary = seg.segment_profiles(labeled, rules)
    write_parquet(summary.coalesce(1), os.path.join(base, "segment_summary"))
    return spark.read.parquet(os.path.join(base, "segment_summary")).orderBy("Customer_Segment")


# ------------------------------------------------------ segment classifiers


def classifier_input(spark: SparkSession, tables_dir: str, rfm: DataFrame | None = None) -> DataFrame:
    """Customers with complete RFM: scaled features, label number, hash split.

    The labelled customer table is written once first; scaling, label
    numbering and the layout read that small table.  ``rfm`` is a table as the
    feature stage writes it; when absent it is computed.
    """
    labeled = seg.rule_labels(rfm) if rfm is not None else customer_rule_labels(spark, tables_dir)
    labeled = stage_table(clu.complete_rows(labeled), work_dir(spark, "labeled_customers"))
    scaled = clu.scale_features(labeled)
    indexed = seg.with_label_index(scaled)
    prepared = cls.model_input(cls.with_split(indexed))
    return clu.persist(clu.stable_layout(prepared))


def _classify(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    data = classifier_input(spark, tables_dir)
    model = cls.fit_family(data.filter(F.col("split") == "train"), family)
    return _materialize(cls.predictions(model, data.filter(F.col("split") == "test"), ["CustomerID"]), f"{family}_predictions", data)


def random_forest_segment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rule-segment predictions of a random forest (20 trees, depth 5)."""
    return _classify(spark, tables_dir, "RandomForest")


def logistic_segment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rule-segment predictions of an unregularised multinomial logistic regression."""
    return _classify(spark, tables_dir, "LogisticRegression")


def decision_tree_segment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rule-segment predictions of a decision tree (depth 5)."""
    return _classify(spark, tables_dir, "DecisionTree")


def _grid(spark: SparkSession, tables_dir: str) -> cls.Grid:
    return cls.read_grid(read_table(spark, tables_dir, "tuning_grid"))


def _tune(train: DataFrame, grid: cls.Grid, parallelism: int = 8) -> dict[str, tuple[list[dict], list[float]]]:
    """Mean 3-fold accuracy of every setting of every family.

    Folds are the training customers' hash bucket modulo 3.  Every (family,
    setting, fold) fit is independent, so they are submitted as concurrent
    Spark jobs from a thread pool.
    """
    tasks = []
    for family in cls.FAMILIES:
        settings = cls.settings_of(family, grid.families.get(family, {}))
        for i, setting in enumerate(settings):
            for fold in range(3):
                tasks.append((family, i, setting, fold))
    folded = train.withColumn("fold", fold_of("bucket", 3))

    def run(task):
        family, i, setting, fold = task
        model = cls.fit_family(folded.filter(F.col("fold") != fold), family, setting)
        held = folded.filter(F.col("fold") == fold)
        return family, i, cls.accuracy(cls.predictions(model, held, [])).first()["accuracy"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, tasks))
    out = {}
    for family in cls.FAMILIES:
        settings = cls.settings_of(family, grid.families.get(family, {}))
        per_setting = [[acc for f, i, acc in results if f == family and i == j and acc is not None] for j in range(len(settings))]
        out[family] = (settings, [sum(v) / len(v) if v else 0.0 for v in per_setting])
    return out


def _best(scores: list[float]) -> int:
    """Index of the highest score; the first in grid order wins ties."""
    return max(range(len(scores)), key=lambda i: (scores[i], -i))


def classifier_grid_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-fold cross-validated accuracy of every grid setting; the best per family marked."""
    data = classifier_input(spark, tables_dir)
    tuned = _tune(data.filter(F.col("split") == "train"), _grid(spark, tables_dir))
    rows = []
    for family in cls.FAMILIES:
        settings, scores = tuned[family]
        best = _best(scores)
        for i, (setting, score) in enumerate(zip(settings, scores)):
            rows.append((family, cls.params_text(family, setting), float(score), i == best))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, params string, mean_accuracy double, is_best boolean")


def segment_classifier_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rfm: DataFrame | None = None) -> DataFrame:
    """Tune each family by cross-validation, refit the best, score held-out customers.

    Each family's accuracy and parameters go to the run log.  Each refitted
    model is saved with its scaling and label names, so that it can name the
    segment of new customers.  Unknown grid entries are reported and skipped.
    """
    started = dt.datetime.now()
    base = out_dir or work_dir(spark, "segment_classifiers")
    data = classifier_input(spark, tables_dir, rfm)
    whole = cls.label_pipeline(data, clu.RFM_COLUMNS)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    tuned = _tune(train, _grid(spark, tables_dir))

    def refit(family: str):
        settings, scores = tuned[family]
        best = settings[_best(scores)]
        model = cls.fit_family(train, family, best)
        cls.save_model(whole(model), os.path.join(base, "models", family))
        acc = cls.accuracy(cls.predictions(model, test, ["CustomerID"])).first()["accuracy"]
        text = cls.params_text(family, best)
        log.info("%s: best %s, held-out accuracy %s", family, text or "(defaults)", acc)
        return family, text, acc

    with ThreadPoolExecutor(max_workers=len(cls.FAMILIES)) as pool:
        results = list(pool.map(refit, cls.FAMILIES))
    # One append for all families: concurrent appends to one folder would
    # share the committer's temporary directory.
    logged = [
        metrics_long(spark.createDataFrame([(acc,)], "accuracy double"), family, ["accuracy"], params=dict(p.split("=") for p in text.split(", ") if p), started=started)
        for family, text, acc in results
    ]
    run_rows = logged[0]
    for more in logged[1:]:
        run_rows = run_rows.unionByName(more)
    append_run_log(run_rows, os.path.join(base, "run_log"))
    data.unpersist()
    return spark.createDataFrame(results, "model string, best_params string, accuracy double")


def saved_model_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest, save it with its scaling and label names, load it back and score every customer.

    Raises if the loaded model predicts differently from the fitted one for
    any customer.
    """
    base = out_dir or work_dir(spark, "saved_model")
    data = classifier_input(spark, tables_dir)
    model = cls.label_pipeline(data, clu.RFM_COLUMNS)(cls.fit_family(data.filter(F.col("split") == "train"), "RandomForest"))
    customers = data.select("CustomerID", *clu.RFM_COLUMNS)
    before = model.transform(customers).select("CustomerID", F.col("prediction").alias("_before"))
    loaded = PipelineModel.load(cls.save_model(model, os.path.join(base, "segment_forest")))
    after = loaded.transform(customers).select("CustomerID", F.col("prediction").cast("double").alias("prediction"))
    result = stage_table(after, os.path.join(base, "scores"))
    mismatches = result.join(before, "CustomerID").filter(~F.col("prediction").eqNullSafe(F.col("_before"))).count()
    if mismatches:
        raise AssertionError(f"reloaded model disagrees on {mismatches} customers")
    data.unpersist()
    return result


def label_customers(model_path: str, rfm: DataFrame) -> DataFrame:
    """Segment name and its probability for customers with unscaled RFM, by a saved classifier."""
    scored = PipelineModel.load(model_path).transform(clu.complete_rows(rfm).select("CustomerID", *clu.RFM_COLUMNS))
    probability = F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
    return scored.select("CustomerID", *clu.RFM_COLUMNS, "Predicted_Label", probability.alias("probability"))


def scheduled_segment_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None, months: int = 3) -> DataFrame:
    """Name every customer's segment today by a classifier trained and saved ``months`` ago.

    The classifier learns the rule labels from purchases before the cutoff,
    ``months`` before the report date, and scores purchases up to that date.
    Both feature tables come from one grouping by customer.  Without any
    purchase before the cutoff there is nothing to learn from, and the job
    raises.
    """
    base = out_dir or work_dir(spark, "scheduled_scoring")
    dated = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    anchor = dated.agg(month_after(F.max("InvoiceDate")).alias("day")).first()["day"]
    cutoff = F.add_months(F.lit(anchor).cast("date"), -months)
    periods = {"then": (F.col("InvoiceDate") < cutoff, cutoff), "now": (F.lit(True), F.lit(anchor).cast("date"))}
    totals = dated.groupBy("CustomerID").agg(
        *[
            F.struct(
                F.datediff(day, F.to_date(F.max(F.when(before, F.col("InvoiceDate"))))).alias("Recency"),
                F.count(F.when(before, F.lit(1))).alias("Frequency"),
                spend_total(before).alias("Monetary"),
            ).alias(name)
            for name, (before, day) in periods.items()
        ]
    )
    totals = stage_table(totals, os.path.join(base, "customers"))
    data = classifier_input(spark, tables_dir, totals.select("CustomerID", "then.*"))
    if data.isEmpty():
        raise ValueError(f"no customer bought anything {months} months before the report date {anchor}")
    path = cls.save_model(cls.label_pipeline(data, clu.RFM_COLUMNS)(cls.fit_family(data, "RandomForest")), os.path.join(base, "segment_forest"))
    data.unpersist()
    return stage_table(label_customers(path, totals.select("CustomerID", "now.*")), os.path.join(base, "scores"))


# ------------------------------------------------------------------- churn


def churn_model_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None, days: int = 60, churn: DataFrame | None = None) -> DataFrame:
    """Forest on the last-purchase day predicting the churn flag; held-out AUC logged.

    ``churn`` is a table as the feature stage writes it; when absent it is
    computed with ``days``.
    """
    started = dt.datetime.now()
    base = out_dir or work_dir(spark, "churn_model")
    flags = churn if churn is not None else feat.churn_labels(clean_invoice_lines(spark, tables_dir), days)
    data = cls.with_split(flags.filter(F.col("LastPurchase").isNotNull())).select(
        "CustomerID", "split", "is_churned", F.unix_date("LastPurchase").cast("double").alias("last_day"), F.col("is_churned").cast("double").alias("label")
    )
    data = clu.persist(clu.stable_layout(stage_table(data, os.path.join(base, "customers"))))
    model = cls.without_summary(cls.churn_pipeline(["last_day"]).fit(data.filter(F.col("split") == "train")))
    cls.save_model(model, os.path.join(base, "churn_model"))
    scored = model.transform(data.filter(F.col("split") == "test")).select(
        "CustomerID", "split", "is_churned", cls.positive_probability().alias("churn_probability")
    )
    path = write_parquet(scored.withColumn("prediction", F.when(F.col("churn_probability") > 0.5, 1).otherwise(0)), os.path.join(base, "scores"))
    result = spark.read.parquet(path)
    auc = ranking.roc_auc(result, "churn_probability", "is_churned").first()["auc"]
    log.info("churn model held-out AUC: %s", auc)
    append_run_log(metrics_long(spark.createDataFrame([(auc,)], "auc double"), "Churn_Prediction", ["auc"], started=started), os.path.join(base, "run_log"))
    data.unpersist()
    return result


def churn_model_time_split(spark: SparkSession, tables_dir: str, horizon_days: int = 90) -> DataFrame:
    """Churn without leakage: features before a cutoff, label from the following window.

    Cutoff = report date - ``horizon_days``.  Features (recency to the
    cutoff, frequency, spend) use only lines dated before the cutoff; a
    customer is churned when it has no line in [cutoff, report date).
    """
    clean = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    anchor = clean.agg(month_after(F.max("InvoiceDate")).alias("AnchorDate"))
    dated = clean.crossJoin(F.broadcast(anchor.withColumn("Cutoff", F.date_sub("AnchorDate", horizon_days))))
    before = F.to_date("InvoiceDate") < F.col("Cutoff")
    after = ~before & (F.to_date("InvoiceDate") < F.col("AnchorDate"))
    per_customer = dated.groupBy("CustomerID").agg(
        F.max(F.when(before, F.col("InvoiceDate"))).alias("_last"),
        F.count(F.when(before, F.lit(1))).cast("long").alias("Frequency"),
        spend_total(before).alias("Monetary"),
        F.max(F.when(after, 1).otherwise(0)).alias("_active"),
        F.max("Cutoff").alias("Cutoff"),
    ).filter(F.col("Frequency") > 0)
    data = per_customer.select(
        "CustomerID",
        F.datediff("Cutoff", F.to_date("_last")).cast("double").alias("Recency"),
        F.col("Frequency").cast("double").alias("Frequency"),
        F.coalesce(F.col("Monetary"), F.lit(0.0)).alias("Monetary"),
        (1 - F.col("_active")).cast("int").alias("churned"),
    )
    data = cls.with_split(data).withColumn("label", F.col("churned").cast("double"))
    data = clu.persist(clu.stable_layout(stage_table(data, work_dir(spark, "churn_customers"))))
    model = cls.without_summary(cls.churn_pipeline(["Recency", "Frequency", "Monetary"]).fit(data.filter(F.col("split") == "train")))
    scored = model.transform(data).select("CustomerID", "split", "churned", cls.positive_probability().alias("churn_probability"))
    return _materialize(scored, "churn_time_split", data)
