"""Segment jobs and metric jobs over a given assignment of customers.

The metric jobs (WCSS, silhouette, accuracy, AUC) take any assignment or
score column; here they are fed rule-made ones so each has an exact SQL
statement of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.rules import DEFAULT_RULES, SegmentRules
from basketlens.operators import clustering as clu
from basketlens.operators import ranking
from basketlens.operators import segments as seg
from basketlens.operators.classification import accuracy, with_split
from basketlens.operators.features import customer_totals, rfm_from_totals
from basketlens.plans.cleaning import clean_invoice_lines
from basketlens.plans.customers import RFM_CTE_SQL, customer_rule_labels, rfm_features
from basketlens.session import work_dir
from basketlens.sources.files import write_parquet

# The five-way rule over columns R, F, M (DuckDB).
def _rule_case_sql(r: str = "Recency", f: str = "Frequency", m: str = "Monetary") -> str:
    return (
        f"CASE WHEN {r} < 30 AND {f} >= 5 AND {m} >= 8000 THEN 'Champion' "
        f"WHEN {r} >= 90 AND {f} < 30 AND {m} < 1000 THEN 'At-Risk/Churned' "
        f"WHEN {r} < 30 AND {f} < 30 AND {m} < 1000 THEN 'New Customer' "
        f"WHEN {r} >= 30 AND {f} >= 5 AND {m} >= 8000 THEN 'Loyal/High Value' "
        "ELSE 'Standard' END"
    )


# Bucket 0..99 of a customer id from md5('42:' || id) (DuckDB).
SPLIT_BUCKET_SQL = "CAST(CAST(('0x' || substr(md5('42:' || CustomerID), 1, 8)) AS BIGINT) % 100 AS INTEGER)"

# The five-way rule as a CASE over Recency, Frequency and Monetary (DuckDB).
RULE_CASE_SQL = _rule_case_sql()

LABELED_CTE_SQL = f"""{RFM_CTE_SQL},
labeled AS (SELECT *, {RULE_CASE_SQL} AS Segment_Label FROM rfm)"""

SCALED_CTE_SQL = f"""{LABELED_CTE_SQL},
complete AS (SELECT * FROM labeled WHERE Recency IS NOT NULL AND Frequency IS NOT NULL AND Monetary IS NOT NULL),
sd AS (SELECT stddev_samp(Recency) AS sr, stddev_samp(Frequency) AS sf, stddev_samp(Monetary) AS sm FROM complete),
scaled AS (
  SELECT CustomerID, Segment_Label,
         CASE WHEN sr > 0 THEN Recency / sr ELSE 0.0 END AS x1,
         CASE WHEN sf > 0 THEN Frequency / sf ELSE 0.0 END AS x2,
         CASE WHEN sm > 0 THEN Monetary / sm ELSE 0.0 END AS x3,
         CASE Segment_Label WHEN 'Champion' THEN 0 WHEN 'At-Risk/Churned' THEN 1 WHEN 'New Customer' THEN 2
              WHEN 'Loyal/High Value' THEN 3 ELSE 4 END AS seg
  FROM complete, sd
)"""

CUSTOMER_RULE_LABELS_SQL = f"WITH {LABELED_CTE_SQL} SELECT * FROM labeled"

SEGMENT_PROFILE_SUMMARY_SQL = f"""
WITH {LABELED_CTE_SQL},
s AS (
  SELECT CASE Segment_Label WHEN 'Champion' THEN 0 WHEN 'At-Risk/Churned' THEN 1 WHEN 'New Customer' THEN 2
              WHEN 'Loyal/High Value' THEN 3 ELSE 4 END AS Customer_Segment,
         avg(Recency) AS Avg_Recency, avg(Frequency) AS Avg_Frequency,
         CAST(sum(CAST(Monetary AS DECIMAL(38,6))) AS DOUBLE) / count(Monetary) AS Avg_Monetary,
         count(*) AS Customer_Count
  FROM labeled GROUP BY 1
)
SELECT *, {_rule_case_sql('Avg_Recency', 'Avg_Frequency', 'Avg_Monetary')} AS Segment_Label FROM s ORDER BY Customer_Segment"""

RULE_LABEL_COUNTS_SQL = f"""
WITH {LABELED_CTE_SQL}
SELECT Segment_Label, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share FROM labeled GROUP BY 1"""

LABEL_INDEXING_SQL = f"""
WITH {LABELED_CTE_SQL},
idx AS (
  SELECT Segment_Label, CAST(row_number() OVER (ORDER BY count(*) DESC, Segment_Label) - 1 AS DOUBLE) AS label
  FROM labeled GROUP BY Segment_Label
)
SELECT l.CustomerID, l.Segment_Label, i.label FROM labeled l JOIN idx i USING (Segment_Label)"""

HASHED_TRAIN_TEST_SPLIT_SQL = f"""
WITH {RFM_CTE_SQL}
SELECT CustomerID, {SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {SPLIT_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS split
FROM rfm"""

TEST_CHURN_CTE_SQL = f"""{RFM_CTE_SQL},
churn AS (
  SELECT CustomerID, CASE WHEN date_diff('day', CAST(LastPurchase AS DATE), AnchorDate) > 60 THEN 1 ELSE 0 END AS is_churned
  FROM totals, anchor
),
test AS (
  SELECT c.CustomerID, c.is_churned, r.Frequency
  FROM churn c JOIN rfm r USING (CustomerID)
  WHERE {SPLIT_BUCKET_SQL.replace('CustomerID', 'c.CustomerID')} >= 80
)"""

CLASSIFICATION_ACCURACY_SQL = f"""
WITH {TEST_CHURN_CTE_SQL}
SELECT avg(CASE WHEN (CASE WHEN Frequency < 10 THEN 1 ELSE 0 END) = is_churned THEN 1.0 ELSE 0.0 END) AS accuracy FROM test"""

ROC_AUC_SQL = f"""
WITH {TEST_CHURN_CTE_SQL},
pos AS (SELECT -Frequency AS s FROM test WHERE is_churned = 1),
neg AS (SELECT -Frequency AS s FROM test WHERE is_churned = 0),
per AS (SELECT p.s, (SELECT count(*) FROM neg WHERE neg.s < p.s) AS below, (SELECT count(*) FROM neg WHERE neg.s = p.s) AS tie FROM pos p)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN CAST(sum(2 * below + tie) AS DOUBLE) / (2.0 * (SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
FROM per"""

FEATURE_SCALING_SQL = f"WITH {SCALED_CTE_SQL} SELECT CustomerID, [x1, x2, x3] AS features FROM scaled"

CLUSTER_WCSS_SQL = f"""
WITH {SCALED_CTE_SQL},
m AS (SELECT seg, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3 FROM scaled GROUP BY seg)
SELECT coalesce(sum((x1 - m1) ^ 2 + (x2 - m2) ^ 2 + (x3 - m3) ^ 2), 0.0) AS wcss FROM scaled JOIN m USING (seg)"""

CLUSTER_SILHOUETTE_SQL = f"""
WITH {SCALED_CTE_SQL},
st AS (SELECT seg, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3,
              sum(x1 * x1 + x2 * x2 + x3 * x3) AS q FROM scaled GROUP BY seg),
d AS (
  SELECT p.CustomerID, p.seg AS own, st.seg AS other, st.n,
         (p.x1 * p.x1 + p.x2 * p.x2 + p.x3 * p.x3) - 2.0 * (p.x1 * st.s1 + p.x2 * st.s2 + p.x3 * st.s3) / st.n + st.q / st.n AS msd
  FROM scaled p, st
),
ab AS (
  SELECT CustomerID,
         max(CASE WHEN own = other THEN n END) AS n_own,
         max(CASE WHEN own = other THEN n * msd / (n - 1) END) AS a,
         min(CASE WHEN own <> other THEN msd END) AS b
  FROM d GROUP BY CustomerID
)
SELECT CASE WHEN (SELECT count(*) FROM st) >= 2 THEN
         avg(CASE WHEN n_own <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM ab"""


def _staged(customers: DataFrame) -> DataFrame:
    """Write a customer table once, for steps that read it several times."""
    spark = customers.sparkSession
    return spark.read.parquet(write_parquet(customers, work_dir(spark, "customers")))


def segment_profile_summary(spark: SparkSession, tables_dir: str, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Averages and customer count per rule segment, labelled from the averages."""
    labeled = seg.with_rule_segment_number(customer_rule_labels(spark, tables_dir, rules))
    return seg.segment_profiles(labeled, rules)


def rule_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and their share in each rule segment."""
    return seg.label_counts(customer_rule_labels(spark, tables_dir))


def label_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's rule segment and its label number (most common first)."""
    labeled = _staged(customer_rule_labels(spark, tables_dir).select("CustomerID", "Segment_Label"))
    return seg.with_label_index(labeled).select("CustomerID", "Segment_Label", "label")


def hashed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the customers."""
    return with_split(rfm_features(spark, tables_dir).select("CustomerID"))


def _test_churn(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Test customers with churn flag and frequency, from one customer aggregate.

    The churn flag is "recency above ``days``" (0 when recency is unknown),
    so both columns come from the same RFM row without a join.
    """
    rfm = rfm_from_totals(customer_totals(clean_invoice_lines(spark, tables_dir)))
    flagged = rfm.select("CustomerID", F.when(F.col("Recency") > days, 1).otherwise(0).alias("is_churned"), "Frequency")
    return with_split(flagged).filter(F.col("split") == "test")


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the rule 'churned when fewer than 10 lines'."""
    test = _test_churn(spark, tables_dir)
    pred = test.withColumn("prediction", F.when(F.col("Frequency") < 10, 1).otherwise(0))
    return accuracy(pred, "is_churned", "prediction")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC of ``-Frequency`` as a churn score."""
    test = _staged(_test_churn(spark, tables_dir)).withColumn("score", -F.col("Frequency"))
    return ranking.roc_auc(test, "score", "is_churned")


def scaled_labeled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no null feature: label, rule segment number and scaled features."""
    labeled = seg.with_rule_segment_number(customer_rule_labels(spark, tables_dir))
    return clu.scale_features(labeled)


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend divided by their standard deviations."""
    return clu.scale_features(customer_rule_labels(spark, tables_dir), keep=[])


def cluster_wcss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the rule-segment assignment."""
    return clu.cluster_wcss(_staged(scaled_labeled_customers(spark, tables_dir)), "Customer_Segment")


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the rule-segment assignment."""
    return clu.cluster_silhouette(_staged(scaled_labeled_customers(spark, tables_dir)), "Customer_Segment")
