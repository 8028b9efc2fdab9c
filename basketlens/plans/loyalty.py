"""Jobs on how customers return, what they buy next and how they rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import month_after
from basketlens.functions.money import spend_total
from basketlens.operators.lifetime import expect_purchases
from basketlens.operators.ranking import running_totals
from basketlens.operators.recommend import recommend
from basketlens.operators.sequences import common_sequences
from basketlens.plans.cleaning import CLEAN_LINES_SQL, clean_invoice_lines
from basketlens.plans.customers import RFM_FEATURES_SQL, rfm_features
from basketlens.session import work_dir
from basketlens.sources.files import stage_table, write_parquet

COHORT_RETENTION_SQL = f"""
WITH {CLEAN_LINES_SQL},
months AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month FROM clean WHERE InvoiceDate IS NOT NULL),
firsts AS (SELECT CustomerID, min(Month) AS CohortMonth FROM months GROUP BY CustomerID),
cohorts AS (SELECT CohortMonth, count(*) AS cohort_customers FROM firsts GROUP BY CohortMonth),
calendar AS (
  SELECT CohortMonth, cohort_customers, CAST(unnest(generate_series(CohortMonth + INTERVAL 1 MONTH, (SELECT max(Month) FROM months), INTERVAL 1 MONTH)) AS DATE) AS Month
  FROM cohorts
),
active AS (SELECT CohortMonth, Month, count(*) AS n FROM months JOIN firsts USING (CustomerID) GROUP BY 1, 2)
SELECT CohortMonth, Month, cohort_customers, coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_customers AS retention
FROM calendar LEFT JOIN active USING (CohortMonth, Month)"""


REPURCHASE_CURVE_SQL = f"""
WITH {CLEAN_LINES_SQL},
days AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS d FROM clean WHERE InvoiceDate IS NOT NULL),
placed AS (SELECT CustomerID, d, row_number() OVER (PARTITION BY CustomerID ORDER BY d) AS i FROM days),
waits AS (
  SELECT a.CustomerID, coalesce(b.d, (SELECT max(d) FROM days)) - a.d AS days, b.d IS NOT NULL AS again
  FROM placed a LEFT JOIN placed b ON a.CustomerID = b.CustomerID AND b.i = 2 WHERE a.i = 1
),
counted AS (
  SELECT days, count(*) FILTER (WHERE again) AS returned, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk FROM waits GROUP BY days
)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS not_returned
FROM counted WHERE returned > 0"""


def _cuts_sql(column: str) -> str:
    """Number of the column's cut points below a customer's value."""
    ranked = f"SELECT {column} AS v, count(*) OVER (ORDER BY {column}) AS upto, count(*) OVER () AS n FROM rfm WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))"
    return " + ".join(f"CAST((SELECT min(v) FROM ({ranked}) WHERE 100 * upto >= {p} * n) < {column} AS INT)" for p in (20, 40, 60, 80))


RFM_SCORE_QUINTILES_SQL = f"""
WITH rfm AS ({RFM_FEATURES_SQL})
SELECT CustomerID, Recency, Frequency, Monetary, 5 - ({_cuts_sql("Recency")}) AS R_Score,
       1 + {_cuts_sql("Frequency")} AS F_Score, 1 + {_cuts_sql("Monetary")} AS M_Score
FROM rfm"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new customers that buy again in every later month.

    The lines are reduced to one row per customer, holding its months; a month
    without buyers has a row with 0.
    """
    dated = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    months = dated.groupBy("CustomerID").agg(F.collect_set(F.trunc("InvoiceDate", "month")).alias("months"))
    customers = months.select(F.array_min("months").alias("CohortMonth"), F.explode("months").alias("Month"))
    active = customers.groupBy("CohortMonth", "Month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.filter("Month = CohortMonth").select("CohortMonth", F.col("active_customers").alias("cohort_customers"))
    latest = active.agg(F.max("Month").alias("latest"))  # one row
    later = F.explode(F.sequence(F.add_months("CohortMonth", 1), F.col("latest"), F.expr("interval 1 month")))
    calendar = sizes.crossJoin(F.broadcast(latest)).filter("CohortMonth < latest").select("CohortMonth", later.alias("Month"), "cohort_customers")
    counted = F.coalesce("active_customers", F.lit(0)).cast("long")
    return calendar.join(active, ["CohortMonth", "Month"], "left").select(
        "CohortMonth", "Month", "cohort_customers", counted.alias("active_customers"), (counted / F.col("cohort_customers")).alias("retention")
    )


def _cut_points(customers: DataFrame, column: str) -> DataFrame:
    """One row: the smallest values that 20, 40, 60 and 80 % of the customers with a value don't exceed."""
    known = customers.filter(F.col(column).isNotNull() & ~F.isnan(F.col(column).cast("double")))
    counts = running_totals(known.groupBy(column).agg(F.count(F.lit(1)).alias("n")), column, ["n"])
    total = known.agg(F.count(F.lit(1)).alias("total"))  # one row
    reached = F.col("n") + F.col("n_before")
    points = [F.min(F.when(100 * reached >= p * F.col("total"), F.col(column))) for p in (20, 40, 60, 80)]
    return counts.crossJoin(F.broadcast(total)).agg(F.array(*points).alias(f"_{column}"))


def rfm_score_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's RFM with scores from 1 to 5, 5 being the most recent, frequent or valuable fifth."""
    customers = spark.read.parquet(write_parquet(rfm_features(spark, tables_dir), work_dir(spark, "scored_customers")))
    scored = customers
    for column in ("Recency", "Frequency", "Monetary"):
        scored = scored.crossJoin(F.broadcast(_cut_points(customers, column)))

    def below(column: str) -> Column:
        known = F.col(column).isNotNull() & ~F.isnan(F.col(column).cast("double"))
        return F.when(known, F.size(F.filter(f"_{column}", lambda cut: cut < F.col(column))))

    return scored.select(
        *customers.columns, (5 - below("Recency")).alias("R_Score"), (1 + below("Frequency")).alias("F_Score"), (1 + below("Monetary")).alias("M_Score")
    )


def repurchase_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new customers still to buy again, by days since their first purchase.

    A product-limit estimate: customers who have not bought again count as long as they were observed.
    The windows run over one row per number of days.
    """
    dated = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    customers = dated.groupBy("CustomerID").agg(F.sort_array(F.collect_set(F.to_date("InvoiceDate"))).alias("dates"))
    bought = stage_table(customers.select(F.get("dates", F.lit(0)).alias("first"), F.get("dates", F.lit(1)).alias("second"), F.array_max("dates").alias("last")), work_dir(spark, "purchase_days"))
    latest = bought.agg(F.max("last").alias("latest"))  # one row
    waits = bought.crossJoin(F.broadcast(latest)).select(F.date_diff(F.coalesce("second", "latest"), "first").alias("days"), F.col("second").isNotNull().alias("again"))
    counted = waits.groupBy("days").agg(F.count("*").alias("customers"), F.count_if("again").alias("returned"))
    at_risk = counted.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("days")))).filter("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", left.alias("not_returned"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Per customer: the chance of still being active, and purchases and spend to expect in the next ``days`` days.

    A purchase is a day with clean lines.  The forecast starts on the first
    day of the month after the latest purchase of any customer.
    """
    dated = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    day = F.to_date("InvoiceDate")
    totals = stage_table(dated.groupBy("CustomerID").agg(F.min(day).alias("first"), F.max(day).alias("last"), F.count_distinct(day).alias("n"), spend_total().alias("spend")), work_dir(spark, "purchase_histories"))
    anchor = totals.agg(month_after(F.max("last")).alias("anchor"))  # one row
    customers = totals.crossJoin(F.broadcast(anchor)).select(
        "CustomerID", (F.col("n") - 1).alias("repeat_days"), F.date_diff("last", "first").alias("active_span"), F.date_diff("anchor", "first").alias("age"), (F.col("spend") / F.col("n")).alias("day_spend")
    )
    expected = expect_purchases(customers, days)
    return expected.select(*customers.columns, "p_alive", "expected_purchases", (F.col("expected_purchases") * F.col("day_spend")).alias("expected_spend"), "r", "alpha", "a", "b")


def purchase_sequences(spark: SparkSession, tables_dir: str, max_gap_days: int = 30, min_share: float = 0.05) -> DataFrame:
    """Products that many customers buy one after another on later days, each at most ``max_gap_days`` after the one before."""
    dated = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    days = F.collect_set(F.unix_date(F.to_date("InvoiceDate"))).alias("days")
    bought = stage_table(dated.groupBy("CustomerID", "StockCode").agg(days), work_dir(spark, "product_days"))
    return common_sequences(bought, bought.select("CustomerID").distinct().count(), max_gap_days, min_share)


def product_recommendations(spark: SparkSession, tables_dir: str, count: int = 10) -> DataFrame:
    """The ``count`` products per customer that fit best among those they never bought, best first."""
    lines = clean_invoice_lines(spark, tables_dir)
    bought = lines.groupBy("CustomerID", "StockCode").agg(F.count(F.lit(1)).alias("times"))
    return recommend(stage_table(bought, work_dir(spark, "bought_products")), count)
