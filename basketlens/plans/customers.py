"""Jobs that turn clean invoice lines into customer features and revenue series."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.rules import DEFAULT_RULES, SegmentRules
from basketlens.operators import features as feat
from basketlens.operators.cleaning import parse_invoice_date
from basketlens.operators.segments import rule_labels
from basketlens.plans.cleaning import CLEAN_LINES_SQL, clean_invoice_lines, invoice_cleaning
from basketlens.session import work_dir
from basketlens.sources.files import write_parquet
from basketlens.sources.tables import read_table
from basketlens.streaming.jobs import merge_new_lines

log = logging.getLogger("basketlens")

# Exact spend total in DuckDB, matching the decimal sum of the Spark jobs.
SPEND_TOTAL_SQL = "CAST(sum(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)"

# Per-customer totals and the report date over the clean lines.
CUSTOMER_TOTALS_SQL = f"""{CLEAN_LINES_SQL},
totals AS (
  SELECT CustomerID, max(InvoiceDate) AS LastPurchase, count(*) AS Frequency, {SPEND_TOTAL_SQL} AS Monetary
  FROM clean GROUP BY CustomerID
),
anchor AS (SELECT CAST(date_trunc('month', max(LastPurchase)) + INTERVAL 1 MONTH AS DATE) AS AnchorDate FROM totals)"""

# RFM per customer, usable as a CTE by later queries.
RFM_CTE_SQL = f"""{CUSTOMER_TOTALS_SQL},
rfm AS (
  SELECT CustomerID, CAST(date_diff('day', CAST(LastPurchase AS DATE), AnchorDate) AS INTEGER) AS Recency,
         Frequency, Monetary
  FROM totals, anchor
)"""

REPORT_ANCHOR_DATE_SQL = f"WITH {CUSTOMER_TOTALS_SQL} SELECT AnchorDate FROM anchor"

RFM_FEATURES_SQL = f"WITH {RFM_CTE_SQL} SELECT * FROM rfm"

RFM_INVOICE_FREQUENCY_SQL = f"""
WITH {CUSTOMER_TOTALS_SQL}
SELECT c.CustomerID, CAST(date_diff('day', CAST(max(c.InvoiceDate) AS DATE), any_value(a.AnchorDate)) AS INTEGER) AS Recency,
       count(DISTINCT c.InvoiceNo) AS Frequency,
       CAST(sum(CAST(c.Quantity AS DECIMAL(10,0)) * CAST(c.UnitPrice AS DECIMAL(18,6))) AS DOUBLE) AS Monetary
FROM clean c, anchor a GROUP BY c.CustomerID"""

CHURN_LABELS_SQL = f"""
WITH {CUSTOMER_TOTALS_SQL}
SELECT CustomerID, CAST(LastPurchase AS DATE) AS LastPurchase,
       CASE WHEN date_diff('day', CAST(LastPurchase AS DATE), AnchorDate) > 60 THEN 1 ELSE 0 END AS is_churned
FROM totals, anchor"""

WEEKLY_REVENUE_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT CAST(date_trunc('week', InvoiceDate) AS DATE) AS Date, {SPEND_TOTAL_SQL} AS Weekly_Revenue
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"""

WEEKLY_REVENUE_BY_COUNTRY_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT Country, CAST(date_trunc('week', InvoiceDate) AS DATE) AS Date, {SPEND_TOTAL_SQL} AS Weekly_Revenue
FROM clean GROUP BY 1, 2"""

LATE_LINE_REPORT_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts, LoadedAt
  FROM invoice_lines
)
SELECT CAST(date_trunc('week', ts) AS DATE) AS Date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(LoadedAt) - epoch_us(ts) > 86400000000) AS late_lines,
       max(epoch_us(LoadedAt) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM p WHERE ts IS NOT NULL GROUP BY 1"""


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_invoice_lines(spark, tables_dir)


def report_anchor_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report date: first day of the month after the latest clean invoice."""
    return feat.report_anchor(_clean(spark, tables_dir), "InvoiceDate")


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency (clean lines) and monetary value per customer."""
    return feat.rfm_features(_clean(spark, tables_dir))


def rfm_invoice_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per customer with frequency counted as distinct invoices."""
    return feat.rfm_features(_clean(spark, tables_dir), distinct_invoices=True)


def churn_labels(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Last purchase date and 60-day churn flag per customer."""
    return feat.churn_labels(_clean(spark, tables_dir), days)


def weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per Monday-start week, in week order."""
    return feat.weekly_revenue(_clean(spark, tables_dir)).orderBy(F.col("Date").asc_nulls_first())


def weekly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue per country, one series per country."""
    return feat.weekly_revenue(_clean(spark, tables_dir), keys=("Country",))


def approx_weekly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per week, about 1 % standard error."""
    return feat.weekly_active_customers(_clean(spark, tables_dir))


def customer_rule_labels(spark: SparkSession, tables_dir: str, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """RFM per customer with its rule segment."""
    return rule_labels(rfm_features(spark, tables_dir), rules)


def approx_monetary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spend quartiles per rule segment (rank error 0.01 %)."""
    return feat.spend_quartiles(customer_rule_labels(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice week: lines, lines loaded over a day late, and the largest delay."""
    return feat.late_line_report(parse_invoice_date(read_table(spark, tables_dir, "invoice_lines")))


def customer_feature_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None, days: int = 60, clean: DataFrame | None = None) -> DataFrame:
    """The feature stage: write RFM, churn and weekly revenue tables; return RFM.

    ``clean`` is a table as the cleaning stage writes it; when absent that
    stage runs first.  The three outputs read the written table.
    RFM and churn share one per-customer aggregate, which is written once
    as well, so the raw lines are deduplicated a single time.
    """
    base = out_dir or work_dir(spark, "features")
    clean = clean if clean is not None else invoice_cleaning(spark, tables_dir, out_dir=os.path.join(base, "clean_lines"))
    totals_path = write_parquet(feat.customer_totals(clean), os.path.join(base, "customer_totals"))
    totals = spark.read.parquet(totals_path)
    anchor = feat.report_anchor(totals).first()["AnchorDate"]
    log.info("report anchor date: %s", anchor)
    write_parquet(feat.rfm_from_totals(totals, anchor), os.path.join(base, "rfm_features"))
    write_parquet(feat.churn_from_totals(totals, days, anchor), os.path.join(base, "churn_features"))
    weekly = feat.weekly_revenue(clean).orderBy(F.col("Date").asc_nulls_first()).coalesce(1)
    write_parquet(weekly, os.path.join(base, "revenue_timeseries"))
    return spark.read.parquet(os.path.join(base, "rfm_features"))


# Per-customer state over the clean lines: last purchase time, lines, exact spend (DuckDB).
CUSTOMER_STATE_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT CustomerID, max(InvoiceDate) AS LastPurchase, count(*) AS Frequency, {SPEND_TOTAL_SQL} AS Monetary
FROM clean GROUP BY CustomerID"""


def customer_feature_merge(spark: SparkSession, tables_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Totals from lines loaded before a cutoff, merged with the lines loaded after it.

    The default cutoff is the median load time of the table, so both parts
    carry work.  The result equals totals rebuilt from all lines.
    """
    lines = read_table(spark, tables_dir, "invoice_lines")
    if cutoff is None:
        cutoff = lines.agg(F.percentile_approx(F.col("LoadedAt").cast("timestamp").cast("double"), 0.5).alias("t")).first()["t"]
        cutoff = F.timestamp_seconds(F.lit(cutoff)).cast("timestamp_ntz") if cutoff is not None else F.lit(None)
    table = os.path.join(out_dir or work_dir(spark, "customer_merge"), "customer_totals")
    return merge_new_lines(spark, lines, cutoff, table)
