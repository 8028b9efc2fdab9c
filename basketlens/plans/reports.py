"""Business reports beside the main stages: returns, net revenue and segment mix.

The standard cleaning drops returns (non-positive quantities) instead of
netting them.  These reports keep both directions: they take lines with a
known customer and a non-zero quantity, remove exact repeats of the export
columns, and parse the invoice time as the cleaning does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import month_after, week_start
from basketlens.functions.money import MONEY_TYPE, exact_spend, inexact_spend, money_total, spend_total
from basketlens.functions.rules import DEFAULT_RULES, SegmentRules
from basketlens.operators.cleaning import distinct_export_rows, known_customer, parse_invoice_date
from basketlens.operators.segments import rule_labels
from basketlens.plans.cleaning import CLEAN_LINES_SQL, ISO_TIMESTAMP_SQL, clean_invoice_lines
from basketlens.plans.customers import SPEND_TOTAL_SQL, customer_rule_labels
from basketlens.plans.segments import LABELED_CTE_SQL, RULE_CASE_SQL
from basketlens.session import work_dir
from basketlens.sources.files import stage_table
from basketlens.sources.tables import read_table

# Lines in both directions: known customer, non-zero quantity, repeats removed (DuckDB).
SIGNED_LINES_SQL = f"""signed AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, {ISO_TIMESTAMP_SQL} AS InvoiceDate, UnitPrice, CustomerID, Country
  FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
        FROM invoice_lines WHERE Quantity <> 0 AND CustomerID IS NOT NULL) d
)"""

NET_WEEKLY_REVENUE_SQL = f"""
WITH {SIGNED_LINES_SQL}
SELECT CAST(date_trunc('week', InvoiceDate) AS DATE) AS Date,
       CAST(coalesce(sum(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,6))) FILTER (WHERE Quantity > 0), 0) AS DOUBLE) AS gross_revenue,
       CAST(coalesce(sum(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,6))) FILTER (WHERE Quantity < 0), 0) AS DOUBLE) AS returns,
       CAST(coalesce(sum(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,6))), 0) AS DOUBLE) AS net_revenue
FROM signed WHERE InvoiceDate IS NOT NULL GROUP BY 1"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
WITH {SIGNED_LINES_SQL}
SELECT StockCode,
       CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(-sum(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS units_returned,
       CASE WHEN coalesce(sum(Quantity) FILTER (WHERE Quantity > 0), 0) > 0
            THEN coalesce(-sum(Quantity) FILTER (WHERE Quantity < 0), 0) / sum(Quantity) FILTER (WHERE Quantity > 0) END AS return_rate
FROM signed GROUP BY StockCode"""

CUSTOMER_ID_NORMALISATION_SQL = """
WITH ids AS (
  SELECT CustomerID, regexp_replace(CustomerID, '\\.0$', '') AS base_id, count(*) AS lines
  FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
),
shared AS (SELECT base_id FROM ids GROUP BY base_id HAVING count(*) > 1)
SELECT base_id, CustomerID, lines FROM ids JOIN shared USING (base_id)"""

SEGMENT_MIX_BY_COUNTRY_SQL = f"""
WITH {LABELED_CTE_SQL},
by_country AS (
  SELECT CustomerID, Country, count(*) AS n FROM clean GROUP BY CustomerID, Country
),
home AS (
  SELECT CustomerID, Country FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country ASC NULLS LAST) AS rn FROM by_country
  ) r WHERE rn = 1
)
SELECT h.Country, l.Segment_Label, count(*) AS customers, CAST(sum(CAST(l.Monetary AS DECIMAL(38,6))) AS DOUBLE) AS spend
FROM labeled l JOIN home h USING (CustomerID) GROUP BY 1, 2"""

# Every customer's totals on every first of a month, from all lines before it (DuckDB).
SEGMENT_MIGRATION_SQL = f"""
WITH {CLEAN_LINES_SQL},
dated AS (SELECT * FROM clean WHERE InvoiceDate IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(InvoiceDate)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(InvoiceDate)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS "AsOf"
  FROM dated
),
rfm AS (
  SELECT "AsOf", CustomerID, date_diff('day', CAST(max(InvoiceDate) AS DATE), "AsOf") AS Recency, count(*) AS Frequency, {SPEND_TOTAL_SQL} AS Monetary
  FROM dated JOIN days ON InvoiceDate < "AsOf" GROUP BY "AsOf", CustomerID
),
labeled AS (SELECT *, {RULE_CASE_SQL} AS Segment_Label FROM rfm)
SELECT l."AsOf", p.Segment_Label AS Previous_Label, l.Segment_Label, count(*) AS customers
FROM labeled l LEFT JOIN labeled p ON p.CustomerID = l.CustomerID AND p."AsOf" = l."AsOf" - INTERVAL 1 MONTH
GROUP BY 1, 2, 3"""

PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH {CLEAN_LINES_SQL},
baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE InvoiceNo IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM baskets),
held AS (SELECT StockCode, count(*) AS n FROM baskets GROUP BY StockCode),
pairs AS (
  SELECT a.StockCode AS StockCode_A, b.StockCode AS StockCode_B, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2
)
SELECT StockCode_A, StockCode_B, baskets, baskets / total.n AS support, baskets / ha.n AS confidence_ab,
       baskets / hb.n AS confidence_ba, baskets * total.n / (ha.n * hb.n) AS lift
FROM pairs JOIN held ha ON ha.StockCode = StockCode_A JOIN held hb ON hb.StockCode = StockCode_B, total"""


def signed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and returns with a known customer, exact repeats removed, time parsed."""
    raw = read_table(spark, tables_dir, "invoice_lines").filter(F.col("Quantity") != 0)
    return parse_invoice_date(distinct_export_rows(known_customer(raw)))


def net_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: gross sales, returns (negative) and net revenue, summed exactly."""
    lines = signed_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())

    def total(cond=None):
        return F.coalesce(spend_total(cond), F.lit(0.0))

    return lines.groupBy(week_start("InvoiceDate").alias("Date")).agg(
        total(F.col("Quantity") > 0).alias("gross_revenue"),
        total(F.col("Quantity") < 0).alias("returns"),
        total().alias("net_revenue"),
    )


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock code: units sold, units returned and returned / sold."""
    q = F.col("Quantity")
    totals = signed_lines(spark, tables_dir).groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("units_returned"),
    )
    rate = F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold"))
    return totals.withColumn("return_rate", rate.cast("double"))


def segment_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and spend per rule segment and home country.

    A customer's home country is the one with most of its clean lines (ties
    by country name); found by grouping, so no customer's lines are gathered
    in one task.
    """
    per_country = clean_invoice_lines(spark, tables_dir).groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("n"))
    best = per_country.groupBy("CustomerID").agg(F.max("n").alias("_top"))
    home_country = (
        per_country.join(best, "CustomerID")
        .filter(F.col("n") == F.col("_top"))
        .groupBy("CustomerID")
        .agg(F.min_by("Country", F.struct(F.col("Country").isNull(), F.col("Country"))).alias("Country"))
    )
    labeled = customer_rule_labels(spark, tables_dir)
    return labeled.join(home_country, "CustomerID").groupBy("Country", "Segment_Label").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum(F.col("Monetary").cast(MONEY_TYPE)).cast("double").alias("spend"),
    )


def segment_migration(spark: SparkSession, tables_dir: str, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Customers per rule segment on the first day of every month, by their segment a month before.

    Purchases are first totalled per customer and month; running totals over
    one customer's months then hold until its next active month.  A customer's
    window has at most one row per month of trading.  ``Previous_Label`` is
    null for customers without an earlier purchase.
    """
    dated = clean_invoice_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    monthly = stage_table(
        dated.groupBy("CustomerID", month_after("InvoiceDate").alias("From")).agg(
            F.max("InvoiceDate").alias("_last"), F.count(F.lit(1)).alias("_lines"), F.sum(exact_spend()).cast(MONEY_TYPE).alias("_exact"), F.sum(inexact_spend()).alias("_inexact")
        ),
        work_dir(spark, "customer_months"),
    )
    months = Window.partitionBy("CustomerID").orderBy("From")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.crossJoin(F.broadcast(monthly.agg(F.max("From").alias("_end")))).select(
        "CustomerID",
        "From",
        F.coalesce(F.add_months(F.lead("From").over(months), -1), F.col("_end")).alias("_until"),
        F.max("_last").over(so_far).alias("_last"),
        F.sum("_lines").over(so_far).alias("Frequency"),
        money_total(F.sum("_exact").over(so_far), F.sum("_inexact").over(so_far)).alias("Monetary"),
    )
    held = running.withColumn("AsOf", F.explode(F.expr("sequence(From, _until, interval 1 month)")))
    labeled = rule_labels(held.withColumn("Recency", F.datediff("AsOf", F.to_date("_last"))), rules)
    previous = F.lag("Segment_Label").over(Window.partitionBy("CustomerID").orderBy("AsOf"))
    return labeled.select("AsOf", previous.alias("Previous_Label"), "Segment_Label").groupBy("AsOf", "Previous_Label", "Segment_Label").agg(F.count(F.lit(1)).alias("customers"))


def product_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together: shared baskets, support, confidence both ways and lift over chance.

    A basket is the distinct stock codes of one invoice.  Baskets are written
    once and joined with themselves by invoice; pairs are counted map-side, and
    Spark splits the join where one invoice is very large.
    """
    lines = clean_invoice_lines(spark, tables_dir).select("InvoiceNo", "StockCode").filter(F.col("InvoiceNo").isNotNull())
    baskets = stage_table(lines.distinct(), work_dir(spark, "baskets"))
    total = baskets.agg(F.count_distinct("InvoiceNo").alias("_all"))
    products = baskets.filter(F.col("StockCode").isNotNull())
    holding = stage_table(products.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_n")), work_dir(spark, "product_baskets"))
    a, b = (products.select("InvoiceNo", F.col("StockCode").alias(f"StockCode_{side}")) for side in "AB")
    pairs = a.join(b, "InvoiceNo").filter("StockCode_A < StockCode_B").groupBy("StockCode_A", "StockCode_B").agg(F.count(F.lit(1)).alias("baskets"))
    for side in "AB":
        pairs = pairs.join(holding.select(F.col("StockCode").alias(f"StockCode_{side}"), F.col("_n").alias(f"_{side}")), f"StockCode_{side}")
    both = F.col("baskets")
    return pairs.crossJoin(F.broadcast(total)).select(
        "StockCode_A",
        "StockCode_B",
        "baskets",
        (both / F.col("_all")).alias("support"),
        (both / F.col("_A")).alias("confidence_ab"),
        (both / F.col("_B")).alias("confidence_ba"),
        (both * F.col("_all") / (F.col("_A").cast("double") * F.col("_B"))).alias("lift"),
    )


def customer_id_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that differ only by a trailing ``.0``, side by side with their line counts.

    Exports from tools that store ids as numbers write ``12345.0`` where
    others write ``12345``; the two are separate customers until someone
    decides to merge them.  One row per raw id whose base id has more than
    one spelling.
    """
    ids = (
        read_table(spark, tables_dir, "invoice_lines")
        .filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("base_id", F.regexp_replace("CustomerID", r"\.0$", ""))
    )
    shared = ids.groupBy("base_id").agg(F.count(F.lit(1)).alias("_spellings")).filter(F.col("_spellings") > 1)
    return ids.join(shared.select("base_id"), "base_id").select("base_id", "CustomerID", "lines")


def product_return_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link each return to the earlier sales of the same product to the same customer that it reverses.

    Returns take units in order of time, from the oldest sale on that has any left.  Units sold and units taken are then two
    rows of intervals on one line, and where a return's interval meets a sale's,
    it takes these units.  What a return can take is limited by what was sold before it,
    which a running minimum tells.  Units without a sale have a row of their own.
    """
    product = ["CustomerID", "StockCode"]
    lines = signed_lines(spark, tables_dir).filter(F.col("InvoiceDate").isNotNull())
    back, units = F.col("back"), F.col("units")
    moves = lines.groupBy(*product, "InvoiceNo", "InvoiceDate", (F.col("Quantity") < 0).alias("back")).agg(F.abs(F.sum("Quantity")).alias("units"))
    # Returns come before sales of the same moment, which they can't reverse.
    in_time = Window.partitionBy(*product).orderBy("InvoiceDate", F.desc("back"), "InvoiceNo")
    moves = moves.withColumns({"sold": F.sum(F.when(~back, units).otherwise(0)).over(in_time), "returned": F.sum(F.when(back, units).otherwise(0)).over(in_time)})
    short = F.when(back, F.col("sold") - F.col("returned"))

    def taken(upto: int) -> Column:
        return F.least(F.lit(0), F.min("short").over(in_time.rowsBetween(Window.unboundedPreceding, upto)))

    moves = moves.withColumn("short", short).withColumns({"end": F.col("returned") + taken(0), "start": F.when(back, F.col("returned") - units + taken(-1)).otherwise(F.col("sold") - units)})
    moves = stage_table(moves.select(*product, "InvoiceNo", "InvoiceDate", "back", "units", "start", "end"), work_dir(spark, "returned_units"))
    along = Window.partitionBy(*product).orderBy("start", "back", "InvoiceDate", "InvoiceNo")
    seen = along.rowsBetween(Window.unboundedPreceding, 0)
    parts = moves.filter("not back or end > start").select(
        *product,
        F.last(F.when(back, F.struct("InvoiceNo", "InvoiceDate", "end")), ignorenulls=True).over(seen).alias("r"),
        F.last(F.when(~back, F.struct("InvoiceNo", "InvoiceDate")), ignorenulls=True).over(seen).alias("s"),
        "start",
        F.lead("start").over(along).alias("next"),
    )
    linked = parts.select(
        *product, F.col("r.InvoiceNo").alias("ReturnInvoiceNo"), F.col("r.InvoiceDate").alias("ReturnDate"), F.col("s.InvoiceNo").alias("SaleInvoiceNo"), F.col("s.InvoiceDate").alias("SaleDate"),
        (F.least("next", "r.end") - F.col("start")).alias("units"),
    ).filter("ReturnInvoiceNo is not null and units > 0")
    alone = moves.filter("back and units > end - start").select(
        *product, F.col("InvoiceNo"), F.col("InvoiceDate"), F.lit(None).cast("string"), F.lit(None).cast(moves.schema["InvoiceDate"].dataType), F.col("units") - F.col("end") + F.col("start")
    )
    return linked.union(alone).withColumn("days_kept", F.date_diff("ReturnDate", "SaleDate"))
