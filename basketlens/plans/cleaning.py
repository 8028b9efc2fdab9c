"""Jobs over raw invoice lines: filters, parsing, deduplication, audits.

Each job takes a session and the folder holding the input tables, and
returns a DataFrame.  Jobs that the business runs as a stage also write
their table (below ``out_dir`` or a fresh folder under the session's
checkpoint folder) and return the table read back, which cuts the lineage
for whatever runs next.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning as ops
from basketlens.session import work_dir
from basketlens.sources.files import write_parquet
from basketlens.sources.tables import EXPORT_COLUMNS, read_table

log = logging.getLogger("basketlens")

# ISO invoice time text to a timestamp, null for any other text (DuckDB).
ISO_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)

# Clean lines: filters, distinct export rows on the raw text, then the parse.
CLEAN_LINES_SQL = f"""
clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, {ISO_TIMESTAMP_SQL} AS InvoiceDate,
         UnitPrice, CustomerID, Country
  FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
        FROM invoice_lines WHERE Quantity > 0 AND CustomerID IS NOT NULL) d
)"""

POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE Quantity > 0"

KNOWN_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL"

INVOICE_DATE_PARSE_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, {ISO_TIMESTAMP_SQL} AS InvoiceDate,
       UnitPrice, CustomerID, Country, SourceFile, LoadedAt
FROM invoice_lines"""

EXACT_DUPLICATE_REMOVAL_SQL = """
SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines"""

INVOICE_CLEANING_SQL = f"WITH {CLEAN_LINES_SQL} SELECT * FROM clean"

CLEANING_AUDIT_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT (SELECT count(*) FROM invoice_lines) AS rows_in,
       (SELECT count(*) FROM clean) AS rows_out,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM clean) AS rows_dropped"""

CLEAN_PREVIEW_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT * FROM clean
ORDER BY InvoiceDate NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Description NULLS FIRST,
         Quantity NULLS FIRST, UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST
LIMIT 5"""

EXPORT_COLUMN_PROJECTION_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoice_date, UnitPrice AS unit_price, CustomerID AS customer_id, Country AS country
FROM invoice_lines"""

LINE_SPEND_SQL = "SELECT *, CAST(Quantity * UnitPrice AS DOUBLE) AS TotalSpend FROM invoice_lines"

LINE_QUALITY_PROFILE_SQL = f"""
WITH t AS (SELECT * FROM invoice_lines),
g AS (SELECT count(*) AS n FROM t GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country)
SELECT * FROM (VALUES
  ('quantity_null', (SELECT count(*) FROM t WHERE Quantity IS NULL)),
  ('quantity_zero', (SELECT count(*) FROM t WHERE Quantity = 0)),
  ('quantity_negative', (SELECT count(*) FROM t WHERE Quantity < 0)),
  ('customer_null', (SELECT count(*) FROM t WHERE CustomerID IS NULL)),
  ('customer_decimal_suffix', (SELECT count(*) FROM t WHERE suffix(CustomerID, '.0'))),
  ('date_null', (SELECT count(*) FROM t WHERE InvoiceDate IS NULL)),
  ('date_unparsed', (SELECT count(*) FROM t WHERE InvoiceDate IS NOT NULL AND ({ISO_TIMESTAMP_SQL}) IS NULL)),
  ('price_null', (SELECT count(*) FROM t WHERE UnitPrice IS NULL)),
  ('price_zero', (SELECT count(*) FROM t WHERE UnitPrice = 0)),
  ('price_negative', (SELECT count(*) FROM t WHERE UnitPrice < 0)),
  ('description_null', (SELECT count(*) FROM t WHERE Description IS NULL)),
  ('repeated', (SELECT coalesce(sum(n - 1), 0) FROM g))
) v(defect, line_count)"""

REJECTED_LINE_QUARANTINE_SQL = """
WITH t AS (SELECT * FROM invoice_lines),
bad AS (
  SELECT *, CASE WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity_not_positive' ELSE 'customer_missing' END AS reason
  FROM t WHERE Quantity IS NULL OR Quantity <= 0 OR CustomerID IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
                               ORDER BY LoadedAt, SourceFile) AS rn
  FROM t WHERE Quantity > 0 AND CustomerID IS NOT NULL
)
SELECT * FROM bad
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, SourceFile, LoadedAt, 'duplicate'
FROM ranked WHERE rn > 1"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def positive_quantity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with a positive quantity, all columns unchanged."""
    return ops.positive_quantity(_lines(spark, tables_dir))


def known_customer_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that name a customer, all columns unchanged."""
    return ops.known_customer(_lines(spark, tables_dir))


def invoice_date_parse(spark: SparkSession, tables_dir: str, extra_format: str | None = None) -> DataFrame:
    """Every invoice line with its time text parsed (null where it does not parse)."""
    return ops.parse_invoice_date(_lines(spark, tables_dir), extra_format)


def exact_duplicate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct combination of the eight export columns."""
    return ops.distinct_export_rows(_lines(spark, tables_dir))


def clean_invoice_lines(spark: SparkSession, tables_dir: str, extra_format: str | None = None) -> DataFrame:
    """Clean lines, lazily (no table written)."""
    return ops.clean_lines(_lines(spark, tables_dir), extra_format)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines in, clean lines out, lines dropped."""
    return ops.cleaning_audit(_lines(spark, tables_dir))


def clean_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five clean lines in a fixed total order."""
    return ops.clean_preview(clean_invoice_lines(spark, tables_dir))


def export_column_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export columns under snake-case names, load columns dropped."""
    return ops.export_columns_snake_case(_lines(spark, tables_dir))


def line_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line plus its spend."""
    return ops.with_line_spend(_lines(spark, tables_dir))


def line_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per defect kind, to watch the raw feed."""
    return ops.line_quality_profile(_lines(spark, tables_dir))


def rejected_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the removed lines with the reason of each, and return that table."""
    target = out_dir or work_dir(spark, "quarantine")
    write_parquet(ops.rejected_lines(_lines(spark, tables_dir)), target)
    return spark.read.parquet(target)


def invoice_cleaning(spark: SparkSession, tables_dir: str, out_dir: str | None = None, extra_format: str | None = None) -> DataFrame:
    """The cleaning stage: write the clean table (replacing it), log counts, show a preview.

    Rows in and rows kept are counted by observations attached to the write
    itself, so the raw table is scanned once.
    """
    target = out_dir or work_dir(spark, "clean_lines")
    counts = Observation()
    raw = _lines(spark, tables_dir).observe(counts, F.count(F.lit(1)).alias("rows_in"))
    kept = Observation()
    clean = ops.clean_lines(raw, extra_format).observe(kept, F.count(F.lit(1)).alias("rows_out"))
    write_parquet(clean, target)
    rows_in, rows_out = counts.get["rows_in"], kept.get["rows_out"]
    log.info("cleaning: %d rows in, %d kept, %d dropped", rows_in, rows_out, rows_in - rows_out)
    result = spark.read.parquet(target).select(*EXPORT_COLUMNS)
    log.info("first clean rows:\n%s", "\n".join(str(r) for r in ops.clean_preview(result).collect()))
    return result
