"""Stage tables on storage: Parquet and CSV round trips of invoice lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import work_dir
from basketlens.sources.files import read_csv, write_csv, write_parquet
from basketlens.sources.tables import EXPORT_COLUMNS, EXPORT_SCHEMA, read_table

PARQUET_ROUND_TRIP_SQL = "SELECT * FROM invoice_lines"

CSV_ROUND_TRIP_SQL = "SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines"


def parquet_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write invoice lines to a folder as Parquet, replacing its contents, and read them back."""
    target = os.path.join(out_dir or work_dir(spark, "parquet_copy"), "invoice_lines")
    write_parquet(read_table(spark, tables_dir, "invoice_lines"), target)
    return spark.read.parquet(target)


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the export columns as CSV with a header and read them back typed."""
    target = os.path.join(out_dir or work_dir(spark, "csv_copy"), "invoice_lines_csv")
    write_csv(read_table(spark, tables_dir, "invoice_lines").select(*EXPORT_COLUMNS), target)
    return read_csv(spark, target, EXPORT_SCHEMA)
