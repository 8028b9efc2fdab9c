"""Access to the input tables.

Each input is one Parquet dataset named ``<table>.parquet`` inside a tables
folder.  Reads are lazy; Catalyst prunes columns and pushes filters down
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight columns of the retail export, in export order.
EXPORT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# Columns the loader adds to each line.
LOAD_COLUMNS = ["SourceFile", "LoadedAt"]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one input table from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
