"""Stage tables on a file system: Parquet and CSV.

Writes replace the target folder's contents whole (``mode("overwrite")``),
so a rerun after a failure never leaves a mix of old and new files.  CSV
uses ``"`` as both quote and escape character, so a quote inside a field is
doubled as other tools expect, and an empty string is written as ``""``
while a null stays an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlens.sources.tables import EXPORT_SCHEMA

NULL_MARK = "\u0000"

#: A CSV file with line breaks in quoted fields can't be split, so one task reads it whole.
ROWS_PER_CSV_FILE = 500_000

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the folder at ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the folder at ``path`` with ``df`` as CSV files of limited length, each with a header line."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Typed CSV scan with a header; fields that do not parse become null.

    An empty field reads as null and a quoted empty field (``""``) as an
    empty string: the parser marks empty fields with a NUL character, which
    written text never holds, and that marker is read as null.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", "")
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and column types inferred from the content."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and read it back.

    Later steps that make several passes (statistics, counts, model fits)
    then read the written table instead of recomputing its lineage, and a
    lost executor costs a re-read, not a recomputation from raw data.
    """
    return df.sparkSession.read.parquet(write_parquet(df, path))
