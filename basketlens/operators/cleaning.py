"""Cleaning raw invoice lines.

A clean line has a positive quantity and a known customer, appears once per
distinct combination of the eight export columns (judged on the raw text,
before any parsing) and has its invoice time parsed.  The steps are plain
column expressions and one grouping, so Catalyst pushes the two filters
into the Parquet scan and combines repeats map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import invoice_timestamp
from basketlens.functions.money import line_spend_value
from basketlens.sources.tables import EXPORT_COLUMNS

SNAKE_CASE = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

DEFECTS = [
    "quantity_null",
    "quantity_zero",
    "quantity_negative",
    "customer_null",
    "customer_decimal_suffix",
    "date_null",
    "date_unparsed",
    "price_null",
    "price_zero",
    "price_negative",
    "description_null",
    "repeated",
]


def positive_quantity(tx: DataFrame) -> DataFrame:
    """Rows with ``Quantity > 0``; null, zero and negative quantities go."""
    return tx.filter(F.col("Quantity") > 0)


def known_customer(tx: DataFrame) -> DataFrame:
    """Rows with a customer id; the id text is kept as it is."""
    return tx.filter(F.col("CustomerID").isNotNull())


def distinct_export_rows(tx: DataFrame) -> DataFrame:
    """One row per distinct combination of the export columns (nulls equal)."""
    return tx.select(*EXPORT_COLUMNS).dropDuplicates()


def parse_invoice_date(tx: DataFrame, extra_format: str | None = None) -> DataFrame:
    """Replace the ``InvoiceDate`` text with a timestamp; bad text becomes null."""
    return tx.withColumn("InvoiceDate", invoice_timestamp("InvoiceDate", extra_format))


def clean_lines(raw: DataFrame, extra_format: str | None = None) -> DataFrame:
    """Filter, deduplicate on the raw text, then parse the invoice time."""
    return (
        raw.transform(positive_quantity)
        .transform(known_customer)
        .transform(distinct_export_rows)
        .transform(lambda df: parse_invoice_date(df, extra_format))
    )


def with_line_spend(tx: DataFrame) -> DataFrame:
    """Add ``TotalSpend = Quantity x UnitPrice`` (null when either is null)."""
    return tx.withColumn("TotalSpend", line_spend_value())


def export_columns_snake_case(tx: DataFrame) -> DataFrame:
    """The export columns under lower snake-case names; load columns dropped."""
    return project_columns(tx, keep=EXPORT_COLUMNS, rename=SNAKE_CASE)


def project_columns(
    df: DataFrame,
    keep: list[str] | None = None,
    rename: dict[str, str] | None = None,
    drop: list[str] = (),
    drop_containing: list[str] = (),
) -> DataFrame:
    """Select ``keep`` (all when None), rename, drop names if present, drop names holding a substring."""
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(rename)
    doomed = [c for c in out.columns if c in set(drop) or any(part in c for part in drop_containing)]
    return out.drop(*doomed)


def _row_counts(raw: DataFrame) -> DataFrame:
    """Distinct export rows with how often each occurs (map-side combined)."""
    return raw.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out (clean rows), rows_dropped, in one shuffle."""
    kept = (F.col("Quantity") > 0) & F.col("CustomerID").isNotNull()
    return (
        _row_counts(raw)
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_in"),
            F.count(F.when(kept, F.lit(1))).cast("long").alias("rows_out"),
        )
        .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))
    )


def _defect_flags() -> dict[str, Column]:
    q, c, d, p = F.col("Quantity"), F.col("CustomerID"), F.col("InvoiceDate"), F.col("UnitPrice")
    return {
        "quantity_null": q.isNull(),
        "quantity_zero": q == 0,
        "quantity_negative": q < 0,
        "customer_null": c.isNull(),
        "customer_decimal_suffix": c.endswith(".0"),
        "date_null": d.isNull(),
        "date_unparsed": d.isNotNull() & invoice_timestamp(d).isNull(),
        "price_null": p.isNull(),
        "price_zero": p == 0,
        "price_negative": p < 0,
        "description_null": F.col("Description").isNull(),
    }


def line_quality_profile(raw: DataFrame) -> DataFrame:
    """Count of lines per defect kind (zero counts included), one shuffle."""
    counts = _row_counts(raw)
    aggs = [F.coalesce(F.sum(F.when(flag, F.col("n"))), F.lit(0)).cast("long").alias(name) for name, flag in _defect_flags().items()]
    aggs.append(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated"))
    wide = counts.agg(*aggs)
    return wide.unpivot([], DEFECTS, "defect", "line_count")


def clean_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` clean lines in a total order (a distributed top-k)."""
    order = [F.col(c).asc_nulls_first() for c in ["InvoiceDate"] + [c for c in EXPORT_COLUMNS if c != "InvoiceDate"]]
    return clean.orderBy(*order).limit(n)


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, spreading very large counts over tasks.

    Counts are first cut into chunks of at most ``chunk`` copies; the chunks
    are redistributed round-robin before they are expanded, so one row with
    a huge count does not leave all its copies to a single task.
    """
    n = F.col(count_col)
    chunks = (
        df.filter(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))))
        .withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("long")))).drop("_chunk", "_size", "_copy", count_col)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning removes, with the first rule it failed.

    ``quantity_not_positive`` and ``customer_missing`` are row filters.  Of
    the rows that pass them and are equal in the export columns, the one with
    the earliest ``LoadedAt`` (then smallest ``SourceFile``) is kept and the
    rest are ``duplicate``.  Lines whose hash occurs once are set aside first, so
    that only likely repeats are compared in full.  Fully identical rows are then
    collapsed into one row with a count, and the keeper is a minimum joined back; both
    combine map-side, so a line loaded very often is spread over tasks.  The copies are
    expanded again in chunks.
    """
    cols = EXPORT_COLUMNS + ["SourceFile", "LoadedAt"]
    reason = (
        F.when(F.col("Quantity").isNull() | (F.col("Quantity") <= 0), F.lit("quantity_not_positive"))
        .when(F.col("CustomerID").isNull(), F.lit("customer_missing"))
    )
    filtered = raw.select(*cols).withColumn("reason", reason).filter(F.col("reason").isNotNull())

    passing = raw.select(*cols).filter((F.col("Quantity") > 0) & F.col("CustomerID").isNotNull())
    # Without the price, whose equal values 0.0 and -0.0 differ in their bits.
    passing = passing.withColumn("_line", F.xxhash64(*[c for c in EXPORT_COLUMNS if c != "UnitPrice"]))
    likely = passing.groupBy("_line").agg(F.count(F.lit(1)).alias("_lines")).filter("_lines > 1").select("_line")
    per_load = passing.join(likely, "_line", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    load = F.struct(*[part for c in ("LoadedAt", "SourceFile") for part in (F.col(c).isNotNull(), F.col(c))])  # nulls first
    repeated = per_load.groupBy(*[F.col(c).alias(f"_{c}") for c in EXPORT_COLUMNS]).agg(F.min(load).alias("_first"), F.sum("n").alias("_copies")).filter("_copies > 1")
    loads = per_load.join(repeated, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EXPORT_COLUMNS])
    extra = loads.withColumn("n", F.col("n") - load.eqNullSafe(F.col("_first")).cast("int")).select(*cols, "n")
    duplicates = replicate_rows(extra, "n").withColumn("reason", F.lit("duplicate"))
    return filtered.unionByName(duplicates)
