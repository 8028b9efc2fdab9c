"""Cleaning: boundary rows, SQL statements on real tables, and invariants."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning as ops
from basketlens.plans import cleaning, storage
from basketlens.sources.tables import EXPORT_COLUMNS
from oracle import compare
from rows import line, lines_df

SQL_JOBS = [
    (cleaning.positive_quantity_filter, cleaning.POSITIVE_QUANTITY_SQL),
    (cleaning.known_customer_filter, cleaning.KNOWN_CUSTOMER_SQL),
    (cleaning.invoice_date_parse, cleaning.INVOICE_DATE_PARSE_SQL),
    (cleaning.exact_duplicate_removal, cleaning.EXACT_DUPLICATE_REMOVAL_SQL),
    (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (cleaning.export_column_projection, cleaning.EXPORT_COLUMN_PROJECTION_SQL),
    (cleaning.line_spend, cleaning.LINE_SPEND_SQL),
    (cleaning.line_quality_profile, cleaning.LINE_QUALITY_PROFILE_SQL),
    (cleaning.rejected_line_quarantine, cleaning.REJECTED_LINE_QUARANTINE_SQL),
    (cleaning.invoice_cleaning, cleaning.INVOICE_CLEANING_SQL),
    (storage.parquet_round_trip, storage.PARQUET_ROUND_TRIP_SQL),
    (storage.csv_round_trip, storage.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql_statement(spark, small, odd, job, sql):
    for tables in (small, odd):
        compare(job(spark, tables), tables, sql)


def test_clean_preview_order(spark, small):
    compare(cleaning.clean_preview(spark, small), small, cleaning.CLEAN_PREVIEW_SQL, ordered=True)


def test_filters_keep_only_positive_quantity_with_customer(spark):
    rows = [
        line(qty=-1), line(qty=0), line(qty=None), line(qty=1, stock="a"),
        line(qty=2, customer=None), line(qty=3, price=0.0, stock="b"),
    ]
    clean = ops.clean_lines(lines_df(spark, rows)).collect()
    assert sorted((r.StockCode, r.Quantity, r.UnitPrice) for r in clean) == [("a", 1, 1.0), ("b", 3, 0.0)]


def test_dedupe_judges_raw_text_and_every_export_column(spark):
    rows = [
        line(desc="MUG"), line(desc="MUG", source="f2"), line(desc="MUG "),
        line(date="2011-12-01T10:00:00"),
    ]
    clean = ops.clean_lines(lines_df(spark, rows)).collect()
    assert len(clean) == 3
    assert Counter(r.Description for r in clean) == Counter({"MUG": 2, "MUG ": 1})


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2011-12-09 23:59:00", dt.datetime(2011, 12, 9, 23, 59)),
        ("2011-12-09T23:59:00", dt.datetime(2011, 12, 9, 23, 59)),
        ("12/1/2010 8:26", None),
        ("2022-02-30 10:00:00", None),
        ("2022-2-03 10:00:00", None),
        ("2022-02-03 24:00:00", None),
        (" 2022-02-03 10:00:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_invoice_time_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "InvoiceDate string")
    assert ops.parse_invoice_date(df).first()["InvoiceDate"] == expected


def test_extra_time_layout(spark):
    df = spark.createDataFrame([("12/1/2010 8:26",), ("2011-01-02 03:04:05",), ("13/45/2010 8:26",)], "InvoiceDate string")
    got = [r.InvoiceDate for r in ops.parse_invoice_date(df, "M/d/yyyy H:mm").collect()]
    assert got == [dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2011, 1, 2, 3, 4, 5), None]


def test_quarantine_and_kept_rows_rebuild_the_input(spark, odd):
    raw = cleaning.read_table(spark, odd, "invoice_lines")
    quarantined = cleaning.rejected_line_quarantine(spark, odd)
    kept = ops.clean_lines(raw).select(*EXPORT_COLUMNS)
    as_text = [F.col(c).cast("string") for c in EXPORT_COLUMNS]
    everything = Counter(tuple(r) for r in raw.select(*as_text).collect())
    removed = Counter(tuple(r) for r in quarantined.select(*as_text).collect())
    kept_parsed = Counter(tuple(r) for r in ops.distinct_export_rows(ops.known_customer(ops.positive_quantity(raw))).select(*as_text).collect())
    assert everything == removed + kept_parsed
    assert kept.count() == sum(kept_parsed.values())


def test_keeper_is_earliest_load(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [line(loaded=late, source="resend"), line(loaded=early, source="f1"), line(loaded=early, source="f1")]
    out = ops.rejected_lines(lines_df(spark, rows)).collect()
    assert sorted((r.SourceFile, r.reason) for r in out) == [("f1", "duplicate"), ("resend", "duplicate")]


def test_replicated_rows_spread_large_counts(spark):
    df = spark.createDataFrame([("a", 250), ("b", 0), ("c", 1)], "k string, n long")
    out = ops.replicate_rows(df, "n", chunk=100)
    assert Counter(r.k for r in out.collect()) == Counter({"a": 250, "c": 1})


def test_results_do_not_depend_on_partitioning(spark, small):
    one = cleaning.clean_invoice_lines(spark, small)
    raw = cleaning.read_table(spark, small, "invoice_lines").repartition(7, "Country")
    other = ops.clean_lines(raw)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)


def test_quality_profile_lists_every_defect(spark):
    rows = [line(qty=None, customer="12.0"), line(qty=None, customer="12.0"), line(price=-1.0, date="N/A")]
    profile = {r.defect: r.line_count for r in ops.line_quality_profile(lines_df(spark, rows)).collect()}
    assert profile["quantity_null"] == 2
    assert profile["customer_decimal_suffix"] == 2
    assert profile["repeated"] == 1
    assert profile["date_unparsed"] == 1
    assert profile["price_negative"] == 1
    assert profile["description_null"] == 0
    assert len(profile) == len(ops.DEFECTS)
