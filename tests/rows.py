"""Builders of small invoice-line tables for tests.

Every line built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
    "UnitPrice double, CustomerID string, Country string, SourceFile string, LoadedAt timestamp_ntz"
)

LOADED = dt.datetime(2024, 1, 1, 0, 0, 0)


def line(invoice="1", stock="10001", desc="MUG", qty=1, date="2011-12-01 10:00:00", price=1.0, customer="c1", country="UK", source="f1", loaded=LOADED):
    return (invoice, stock, desc, qty, date, price, customer, country, source, loaded)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)
