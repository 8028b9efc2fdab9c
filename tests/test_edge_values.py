"""Prices no decimal holds, unusual CSV and workbooks, and damaged members; all inputs are made up for the tests."""

from __future__ import annotations

import io
import zipfile

import pytest
from rows import line, lines_df

from basketlens.functions.dates import iso_timestamp
from basketlens.operators import cleaning, features


def test_spend_of_tiny_huge_and_missing_prices(spark):
    rows = [line("1", qty=1_000_000, price=1e-7, customer="tiny"), line("2", price=1e12, customer="huge"), line("3", price=2.5, customer="huge"), line("4", price=float("nan"), customer="nan"), line("5", price=None, customer="none")]
    totals = {r.CustomerID: r.Monetary for r in features.customer_totals(cleaning.clean_lines(lines_df(spark, rows))).collect()}
    assert totals["tiny"] == pytest.approx(0.1) and totals["huge"] == 1e12 + 2.5 and totals["none"] is None and totals["nan"] != totals["nan"]


def test_iso_time_ends_with_its_seconds(spark):
    times = spark.createDataFrame([("2022-01-02 03:04:05",), ("2022-01-02 03:04:05\n",)], "t string").select(iso_timestamp("t").alias("t")).collect()
    assert times[0].t is not None and times[1].t is None


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as made:
        for name, data in members.items():
            made.writestr(name.replace("_", "."), data)
    return out.getvalue()
