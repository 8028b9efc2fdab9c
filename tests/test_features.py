"""Customer features and revenue series: boundaries and SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning as ops
from basketlens.operators import features as feat
from basketlens.plans import customers
from oracle import compare, duckdb_rows
from rows import line, lines_df

SQL_JOBS = [
    (customers.report_anchor_date, customers.REPORT_ANCHOR_DATE_SQL),
    (customers.rfm_features, customers.RFM_FEATURES_SQL),
    (customers.rfm_invoice_frequency, customers.RFM_INVOICE_FREQUENCY_SQL),
    (customers.churn_labels, customers.CHURN_LABELS_SQL),
    (customers.weekly_revenue, customers.WEEKLY_REVENUE_SQL),
    (customers.weekly_revenue_by_country, customers.WEEKLY_REVENUE_BY_COUNTRY_SQL),
    (customers.late_line_report, customers.LATE_LINE_REPORT_SQL),
    (customers.customer_feature_build, customers.RFM_FEATURES_SQL),
    (customers.customer_feature_merge, customers.CUSTOMER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql_statement(spark, small, odd, job, sql):
    for tables in (small, odd):
        compare(job(spark, tables), tables, sql)


def _clean(spark, rows):
    return ops.clean_lines(lines_df(spark, rows))


@pytest.mark.parametrize("last", ["2011-12-01 00:00:00", "2011-12-31 23:59:59"])
def test_anchor_is_first_of_next_month(spark, last):
    clean = _clean(spark, [line(date="2011-01-05 10:00:00"), line(date=last, stock="2")])
    assert feat.report_anchor(clean, "InvoiceDate").first()["AnchorDate"] == dt.date(2012, 1, 1)


def test_rfm_of_one_invoice(spark):
    rows = [line(stock=s, date="2011-12-09 23:59:00", qty=2, price=1.25) for s in ("a", "b", "c")]
    r = feat.rfm_features(_clean(spark, rows), anchor=dt.date(2012, 1, 1)).first()
    assert (r.Recency, r.Frequency, r.Monetary) == (23, 3, 7.5)


def test_frequency_by_distinct_invoice(spark):
    rows = [line(invoice="1", stock="a"), line(invoice="1", stock="b"), line(invoice="2", stock="a")]
    assert feat.rfm_features(_clean(spark, rows), distinct_invoices=True).first().Frequency == 2


def test_churn_threshold_is_strictly_more_than_60_days(spark):
    rows = [line(customer="a", date="2011-11-02 09:00:00"), line(customer="b", date="2011-11-01 09:00:00")]
    got = {r.CustomerID: r.is_churned for r in feat.churn_labels(_clean(spark, rows), anchor=dt.date(2012, 1, 1)).collect()}
    assert got == {"a": 0, "b": 1}


def test_weeks_start_on_monday_and_empty_weeks_are_absent(spark):
    rows = [line(date="2011-12-04 12:00:00", stock="a"), line(date="2011-12-05 12:00:00", stock="b"), line(date="2011-12-20 12:00:00", stock="c")]
    weeks = [r.Date for r in feat.weekly_revenue(_clean(spark, rows)).orderBy("Date").collect()]
    assert weeks == [dt.date(2011, 11, 28), dt.date(2011, 12, 5), dt.date(2011, 12, 19)]


def test_unparsed_times_form_a_null_week_and_null_recency(spark):
    rows = [line(customer="x", date="N/A"), line(customer="y")]
    weekly = {r.Date: r.Weekly_Revenue for r in feat.weekly_revenue(_clean(spark, rows)).collect()}
    assert None in weekly
    rfm = {r.CustomerID: r.Recency for r in feat.rfm_features(_clean(spark, rows)).collect()}
    assert rfm["x"] is None and rfm["y"] == 31


def test_spend_sums_are_exact(spark):
    rows = [line(stock=str(i), price=0.1, qty=1) for i in range(10)]
    assert feat.rfm_features(_clean(spark, rows)).first().Monetary == 1.0


def test_null_price_adds_nothing(spark):
    rows = [line(stock="a", price=None), line(stock="b", price=2.0, qty=3)]
    assert feat.rfm_features(_clean(spark, rows)).first().Monetary == 6.0
    only_null = feat.rfm_features(_clean(spark, [line(price=None)])).first()
    assert only_null.Monetary is None


def test_active_customer_estimate_within_five_percent(spark, small):
    est = {r.Date: r.active_customers for r in customers.approx_weekly_active_customers(spark, small).collect()}
    from basketlens.plans.cleaning import CLEAN_LINES_SQL

    _, exact = duckdb_rows(small, f"WITH {CLEAN_LINES_SQL} SELECT CAST(date_trunc('week', InvoiceDate) AS DATE), count(DISTINCT CustomerID) FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1")
    assert set(est) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n


def test_quartiles_are_members_within_rank_error(spark, small):
    labeled = customers.customer_rule_labels(spark, small)
    q = {r.Segment_Label: r for r in customers.approx_monetary_quantiles(spark, small).collect()}
    for label, row in q.items():
        values = sorted(v.Monetary for v in labeled.filter(F.col("Segment_Label") == label).collect() if v.Monetary is not None)
        n = len(values)
        tolerance = max(1, int(0.01 * n))
        for p, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert got in values
            rank = values.index(got)
            exact = max(0, min(n - 1, int(round(p * n)) - 1))
            assert abs(rank - exact) <= tolerance + 1
        assert row.q25 <= row.q50 <= row.q75
