"""Cohorts and scores against SQL statements and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from rows import line, lines_df

from basketlens.plans import loyalty
from oracle import compare


@pytest.mark.parametrize("job,sql", [(loyalty.cohort_retention, loyalty.COHORT_RETENTION_SQL), (loyalty.rfm_score_quintiles, loyalty.RFM_SCORE_QUINTILES_SQL), (loyalty.repurchase_curve, loyalty.REPURCHASE_CURVE_SQL)])
def test_matches_sql_statement(spark, small, odd, job, sql):
    for tables in (small, odd):
        compare(job(spark, tables), tables, sql)


def test_cohorts_and_scores_of_five_customers(spark, scratch):
    bought = {"a": ["2021-01", "2021-03"], "b": ["2021-01", "2021-02", "2021-04"], "c": ["2021-03"], "d": ["2021-04"], "e": ["2021-04"]}
    rows = [line(f"{c}{m}", date=f"{m}-1{i} 00:00:00", price=i + 1.0, customer=c) for i, (c, months) in enumerate(bought.items()) for m in months]
    lines_df(spark, rows).write.parquet(f"{scratch}/invoice_lines.parquet")
    january, march = dt.date(2021, 1, 1), dt.date(2021, 3, 1)
    found = sorted(tuple(r) for r in loyalty.cohort_retention(spark, scratch).collect())
    assert found == [(january, dt.date(2021, 2, 1), 2, 1, 0.5), (january, march, 2, 1, 0.5), (january, dt.date(2021, 4, 1), 2, 1, 0.5), (march, dt.date(2021, 4, 1), 1, 0, 0.0)]
    scores = {r.CustomerID: (r.R_Score, r.F_Score, r.M_Score) for r in loyalty.rfm_score_quintiles(spark, scratch).collect()}
    assert scores == {"a": (1, 4, 1), "b": (3, 5, 5), "c": (2, 1, 2), "d": (4, 1, 3), "e": (5, 1, 4)}
