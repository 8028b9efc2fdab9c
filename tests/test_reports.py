"""Returns, net revenue and segment mix against SQL statements and hand-made rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from basketlens.plans import reports
from oracle import compare
from rows import line, lines_df

SQL_JOBS = [
    (reports.net_weekly_revenue, reports.NET_WEEKLY_REVENUE_SQL),
    (reports.return_rate_by_product, reports.RETURN_RATE_BY_PRODUCT_SQL),
    (reports.segment_mix_by_country, reports.SEGMENT_MIX_BY_COUNTRY_SQL),
    (reports.segment_migration, reports.SEGMENT_MIGRATION_SQL),
    (reports.product_pair_affinity, reports.PRODUCT_PAIR_AFFINITY_SQL),
    (reports.customer_id_normalisation, reports.CUSTOMER_ID_NORMALISATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql_statement(spark, small, odd, job, sql):
    for tables in (small, odd):
        compare(job(spark, tables), tables, sql)


def test_net_revenue_is_gross_plus_returns(spark, small):
    for row in reports.net_weekly_revenue(spark, small).collect():
        assert row.returns <= 0 <= row.gross_revenue
        assert row.net_revenue == pytest.approx(row.gross_revenue + row.returns, rel=1e-12, abs=1e-9)


def test_a_customer_moves_between_segments(spark, scratch):
    # Made up for the test: one purchase in January, the next in April.
    rows = [line(customer="c", date=date, price=10.0) for date in ("2021-01-05 10:00:00", "2021-04-20 10:00:00")]
    lines_df(spark, rows).write.parquet(f"{scratch}/invoice_lines.parquet")
    moves = {(str(r.AsOf), r.Previous_Label, r.Segment_Label, r.customers) for r in reports.segment_migration(spark, scratch).collect()}
    assert moves == {
        ("2021-02-01", None, "New Customer", 1),
        ("2021-03-01", "New Customer", "Standard", 1),
        ("2021-04-01", "Standard", "Standard", 1),
        ("2021-05-01", "Standard", "New Customer", 1),
    }


def test_pairs_count_baskets_once(spark, scratch):
    # Made up for the test: a and b share one of three baskets, where b is on two lines.
    baskets = [("1", "b"), ("1", "a"), ("1", "b"), ("2", "a"), ("3", "c")]
    lines_df(spark, [line(invoice=i, stock=s, qty=n + 1) for n, (i, s) in enumerate(baskets)]).write.parquet(f"{scratch}/invoice_lines.parquet")
    (row,) = reports.product_pair_affinity(spark, scratch).collect()
    assert tuple(row) == ("a", "b", 1, pytest.approx(1 / 3), 0.5, 1.0, 1.5)


def test_returns_take_units_from_the_oldest_earlier_sales(spark, scratch):
    random = np.random.default_rng(9)
    rows = [
        line(invoice=f"{random.integers(60):03d}", stock=str(random.integers(3)), qty=int(random.choice([-5, -3, -1, 1, 2, 4, 6])), date=f"2022-01-{random.integers(1, 29):02d} 10:00:00", customer=str(random.integers(3)))
        for _ in range(400)
    ]
    rows += [line(invoice=str(i), stock="never returned", qty=i, customer="0") for i in (1, 2)]
    lines_df(spark, rows).write.parquet(f"{scratch}/invoice_lines.parquet")
    moves = defaultdict(int)
    for invoice, stock, _, units, date, _, customer, *_ in set(rows):
        moves[customer, stock, units > 0, date, invoice] += abs(units)
    left = {key: units for key, units in moves.items() if key[2]}
    expected = []
    for (customer, stock, sale, date, invoice), units in sorted(moves.items(), key=lambda m: m[0][3:]):
        for key in sorted(left, key=lambda k: k[3:]) if not sale else []:
            if key[:2] == (customer, stock) and key[3] < date and (took := min(units, left[key])):
                left[key] -= took
                units -= took
                expected.append((customer, stock, invoice, date, key[4], key[3], took))
        if units and not sale:
            expected.append((customer, stock, invoice, date, "", "None", units))
    found = [(r[0], r[1], r[2], str(r[3]), r[4] or "", str(r[5]), r[6]) for r in reports.product_return_reasons(spark, scratch).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(e[4] != "" for e in expected) > 50
