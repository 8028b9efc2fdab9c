"""Physical plans: relational jobs stay in the JVM and push work into the scan."""

from __future__ import annotations

import pytest
from rows import line, lines_df

from basketlens.operators.cleaning import project_columns, rejected_lines
from basketlens.plans import cleaning, customers, runs, segments

RELATIONAL = [
    cleaning.invoice_date_parse,
    cleaning.cleaning_audit,
    cleaning.line_quality_profile,
    customers.rfm_features,
    customers.churn_labels,
    customers.weekly_revenue_by_country,
    segments.segment_profile_summary,
    segments.hashed_train_test_split,
    runs.runs_wide,
    runs.latest_run_per_name,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_in_relational_plans(spark, small, job):
    plan = _plan(job(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(customers.churn_labels(spark, small))
    assert "GreaterThan(Quantity,0)" in plan and "IsNotNull(CustomerID)" in plan
    narrow = _plan(customers.report_anchor_date(spark, small))
    schemas = [part.split(",")[0] for part in narrow.split("ReadSchema: ")[1:]]
    assert schemas and all("Description" not in s and "Country" not in s for s in schemas)


def test_project_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, tmp_x int, c int")
    out = project_columns(df, rename={"a": "A"}, drop=["c", "missing"], drop_containing=["tmp"])
    assert out.columns == ["A", "b"]
    assert project_columns(df, keep=["b", "a"]).columns == ["b", "a"]


def test_hot_keys_are_combined_before_the_shuffle(spark, small):
    """Repeats and per-customer totals are reduced map-side, so one hot key ships one row per task."""
    plan = _plan(customers.rfm_features(spark, small))
    lines = plan.split("\n")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(CustomerID" in line]
    assert exchanges
    below = "\n".join(lines[exchanges[0]:])
    assert "partial_max" in below and "partial_count" in below and "partial_sum" in below
    dedup = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(InvoiceNo" in line or "Exchange hashpartitioning(Quantity" in line]
    assert dedup and "HashAggregate(keys=[" in lines[dedup[0] + 1]


def test_shuffle_partitions_follow_input_size(spark, small):
    from basketlens.session import folder_bytes, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * (1 << 40)) == 400 * 1024
    assert folder_bytes(spark, small) > 0


def test_only_likely_repeats_are_compared_in_full(spark):
    """Lines that occur once are set aside by a hash; prices of 0.0 and -0.0 are still equal."""
    twice = lines_df(spark, [line(price=0.0), line(price=-0.0), line(stock="other")])
    assert "LeftSemi" in _plan(rejected_lines(twice))
    assert [row["reason"] for row in rejected_lines(twice).collect()] == ["duplicate"]
