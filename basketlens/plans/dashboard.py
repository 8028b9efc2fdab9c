"""What the dashboard shows, gathered into one long table.

Panels: segment profiles by cluster id, the revenue forecast, every run,
the newest elbow curve and the accuracy leaderboard.  Runs are those of the
``run_log`` table and those that trainings on this cluster have logged since.  Each panel row is
kept as JSON next to its panel name and sort key, so one table carries
panels with different columns and a reader filters by panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import runs as rl
from basketlens.plans import forecasting, modeling, runs


def _panel(name: str, df: DataFrame, key: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"),
    )


def dashboard_extract(spark: SparkSession, tables_dir: str, run_log: str | None = None) -> DataFrame:
    """All dashboard panels as (panel, key, payload) rows; ``run_log`` is where trainings log, by default the cluster's own."""
    log = runs.every_run(spark, tables_dir, run_log)
    panels = [
        _panel("segment_profiles", modeling.segment_reporting(spark, tables_dir), "Customer_Segment"),
        _panel("forecast", forecasting.revenue_forecast(spark, tables_dir), "ds"),
        _panel("runs", rl.runs_wide(log), "run_id"),
        _panel("elbow_curve", runs.newest_curve(log), "k"),
        _panel("leaderboard", rl.leaderboard(log), "run_id"),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
