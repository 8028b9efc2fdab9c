"""Run the batch stages from the command line.

    python -m basketlens TABLES_DIR [OUT_DIR]
    spark-submit --py-files basketlens.zip -m basketlens TABLES_DIR OUT_DIR

Stages run in order from delivered files to the revenue forecast; a second
run with the same OUT_DIR resumes at the first stage that did not finish.
On a cluster the session comes from ``spark-submit``; locally one is built.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from basketlens.plans.stages import run_stages
from basketlens.session import build_session, size_shuffles, work_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketlens", description="Run the customer analytics stages.")
    parser.add_argument("tables_dir", help="folder holding invoice_lines.parquet, landing_files.parquet, tuning_grid.parquet")
    parser.add_argument("out_dir", nargs="?", help="folder for stage outputs and progress; a new one when omitted")
    parser.add_argument("--master", default=None, help="Spark master when no session exists yet (default local[*])")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    active = SparkSession.getActiveSession()
    own = active is None or args.master is not None
    spark = build_session(args.master or "local[*]", shuffle_partitions=None) if own else active
    size_shuffles(spark, args.tables_dir)
    base = args.out_dir or work_dir(spark, "stages")
    report = run_stages(spark, args.tables_dir, base)
    for row in report.collect():
        print(f"{row.stage:32s} {row.status:14s} {row.seconds:8.1f} s")
    print(f"outputs: {base}")
    if own:
        spark.stop()


if __name__ == "__main__":
    main()
