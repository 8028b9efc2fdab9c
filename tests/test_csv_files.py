"""CSV tables are written so that they can be read in parallel."""

from __future__ import annotations

import os

from basketlens.sources.files import ROWS_PER_CSV_FILE, read_csv, write_csv


def test_long_csv_tables_are_several_files(spark, scratch):
    rows = ROWS_PER_CSV_FILE + 1
    path = write_csv(spark.range(0, rows, 1, 1), os.path.join(scratch, "csv"))
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 2
    assert read_csv(spark, path, "id long").distinct().count() == rows
