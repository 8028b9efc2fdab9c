"""Customer analytics for retail invoice lines, written as Spark jobs.

The package cleans raw invoice lines, derives per-customer recency,
frequency and monetary (RFM) features, churn flags and weekly revenue,
segments customers by rule and by k-means, trains segment and churn
classifiers, forecasts revenue for many series at once and reports model
runs as ordinary tables.

Layout:

* ``functions`` -- column expressions (date parsing, exact money sums,
  segment rules, hash splits).
* ``sources`` -- reading the input tables, delivered files (CSV, ZIP,
  XLSX) and writing stage tables.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans`` -- jobs that read a folder of tables and compose operators.
* ``streaming`` -- Structured Streaming versions of the cleaning and
  customer jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
