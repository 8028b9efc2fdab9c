"""Jobs: each reads the input tables from a folder and composes operators.

Every job has the signature ``job(spark, tables_dir, **params) -> DataFrame``.
"""
