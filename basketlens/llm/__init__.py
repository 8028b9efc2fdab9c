"""Operators that prepare large text corpora for language-model training.

Each operator takes and returns DataFrames and is general: column names,
thresholds and model sizes are arguments.  ``queries`` holds one job per
operator over tables in a folder.  Nothing outside this package imports it.
"""
