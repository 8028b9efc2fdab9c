"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation.
"""

from basketlens.functions.dates import invoice_timestamp, iso_timestamp, week_start
from basketlens.functions.hashing import split_bucket, split_name
from basketlens.functions.money import exact_spend, spend_total
from basketlens.functions.rules import DEFAULT_RULES, SEGMENT_ORDER, SegmentRules, segment_label

__all__ = [
    "invoice_timestamp",
    "iso_timestamp",
    "week_start",
    "split_bucket",
    "split_name",
    "exact_spend",
    "spend_total",
    "DEFAULT_RULES",
    "SEGMENT_ORDER",
    "SegmentRules",
    "segment_label",
]
