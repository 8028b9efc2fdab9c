"""Rule-based marketing segments from recency, frequency and spend.

Rules are tried in order and the first match wins; a null comparison never
matches, so a customer with a missing feature falls through to Standard.
Thresholds are parameters; the defaults are the business's published ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names, in rule order; the position is the segment number used for
# rule-made assignments.
SEGMENT_ORDER = ["Champion", "At-Risk/Churned", "New Customer", "Loyal/High Value", "Standard"]


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds of the five-way rule.

    recent: R below it is recent; lapsed: R at or above it is lapsed;
    high_frequency / low_frequency and high_monetary / low_monetary likewise.
    """

    recent: float = 30
    lapsed: float = 90
    high_frequency: float = 5
    low_frequency: float = 30
    high_monetary: float = 8000
    low_monetary: float = 1000


DEFAULT_RULES = SegmentRules()


def segment_label(
    recency: str = "Recency",
    frequency: str = "Frequency",
    monetary: str = "Monetary",
    rules: SegmentRules = DEFAULT_RULES,
) -> Column:
    """One ``CASE WHEN`` giving the segment name of a row."""
    r, f, m = F.col(recency), F.col(frequency), F.col(monetary)
    champion = (r < rules.recent) & (f >= rules.high_frequency) & (m >= rules.high_monetary)
    at_risk = (r >= rules.lapsed) & (f < rules.low_frequency) & (m < rules.low_monetary)
    new = (r < rules.recent) & (f < rules.low_frequency) & (m < rules.low_monetary)
    loyal = (r >= rules.recent) & (f >= rules.high_frequency) & (m >= rules.high_monetary)
    return (
        F.when(champion, F.lit(SEGMENT_ORDER[0]))
        .when(at_risk, F.lit(SEGMENT_ORDER[1]))
        .when(new, F.lit(SEGMENT_ORDER[2]))
        .when(loyal, F.lit(SEGMENT_ORDER[3]))
        .otherwise(F.lit(SEGMENT_ORDER[4]))
    )


def segment_number(label: str = "Segment_Label") -> Column:
    """Position of a segment name in ``SEGMENT_ORDER`` (0-based), null if unknown."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(SEGMENT_ORDER))):
        expr = F.when(F.col(label) == name, F.lit(i)).otherwise(expr)
    return expr

