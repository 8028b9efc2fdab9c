"""Money arithmetic.

A sum of doubles depends on the order its terms arrive in, which changes
with partitioning.  Line spend is therefore summed as a decimal with six
places and only the total is turned into a double, which makes totals exact
and repeatable on any cluster layout.  Lines whose price such a decimal can't
hold are summed as doubles and added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"

# Money totals held exactly (six decimal places, as the line sums produce).
MONEY_TYPE = "decimal(38,6)"


def exact_spend(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity x price as an exact decimal; null where the price has more places or digits than ``PRICE_TYPE`` holds."""
    exact = F.col(price).try_cast(PRICE_TYPE)
    return F.when(exact.cast("double") == F.col(price), F.col(quantity).cast("decimal(10,0)") * exact)


def inexact_spend(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity x price as a double for the lines that ``exact_spend`` leaves out, such as very large or tiny prices."""
    return F.when(exact_spend(quantity, price).isNull(), F.col(quantity) * F.col(price))


def money_total(exact: Column, inexact: Column) -> Column:
    """The two partial sums as one double; null if both are."""
    return F.when(inexact.isNull(), exact.cast("double")).when(exact.isNull(), inexact).otherwise(exact.cast("double") + inexact)


def spend_total(where: Column | None = None, quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Aggregate: sum of line spend as a double, exact for all prices a decimal holds (null if all null)."""
    kept = F.lit(True) if where is None else where
    return money_total(F.sum(F.when(kept, exact_spend(quantity, price))), F.sum(F.when(kept, inexact_spend(quantity, price))))


def line_spend_value(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Row-level spend of one line as a double, as shown on reports."""
    return (F.col(quantity) * F.col(price)).cast("double")
