"""Invoice time parsing and calendar helpers.

Invoice times arrive as text in several layouts.  Only the ISO layout
``YYYY-MM-DD HH:MM:SS`` (space or ``T`` between date and time) is trusted
by default; everything else, including impossible dates such as
``2022-02-30``, becomes null instead of failing the job.  The parse builds
the timestamp from its fixed-position fields, so it does not depend on the
session time zone and yields ``timestamp_ntz`` like the load columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(text: Column | str) -> Column:
    """ISO ``YYYY-MM-DD[ T]HH:MM:SS`` text to ``timestamp_ntz``; anything else null."""
    t = _col(text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    seconds = part(18, 2)
    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(t.rlike(ISO_PATTERN) & (seconds < 60), built).cast("timestamp_ntz")


def invoice_timestamp(text: Column | str, extra_format: str | None = None) -> Column:
    """Parse invoice time text; ``extra_format`` (e.g. ``M/d/yyyy H:mm``) is tried after ISO.

    The extra layout is read with Spark's strict datetime parser in the
    session time zone and turned back into wall-clock time, so the value is
    the same whatever that zone is (bar a local time that falls in a
    daylight-saving gap).
    """
    iso = iso_timestamp(text)
    if not extra_format:
        return iso
    other = F.try_to_timestamp(_col(text), F.lit(extra_format)).cast("timestamp_ntz")
    return F.coalesce(iso, other)


def week_start(ts: Column | str) -> Column:
    """Monday on or before the given time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_after(d: Column | str) -> Column:
    """First day of the month after the given date."""
    return F.add_months(F.trunc(F.to_date(_col(d)), "MM"), 1)
