"""Column expressions for listing dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.text import strip_ws

# ISO date, optionally followed by an ISO time (space or T separator).
ISO_DATE_OR_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
)


def parse_iso_date(col: Column | str) -> Column:
    """The date of an ISO date or date-time text; null for anything else,
    impossible days such as 2025-02-30 included."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.when(c.rlike(ISO_DATE_OR_DATETIME), c).otherwise(strip_ws(c))
    return F.when(
        text.rlike(ISO_DATE_OR_DATETIME),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def batch_date(col: Column | str = "batch_id") -> Column:
    """A drop's run date from its yyyymmdd batch id."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c.cast("string"), "yyyyMMdd")


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def month_start(col: Column | str) -> Column:
    """The first day of the date's month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
