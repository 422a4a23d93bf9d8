"""Event time: parsing ISO-8601 text and deriving UTC calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with an optional six-digit fraction and a zone designator ("Z").
# Parsing is strict: impossible dates such as 30 February give null.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def event_time(text: Column | str) -> Column:
    """Parse event time text into a timestamp; null when null or unparseable."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(ISO_PATTERN))


def instant(value: str | dt.datetime | dt.date | None) -> dt.datetime | None:
    """Normalise a cutoff to an aware UTC datetime (naive values mean UTC)."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a cutoff."""
    return F.lit(instant(value)).cast("timestamp")


def clock_label(t: Column | str, pattern: str = "HH:mm:ss") -> Column:
    """Wall-clock text of a timestamp (session time zone, UTC in this library)."""
    col = F.col(t) if isinstance(t, str) else t
    return F.date_format(col, pattern)


def calendar_parts(t: Column | str) -> dict[str, Column]:
    """Calendar year, month, day, ISO-8601 week and quarter of a timestamp."""
    col = F.col(t) if isinstance(t, str) else t
    return {
        "year": F.year(col).cast("int"),
        "month": F.month(col).cast("int"),
        "day": F.dayofmonth(col).cast("int"),
        "week": F.weekofyear(col).cast("int"),
        "quarter": F.quarter(col).cast("int"),
    }
