"""Time functions over zone-free (``timestamp_ntz``) values.

Event times arrive as epoch milliseconds in UTC and are stored without a zone. Every part
below is computed from the zone-free value, so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def from_epoch_millis(millis: Column | str) -> Column:
    """Epoch milliseconds (UTC) to a zone-free timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", F.col(millis) if isinstance(millis, str) else millis, epoch())


def utc_date(ts: Column | str) -> Column:
    """The calendar date of a zone-free timestamp."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def hour_start(ts: Column | str) -> Column:
    """The zone-free start of the hour holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", epoch(), ts), epoch())


def week_monday(ts: Column | str) -> Column:
    """The Monday that starts the ISO week of ``ts``, as a date."""
    day = utc_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekday_sunday_first(ts: Column | str) -> Column:
    """Day of the week, 0 = Sunday to 6 = Saturday."""
    return F.dayofweek(F.col(ts) if isinstance(ts, str) else ts) - 1


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday, as smallints.

    ``week`` is the ISO week number, so the last days of December can fall in week 1 (or
    the first days of January in week 52 or 53) while ``year`` stays the calendar year.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    parts = {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday_sunday_first(ts),
    }
    return {name: value.cast("smallint") for name, value in parts.items()}


def timestamp_text(ts: Column | str) -> Column:
    """A zone-free timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd HH:mm:ss.SSS")
