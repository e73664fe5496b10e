"""String helpers: UTF-8 byte limits, listener numbers, file dates and client platforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One UTF-8 character takes at most this many bytes.
_MAX_CHAR_BYTES = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes (not characters)."""
    return F.octet_length(_col(c))


def utf8_prefix(c: Column | str, max_bytes: int) -> Column:
    """The longest prefix of whole characters that fits in ``max_bytes`` UTF-8 bytes.

    Values within the limit are returned unchanged. A longer value is cut on its byte form;
    a cut inside a multi-byte character leaves invalid UTF-8, so of the cuts at ``max_bytes``
    down to ``max_bytes - 3`` the longest valid one is kept.
    """
    c = _col(c)
    raw = c.cast("binary")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(_MAX_CHAR_BYTES)
        if max_bytes - k >= 0
    ]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*cuts))


def listener_number(user_id_text: Column | str) -> Column:
    """A log ``userId`` read as an integer: leading zeros ignored, ``''`` is no listener.

    Text that is not a run of ASCII digits gives NULL here; the typed load rejects it.
    """
    c = _col(user_id_text)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("decimal(38,0)").try_cast("bigint"))


def listener_text(user_id_text: Column | str) -> Column:
    """The listener number as decimal text without leading zeros."""
    return listener_number(user_id_text).cast("string")


def file_date(log_file: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date in a log file name, as a date."""
    found = F.regexp_extract(_col(log_file), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found != "", F.to_date(found, "yyyy-MM-dd"))


def client_platform(user_agent: Column | str) -> Column:
    """Text between the first ``(`` of a user agent and the next ``;``, blanks trimmed.

    NULL when the agent is NULL or lacks either mark.
    """
    c = _col(user_agent)
    pattern = r"^[^(]*\(([^;]*);"
    return F.when(c.rlike(pattern), F.trim(F.regexp_extract(c, pattern, 1)))
