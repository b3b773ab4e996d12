"""Time expressions that do not depend on the session time zone.

Feed times are UTC instants.  Buckets are computed on epoch seconds and text
is rendered from the UTC wall clock, so results are the same in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(col: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_micros(col) / F.lit(1_000_000 * seconds)) * F.lit(seconds))


def utc_day(col: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_text(col: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", session_zone: str | None = None) -> Column:
    """Render a timestamp's UTC wall clock.

    When the caller knows the session zone is UTC, the plain ``date_format``
    is used; otherwise the wall clock is converted to UTC first.
    """
    if session_zone in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.date_format(col, pattern)
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), col.cast("timestamp_ntz")), pattern)


def read_utc(text: Column) -> Column:
    """The instant that ``yyyy-MM-dd HH:mm:ss`` text names in UTC; NULL for any other text and for days that don't exist."""
    exact = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text)
    return utc_instant(exact.try_cast("timestamp_ntz"))


def utc_instant(naive: Column) -> Column:
    """Read a zone-less timestamp as UTC.

    The instant is rebuilt from the wall-clock fields in UTC, so no session
    zone or daylight-saving gap takes part.
    """
    return F.make_timestamp(F.year(naive), F.month(naive), F.dayofmonth(naive), F.hour(naive), F.minute(naive),
                            F.date_part(F.lit("SECOND"), naive), F.lit("UTC"))
