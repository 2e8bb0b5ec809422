"""Calendar helpers for a fixed-offset local day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8


def local_date(instant: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS
               ) -> Column:
    """Calendar date of an instant at a fixed offset from UTC.

    Counted from the epoch, so the session's time zone does not matter.
    """
    col = F.col(instant) if isinstance(instant, str) else instant
    days = F.floor((F.unix_seconds(col) + offset_hours * 3600) / 86400)
    return F.date_from_unix_date(days.cast("int"))


def yesterday_at(offset_hours: int = 8,
                 now: dt.datetime | None = None) -> dt.date:
    """The day before today at a fixed UTC offset, as a Python date."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    local = now.astimezone(dt.timezone(dt.timedelta(hours=offset_hours)))
    return local.date() - dt.timedelta(days=1)


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime or ``YYYY-MM-DD`` text."""
    if value is None or isinstance(value, dt.date) and not isinstance(
            value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value).strip())
