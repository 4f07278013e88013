"""Time helpers that do not depend on the session time zone.

Commit times are instants.  Calendar days are UTC days, computed from epoch
seconds so that a session configured for another zone gives the same answer.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2026-12-31 00:00:00``."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def minus_days(ts: Column, days: int) -> Column:
    """An instant ``days`` whole days (of 86,400 s) earlier."""
    return F.timestamp_seconds(F.unix_seconds(ts) - F.lit(days * 86400))
