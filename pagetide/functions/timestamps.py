"""ISO-8601 text <-> UTC timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 date-time: date, 'T', time with seconds, optional fraction,
# and a zone designator (Z or +HH:MM / -HH:MM).  Dates alone, slash-separated
# dates and zone-less values are not cursor values.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_iso(text: Column | str) -> Column:
    """Parse full ISO-8601 text to a UTC timestamp; anything else gives null.

    The pattern check rejects partial forms that Spark's cast would accept
    (``'2024'``), and ``try_cast`` rejects out-of-range fields (hour 25).
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def _as_utc_wallclock(ts: Column) -> Column:
    # Shift so that rendering in the session zone shows the UTC wall clock.
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_iso_micros(ts: Column | str) -> Column:
    """Render as ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(_as_utc_wallclock(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def format_iso_compact(ts: Column | str) -> Column:
    """Render as ``YYYY-MM-DDTHH:MM:SSZ``, with ``.ffffff`` only when non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    wall = _as_utc_wallclock(c)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(wall, "SSSSSS")
    return F.when(c.isNull(), F.lit(None)).when(
        frac == "000000", F.concat(base, F.lit("Z"))
    ).otherwise(F.concat(base, F.lit("."), frac, F.lit("Z")))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours between two timestamps as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)


def lookback_start(as_of: dt.date | str, days: int) -> dt.datetime:
    """UTC midnight of ``as_of`` minus ``days``: the first run's lower bound."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - dt.timedelta(days=days)
    return start


def utc_literal(moment: dt.datetime) -> Column:
    """A timestamp literal for a timezone-aware datetime, session-zone safe."""
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))
