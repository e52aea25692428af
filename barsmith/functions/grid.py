"""The session minute grid and HHMM validity tests.

Times are HHMM integers on the session's wall clock, without zero padding
(930 is 09:30).  The reporting grid runs from 04:00 to 19:58 inclusive: the
half-open range [400, 1959) restricted to valid minute parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_START = 400
GRID_END = 1959  # exclusive

MIDDAY_START = 1200
MIDDAY_END = 1600  # exclusive


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_minute_part(time: str | Column = "time") -> Column:
    """True when the minute part of an HHMM value is 0 to 59."""
    t = _c(time)
    return (t % 100) <= 59


def valid_hhmm(time: str | Column = "time") -> Column:
    """True for a real clock minute: minute part at most 59 and below 2400."""
    t = _c(time)
    return (t >= 0) & (t < 2400) & valid_minute_part(t)


def in_minute_range(start: int, end: int, time: str | Column = "time") -> Column:
    """Valid HHMM minutes in the half-open range [start, end)."""
    t = _c(time)
    return (t >= start) & (t < end) & valid_minute_part(t)


def on_grid(time: str | Column = "time", start: int = GRID_START, end: int = GRID_END) -> Column:
    """True for minutes the enrichment and the reports emit."""
    return in_minute_range(start, end, time)


def minute_of_day(time: str | Column = "time") -> Column:
    """HHMM to minutes after midnight (only meaningful for valid HHMM)."""
    t = _c(time)
    return (F.floor(t / 100) * 60 + t % 100).cast("int")


def hhmm_of_minute(minute: str | Column) -> Column:
    """Minutes after midnight back to an HHMM integer."""
    m = _c(minute)
    return (F.floor(m / 60) * 100 + m % 60).cast("int")
