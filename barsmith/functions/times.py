"""Instant and wall-clock conversions as native column expressions.

All conversions name their zone explicitly and go through TIMESTAMP_NTZ
values, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange's zone: session dates and HHMM minutes of stored bars use it.
MARKET_TZ = "America/New_York"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_wall(t: str | Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds to the wall-clock TIMESTAMP_NTZ in zone ``tz``."""
    utc = F.timestamp_add("MILLISECOND", _c(t), F.expr(_EPOCH_NTZ))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def wall_hhmm(wall: Column) -> Column:
    """HHMM integer of a wall-clock timestamp; seconds are cut off."""
    return (F.hour(wall) * 100 + F.minute(wall)).cast("int")


def epoch_ms_to_date(t: str | Column, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond instant in zone ``tz``."""
    return F.to_date(epoch_ms_to_wall(t, tz))


def epoch_ms_to_hhmm(t: str | Column, tz: str = "UTC") -> Column:
    """HHMM integer of an epoch-millisecond instant in zone ``tz``."""
    return wall_hhmm(epoch_ms_to_wall(t, tz))


def epoch_ms_to_local_hhmm_text(t: str | Column, tz: str = MARKET_TZ) -> Column:
    """Four-character, zero-padded local HHMM text, such as ``0405``."""
    return F.date_format(epoch_ms_to_wall(t, tz), "HHmm")


def epoch_ms_to_timestamp(t: str | Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(_c(t))


def wall_instant(session_date: str | Column, time: str | Column, tz: str = MARKET_TZ) -> Column:
    """The instant of ``session_date`` at HHMM ``time`` on the wall clock of ``tz``.

    Null when the minute part is over 59 or the hour over 23 (ANSI-safe).
    """
    d = _c(session_date)
    t = _c(time)
    return F.try_make_timestamp(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.floor(t / 100).cast("int"),
        (t % 100).cast("int"),
        F.lit(0),
        F.lit(tz),
    )


def hhmm_to_epoch_ms(session_date: str | Column, time: str | Column, tz: str = MARKET_TZ) -> Column:
    """Epoch milliseconds of a session date and HHMM minute in zone ``tz``."""
    return F.unix_millis(wall_instant(session_date, time, tz))


def minute_end(session_date: str | Column, time: str | Column, tz: str = MARKET_TZ) -> Column:
    """The instant a bar's minute ends: its start plus one minute."""
    return wall_instant(session_date, time, tz) + F.expr("INTERVAL 1 MINUTE")


def floor_div(column: str, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer.

    Epoch nanoseconds (about 1.7e18) exceed a double's 53-bit mantissa, so a
    division through doubles can move an instant 1 ns before a minute into
    the next minute; this stays in 64-bit integer arithmetic.
    """
    d = int(divisor)
    return F.expr(f"(`{column}` - pmod(`{column}`, {d})) div {d}")


def minute_floor_from_micros(column: str) -> Column:
    """Whole minutes since the epoch from an epoch-microsecond BIGINT column (floor)."""
    return floor_div(column, 60_000_000)


def minute_floor_from_nanos(column: str) -> Column:
    """Whole minutes since the epoch from an epoch-nanosecond BIGINT column (floor)."""
    return floor_div(column, 60_000_000_000)
