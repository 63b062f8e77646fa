"""Calendar fields from epoch-millisecond timestamps, independent of the session time zone.

Events carry ``ts`` as epoch milliseconds.  Every field here is computed from
a zone-free wall clock (``timestamp_ntz``) so results do not depend on
``spark.sql.session.timeZone``; a named zone is applied explicitly with
``convert_timezone``, which follows the zone's daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_toward_zero(ms) -> Column:
    """Epoch seconds with the milliseconds truncated toward zero (SQL ``div``)."""
    c = _col(ms)
    return ((c - c % F.lit(1000)) / F.lit(1000)).cast("long")


def instant_seconds(ms) -> Column:
    """The event instant truncated toward zero to whole seconds (a TIMESTAMP)."""
    return F.timestamp_seconds(seconds_toward_zero(ms))


def instant_millis(ms) -> Column:
    """The event instant with millisecond precision (a TIMESTAMP)."""
    return F.timestamp_millis(_col(ms))


def wall_clock(ms, tz: str = "UTC") -> Column:
    """Wall clock (TIMESTAMP_NTZ, whole seconds) of the instant in time zone ``tz``."""
    utc = F.timestamp_add("SECOND", seconds_toward_zero(ms), F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_date(ms) -> Column:
    """Calendar date of the instant in UTC (floor division, so correct before 1970 too)."""
    c = _col(ms)
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))


def hour_start(ms) -> Column:
    """The instant truncated to its whole UTC hour (a TIMESTAMP)."""
    c = _col(ms)
    return F.timestamp_millis(c - F.pmod(c, F.lit(MS_PER_HOUR)))


def week_monday(day: Column) -> Column:
    """Monday of the ISO week containing ``day`` (a DATE)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))


def month_first(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def calendar_fields(ms, tz: str = "UTC") -> dict[str, Column]:
    """hour, day, week (ISO), month, year (calendar, not ISO) and weekday (Sunday = 1)."""
    wall = wall_clock(ms, tz)
    d = wall.cast("date")
    return {
        "hour": F.hour(wall),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d),
    }


TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSS"


def epoch_to_text(ms) -> Column:
    """The instant truncated to whole seconds, as UTC text in ``TEXT_PATTERN``."""
    return F.date_format(wall_clock(ms), TEXT_PATTERN)


def text_to_epoch_ms(text: Column) -> Column:
    """Parse ``TEXT_PATTERN`` text, read as a UTC wall clock, back to epoch milliseconds."""
    wall = F.to_timestamp_ntz(text, F.lit(TEXT_PATTERN))
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), wall)
