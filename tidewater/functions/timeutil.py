"""Time helpers that give the same answer whatever the session time zone is.

Every time in a change feed is an instant. Days, months and text forms are
always taken in UTC, so exports and counts do not move when a cluster runs in
another zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Work lists give window bounds as text in one of these shapes:
# 2026-03-01T00:00:00.000Z, 2026-02-01 00:00:00, 2026-02-18T03:58:50, 2026-01-01.
# A date alone means midnight; text without an offset is read as UTC.
_OFFSET_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_text(ts: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss[.ffffff]` in UTC, trailing zeros of the fraction dropped."""
    return utc_wall_clock(ts).cast("string")


def parse_utc(text: Column) -> Column:
    """Parse a window bound written as a date, a datetime, or an ISO datetime with `Z`.

    Text without an offset is read as UTC; text that does not parse gives null.
    """
    t = F.trim(text)
    t = F.regexp_replace(t, "Z$", "")
    t = F.regexp_replace(t, "T", " ")
    t = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    return F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(_OFFSET_PATTERN))


def parse_utc_py(text: str) -> _dt.datetime:
    """Driver-side twin of :func:`parse_utc` for a single parameter value."""
    t = text.strip()
    if t.endswith("Z"):
        t = t[:-1]
    t = t.replace("T", " ")
    if len(t) == 10:
        t += " 00:00:00"
    value = _dt.datetime.fromisoformat(t)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def utc_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP literal for an aware datetime (or parseable text), zone-independent."""
    if isinstance(value, str):
        value = parse_utc_py(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def as_utc(value: _dt.datetime | None) -> _dt.datetime | None:
    """An aware UTC datetime from a value collected from Spark (naive values are local time)."""
    if value is None:
        return None
    return value.astimezone(_dt.timezone.utc)
