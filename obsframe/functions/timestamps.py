"""Column expressions for reading-time text, calendar buckets and local time.

Readings carry their time as text in UTC wall-clock form. Every expression
here produces ``timestamp_ntz`` or ``date`` values so results never depend on
the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsframe.functions.columns import as_column

# Layout of a reading time: four-digit year, then two digits for every other field.
READING_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

#: Units accepted by :func:`period_start`.
PERIOD_UNITS = ("hour", "day", "month", "year")


def has_reading_time_shape(text: Column | str) -> Column:
    """True when the text is laid out exactly as ``yyyy-MM-dd HH:mm:ss`` (digits in place).

    Null text gives false, so the result can be used directly in a filter.
    """
    c = as_column(text)
    return F.coalesce(c.rlike(READING_TIME_PATTERN), F.lit(False))


def reading_time_value(text: Column | str) -> Column:
    """The time a correctly laid-out text spells, or null when it is no real time.

    Spark's own cast checks the field ranges and the calendar: month 13,
    February 30, hour 24, minute or second 60 all give null. The cast alone
    is lenient about layout (it accepts ``2017`` or a ``T`` separator), so it
    must be paired with :func:`has_reading_time_shape`.
    """
    return as_column(text).try_cast("timestamp_ntz")


def parse_reading_time(text: Column | str) -> Column:
    """Parse reading-time text into a ``timestamp_ntz`` holding UTC wall-clock time.

    The value is null unless the text is a real time written exactly
    ``yyyy-MM-dd HH:mm:ss``: ``2017-02-30 00:00:00``, ``24:00:00``, ``2017``,
    ``2016-05-04T10:00:00``, ``NULL`` and the empty string all give null.
    Nothing here can raise, whatever the text.
    """
    c = as_column(text)
    return F.when(has_reading_time_shape(c), reading_time_value(c))


def is_valid_reading_time(text: Column | str) -> Column:
    """True when the text is a real time written exactly ``yyyy-MM-dd HH:mm:ss``."""
    c = as_column(text)
    return has_reading_time_shape(c) & reading_time_value(c).isNotNull()


def is_missing_time(text: Column | str) -> Column:
    """True when the time text is null or empty (a missing rather than a malformed time)."""
    c = as_column(text)
    return c.isNull() | (c == F.lit(""))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz`` (no session time zone involved)."""
    return as_column(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or ``timestamp_ntz``, as a date."""
    return F.trunc(as_column(d).cast("date"), "month")


def year_start(d: Column | str) -> Column:
    """January 1 of the year of a date or ``timestamp_ntz``, as a date."""
    return F.trunc(as_column(d).cast("date"), "year")


def hour_start(ts: Column | str) -> Column:
    """The ``timestamp_ntz`` with minutes and seconds set to zero.

    Subtracting the minutes and seconds as an interval stays in wall-clock
    arithmetic (``date_trunc`` would go through the session time zone).
    """
    c = as_column(ts)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))


def period_start(ts: Column | str, unit: str) -> Column:
    """Start of the hour, day, month or year holding ``ts``.

    An hour stays a ``timestamp_ntz``; the other units are dates, a year being
    its January 1.
    """
    unit = unit.lower()
    if unit == "hour":
        return hour_start(ts)
    if unit == "day":
        return utc_date(ts)
    if unit == "month":
        return month_start(ts)
    if unit == "year":
        return year_start(ts)
    raise ValueError(f"unknown period unit {unit!r}; expected one of {PERIOD_UNITS}")


def local_time(ts: Column | str, zone: Column | str) -> Column:
    """Show a UTC ``timestamp_ntz`` as wall-clock time in a per-row IANA zone.

    Historical offsets and daylight-saving rules of the zone apply. A null
    zone gives a null time.
    """
    return F.convert_timezone(F.lit("UTC"), as_column(zone), as_column(ts))


def seconds_of_day(ts: Column | str) -> Column:
    """Clock time of a timestamp as seconds since midnight."""
    c = as_column(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def clock_between(ts: Column | str, start: str = "12:00:00", end: str = "15:00:00") -> Column:
    """True when the clock time of ``ts`` lies in ``[start, end]``, both ends included.

    The clock is read from one evaluation of ``ts``: the ``HH:mm:ss`` part of
    its text form, which sorts like the time. An expensive ``ts`` such as a
    zone conversion is then computed once rather than once per field, and the
    text of a ``timestamp_ntz`` does not depend on the session time zone
    (unlike ``date_format``, which converts through it).
    """
    lo, hi = _clock_text(start), _clock_text(end)
    clock = F.substring(as_column(ts).cast("string"), 12, 8)
    return clock.between(F.lit(lo), F.lit(hi))


def _clock_text(text: str) -> str:
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    if not (0 <= h <= 23 and 0 <= m <= 59 and 0 <= s <= 59):
        raise ValueError(f"invalid clock time {text!r}")
    return f"{h:02d}:{m:02d}:{s:02d}"


def hour_number(ts: Column | str) -> Column:
    """Whole hours from the start of 1970 to the hour of a ``timestamp_ntz``."""
    c = as_column(ts)
    return F.date_diff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(c)


def from_hour_number(number: Column | str) -> Column:
    """The start of an hour given by :func:`hour_number`."""
    c = as_column(number).cast("int")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), c)
