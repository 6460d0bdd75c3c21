"""Time parsing and arithmetic as native column expressions.

All results are ``timestamp_ntz`` (wall-clock time with no zone) or whole
seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SWIPE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_wall_clock(text: Column, fmt: str = SWIPE_TIME_FORMAT) -> Column:
    """Text in ``fmt`` as ``timestamp_ntz``; anything that is not a real time gives null.

    Parsing is strict: the whole text must match, calendar dates must exist, years have no sign and
    no blanks or carriage returns are skipped.
    """
    valid = text.rlike("^[0-9]") & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_first_format(text: Column, formats: list[str]) -> Column:
    """Parse with the first of ``formats`` that accepts the text, else null."""
    return F.coalesce(*[parse_wall_clock(text, fmt) for fmt in formats])


def trim_trailing_blanks(text: Column) -> Column:
    """Remove trailing spaces only; a trailing carriage return or tab stays."""
    return F.rtrim(text)


def epoch_to_wall_clock(seconds: Column) -> Column:
    """Epoch seconds as a UTC ``timestamp_ntz``."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_add("SECOND", seconds, epoch)


def epoch_seconds(wall_clock: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` (read as UTC)."""
    return seconds_between(F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), wall_clock)


def format_epoch(seconds: Column) -> Column:
    """Epoch seconds as UTC wall-clock text ``yyyy-MM-dd HH:mm:ss`` (minutes, not months)."""
    ts = epoch_to_wall_clock(seconds)
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.second(ts))


def epoch_to_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


MICROS_PER_DAY = 86_400_000_000


def _micros_of_day(ts: Column) -> Column:
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (seconds.cast("long") * 1_000_000
            + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` for wall-clock timestamps.

    Computed from calendar days and time-of-day fields, so no session time
    zone (and no daylight-saving gap) can shift the result.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * MICROS_PER_DAY + _micros_of_day(end) - _micros_of_day(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (negative when end is earlier)."""
    micros = micros_between(start, end)
    whole = F.floor(F.abs(micros) / F.lit(1_000_000)).cast("long")
    return F.when(micros >= 0, whole).otherwise(-whole)


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` of a wall-clock timestamp (24-hour clock, minutes not months).

    Built from the fields rather than ``date_format``, which would pass through
    the session time zone and move times inside a daylight-saving gap.
    """
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def month_name(month: Column) -> Column:
    """Full English month name for a month number 1..12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")
