"""Timestamp rules as Column expressions, independent of the session time zone.

Request times become UTC wall clocks (``timestamp_ntz``) through their own
offsets and are moved between zones with ``convert_timezone``, so results do
not change with ``spark.sql.session.timeZone`` and daylight-saving gaps of the
session zone cannot merge or shift values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Asia/Seoul"

# yyyy-MM-dd HH:mm:ss, the wall-clock format of stored summaries.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_DAY_NANOS = 86_400_000_000_000


def epoch_ntz() -> Column:
    """``1970-01-01 00:00:00`` as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _int(col: Column) -> Column:
    return col.cast("int")


def _wall_clock(year, month, day, hour, minute, second) -> Column:
    """A ``timestamp_ntz`` from parts, null for impossible dates or times.

    Seconds of 60 are rejected instead of rolling into the next minute.
    """
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_time_utc(text: Column) -> Column:
    """UTC wall clock (``timestamp_ntz``) of a log time such as ``06/Jan/2025:10:00:13 +0900``.

    The text must be ``dd/Mon/yyyy:HH:mm:ss`` with an English month (any case),
    one space and a ``+hhmm``/``-hhmm`` offset, and name a real date and time;
    otherwise the result is null.  The parser is strict (no rollover of day 31
    or second 60), and the offset fixes the instant, so the session time zone
    plays no part.  ``text`` is referenced once, which keeps the expression
    small when Catalyst inlines it into a pushed-down filter.
    """
    instant = F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
    return instant_to_utc_ntz(instant)


def utc_to_local(utc_ntz: Column, tz: str = DEFAULT_TZ) -> Column:
    """Wall clock in ``tz`` of an instant given as a UTC ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def instant_to_utc_ntz(ts: Column) -> Column:
    """UTC wall clock of a ``timestamp`` (instant) column, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def parse_wall_clock(text: Column) -> Column:
    """Reads ``yyyy-MM-dd HH:mm:ss`` into a ``timestamp_ntz``; null for any other text."""
    ok = F.coalesce(text.rlike(WALL_CLOCK_PATTERN), F.lit(False))
    return F.when(
        ok,
        _wall_clock(
            _int(F.substring(text, 1, 4)),
            _int(F.substring(text, 6, 2)),
            _int(F.substring(text, 9, 2)),
            _int(F.substring(text, 12, 2)),
            _int(F.substring(text, 15, 2)),
            _int(F.substring(text, 18, 2)),
        ),
    )


def floor_minute(ts: Column) -> Column:
    """Sets the seconds of a whole-second ``timestamp_ntz`` to zero, keeping its type."""
    return F.timestamp_add("SECOND", -F.second(ts), ts)


def seconds_between(first: Column, last: Column) -> Column:
    """Exact seconds from ``first`` to ``last`` as a double."""
    return F.timestamp_diff("MICROSECOND", first, last) / 1e6


def span_minutes(first: Column, last: Column) -> Column:
    """Fractional minutes from ``first`` to ``last``, raised to 1; null stays null."""
    minutes = seconds_between(first, last) / 60.0
    return F.when(minutes < 1.0, F.lit(1.0)).otherwise(minutes)


def iso_week_label(day: Column) -> Column:
    """ISO year and week of a date, written like ``2025W03``."""
    return F.format_string("%dW%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day))


def log_name_date(name: Column) -> Column:
    """The ``yyyyMMdd`` date in a log file name such as ``web_20250106_access2``; null without one."""
    return date_from_digits(F.regexp_extract(name, "(?<![0-9])[0-9]{8}(?![0-9])", 0))


def date_from_digits(name: Column) -> Column:
    """Joins all digits of a name and reads the last eight as ``yyyyMMdd``.

    Null if that is no date from 1677-09-22 to 2262-04-11, the days whose times fit 64-bit nanoseconds.
    Each step refers to the one before it once, as Catalyst may evaluate a step again for every reference.
    """
    digits = F.regexp_replace(name, "[^0-9]", "")
    # Fewer than eight digits give "--", which is no date.
    dashed = F.regexp_replace(digits, "^(?:[0-9]*([0-9]{4})([0-9]{2})([0-9]{2})|[0-9]*)$", "$1-$2-$3")
    # The product is null where nanoseconds overflow.
    nanos = F.try_multiply(F.unix_date(dashed.try_cast("date")).cast("bigint"), F.lit(_DAY_NANOS))
    return F.date_from_unix_date(F.call_function("div", nanos, F.lit(_DAY_NANOS)).cast("int"))
