"""Helpers for days, hours and time buckets.

Days are `yyyy-MM-dd` strings and hours are two-digit strings. Both are computed arithmetically
from epoch milliseconds, in UTC unless a `zone` is given. The session time zone is never used.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    to_date,
    unix_date,
    unix_millis,
    when,
)

UTC = "UTC"

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

HOURS = [f"{hour:02d}" for hour in range(24)]


def floor_to(value: Column, width: int) -> Column:
    """Round the integer `value` down to a multiple of `width`."""
    return value - pmod(value, lit(width))


def day_of_millis(millis: Column, zone: str = UTC) -> Column:
    return format_day_number(
        (floor_to(_to_local_millis(millis, zone), DAY_MS) / DAY_MS).cast("int")
    )


def hour_of_millis(millis: Column, zone: str = UTC) -> Column:
    hour = (pmod(_to_local_millis(millis, zone), lit(DAY_MS)) / HOUR_MS).cast("int")
    return lpad(hour.cast("string"), 2, "0")


def day_of(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the day of a timestamp."""
    return day_of_millis(unix_millis(timestamp), zone)


def day_number(day: Column | str) -> Column:
    """Return the number of days since 1970-01-01, for date arithmetic."""
    return unix_date(to_date(day))


def format_day_number(epoch_day: Column | str) -> Column:
    """Format days since 1970-01-01 as yyyy-MM-dd. This is the inverse of `day_number`."""
    return date_from_unix_date(epoch_day).cast("string")


def shift_day(day: Column | str, days: Column | int) -> Column:
    return format_day_number(day_number(day) + days)


def valid_day_or_null(text: Column) -> Column:
    """Return `text` if it is a valid date in strict yyyy-MM-dd format, otherwise null."""
    matches_format = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return when(matches_format & text.try_cast("date").isNotNull(), text)


def parse_day(text: str) -> date:
    """Parse a day argument, validating it by the same rule as `valid_day_or_null`."""
    try:
        day = date.fromisoformat(text)
    except (TypeError, ValueError):
        day = None
    if day is None or day.isoformat() != text:
        raise ValueError(f"expected a real date written as yyyy-MM-dd, got {text!r}")
    return day


def _to_local_millis(millis: Column, zone: str) -> Column:
    """Shift epoch milliseconds so that their UTC day and hour match the local time in `zone`."""
    if zone == UTC:
        return millis
    return unix_millis(from_utc_timestamp(timestamp_millis(millis), zone))
