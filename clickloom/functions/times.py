"""Date and time expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    get,
    pmod,
    timestamp_seconds,
    trunc,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

from clickloom.functions.literals import constant
from clickloom.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Time zone rules are applied from 1970 to January 2038. Other timestamps are upstream errors.
_LAST_ZONED_SECOND = 2**31 - 1


def hour_of_day(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Return the hour as a two-digit string, ``00`` to ``23``.

    UTC accepts any epoch value. Other zones return null outside the range 1970 to January 2038.
    """
    if zone != "UTC":
        valid_epoch = when(epoch_seconds.between(0, _LAST_ZONED_SECOND), epoch_seconds)
        epoch_seconds = unix_seconds(
            from_utc_timestamp(timestamp_seconds(valid_epoch), zone)
        )
    hour = (pmod(epoch_seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")
    return get(constant([f"{h:02d}" for h in range(24)], "array<string>"), hour)


def hour_start(epoch_seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the hour."""
    return try_subtract(epoch_seconds, pmod(epoch_seconds, SECONDS_PER_HOUR))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor_divide(unix_seconds(instant), SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week as a date."""
    return trunc(utc_date(instant), "week")


def is_later_than(instant: Column | str, epoch_seconds: Column, seconds: int) -> Column:
    """Return whether ``instant`` is more than ``seconds`` after ``epoch_seconds``.

    Large ``epoch_seconds`` values do not cause an overflow.
    """
    last_second_before = floor_divide(unix_micros(instant) - 1, MICROS_PER_SECOND)
    return last_second_before - seconds >= epoch_seconds
