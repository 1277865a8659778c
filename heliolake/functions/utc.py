"""Calendar arithmetic in UTC, independent of the session time zone.

Spark's ``to_date``, ``date_trunc``, ``date_format`` and day intervals all use the session time
zone, which moves rows across day and month boundaries and changes day length at DST transitions.
These functions count from the Unix epoch instead. Durations are in seconds.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
PERIODS_PER_DAY = DAY // HALF_HOUR
_MICROS_PER_SECOND = 1_000_000


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. A naive datetime is treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def shift(time: Column | str, seconds: Column | int) -> Column:
    """Shift a timestamp forward by exactly ``seconds``, or backward if negative."""
    long_seconds = seconds.cast("bigint") if isinstance(seconds, Column) else seconds
    return timestamp_micros(unix_micros(time) + long_seconds * _MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def interval_index(time: Column | str, interval_s: int) -> Column:
    """Return the index, counted from the epoch, of the interval that contains a timestamp."""
    return floor(unix_seconds(time) / interval_s)


def floor_to(time: Column | str, interval_s: int) -> Column:
    """Round a timestamp down to the start of its half-hour, hour or day."""
    return timestamp_seconds(interval_index(time, interval_s) * interval_s)


def ceil_to(time: Column | str, interval_s: int) -> Column:
    """Round a timestamp up to the first half-hour, hour or day boundary at or after it."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros + pmod(-micros, lit(interval_s * _MICROS_PER_SECOND))
    )


def date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(interval_index(time, DAY))


def month(time: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return month_label(date(time))


def month_start(time: Column | str) -> Column:
    """Return the first day of a timestamp's month, a cheaper grouping key than the month label."""
    return trunc(date(time), "month")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def slot_of_day(time: Column | str, interval_s: int) -> Column:
    """Return the zero-based index of a timestamp's hour or half-hour within its day."""
    return pmod(interval_index(time, interval_s), lit(DAY // interval_s)).cast("int")


def slot(time: Column | str) -> Column:
    """Return the half-hour slot of the day, from 0 to 47."""
    return slot_of_day(time, HALF_HOUR)


def count_distinct_slots(time: Column | str) -> Column:
    """Return an aggregate that counts the distinct half-hour slots of the day in a group.

    Slots are tracked in a bitmask, which avoids the row shuffle of a distinct count.
    """
    slot_mask = call_function("shiftleft", lit(1).cast("bigint"), slot(time))
    return bit_count(bit_or(slot_mask)).cast("bigint")


def format_iso(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. ``2025-03-30T09:30:00Z``."""
    second_of_day = slot_of_day(time, 1)
    return format_string(
        "%sT%02d:%02d:%02dZ",
        date(time).cast("string"),
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
