"""Calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Dates and partitions use the Asia/Kolkata time zone, which has no daylight saving time.
LOCAL_ZONE = "Asia/Kolkata"
LOCAL_OFFSET = 5 * HOUR + 30 * MINUTE

# The first and last millisecond of the years 1 to 9999.
FIRST_MILLIS = -62_135_596_800_000
LAST_MILLIS = 253_402_300_799_999


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, returning null on overflow."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def zone_offset_millis(millis: Column, zone: str) -> Column:
    """Return a time zone's UTC offset in milliseconds at the given timestamp.

    ``zone`` is an IANA name or an offset such as ``-03:30``. Timestamps are clamped to the years
    1970 to 9999 for the lookup.
    """
    if zone == LOCAL_ZONE:
        return F.lit(LOCAL_OFFSET)
    clamped = F.least(F.greatest(millis, F.lit(0)), F.lit(LAST_MILLIS))
    return (
        F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(clamped), zone)) - clamped
    )


def local_day(millis: Column, utc_offset: Column | int = LOCAL_OFFSET) -> Column:
    """Convert epoch milliseconds to a local date, or null if out of range."""
    epoch_day = floor_div(F.try_add(millis, F.lit(utc_offset)), DAY)
    return F.date_from_unix_date(epoch_day.try_cast("int"))


def day_start_millis(day: date, utc_offset: int = LOCAL_OFFSET) -> int:
    """Return the start of a local day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY - utc_offset


def local_hour(millis: Column, utc_offset: Column | int = LOCAL_OFFSET) -> Column:
    """Return the hour (0 to 23) in local time."""
    return (F.pmod(millis % DAY + utc_offset, F.lit(DAY)) / HOUR).cast("int")


def local_minute(millis: Column, utc_offset: Column | int = LOCAL_OFFSET) -> Column:
    """Return the minute (0 to 59) in local time."""
    return (F.pmod(millis % HOUR + utc_offset, F.lit(HOUR)) / MINUTE).cast("int")


def instant(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis))


def to_utc_ntz_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, floored to the second."""
    micros = floor_to(F.unix_micros(timestamp), 1_000_000)
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
