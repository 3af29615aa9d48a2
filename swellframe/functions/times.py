"""Date and time helpers that are independent of the session time zone.

Spark's built-in ``hour``, ``to_date`` and ``date_trunc`` use the session time zone. These helpers
operate on epoch time instead, and take the time zone as an argument.
"""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
UTC = "UTC"
SATURDAY_AND_SUNDAY = (6, 0)

_MICROS_PER_SECOND = 1_000_000
_MAX_EPOCH_SECONDS = (2**63 - 1) // _MICROS_PER_SECOND - DAY


def _shift_to_zone(timestamp: Column | str, zone: str) -> Column | str:
    return timestamp if zone == UTC else F.from_utc_timestamp(timestamp, zone)


def epoch_to_timestamp(epoch: str) -> Column:
    """Convert epoch seconds to a timestamp, returning null instead of failing on overflow."""
    in_range = f"{epoch} BETWEEN -{_MAX_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}"
    return F.expr(f"timestamp_seconds(IF({in_range}, {epoch}, NULL))")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * _MICROS_PER_SECOND)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the hour (0 to 23) in the given time zone."""
    return F.pmod(time_bucket(_shift_to_zone(timestamp, zone), HOUR), 24)


def to_local_date(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the date in the given time zone."""
    return F.date_from_unix_date(time_bucket(_shift_to_zone(timestamp, zone), DAY))


def to_local_month(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the month (1 to 12) in the given time zone."""
    return F.month(to_local_date(timestamp, zone)).cast("long")


def to_local_timestamp(timestamp: Column | str, zone: str) -> Column:
    """Return the wall-clock time in the given time zone as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(_shift_to_zone(timestamp, zone)), epoch
    )


def day_of_week(day: Column | str) -> Column:
    """Return a date's day of the week, from 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(day) - 1).cast("long")


def is_weekend(
    day: Column | str, weekend_days: tuple[int, ...] = SATURDAY_AND_SUNDAY
) -> Column:
    """Return whether a date falls on one of ``weekend_days``, numbered as in ``day_of_week``."""
    return day_of_week(day).isin(*weekend_days)


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def end_of_day_epoch(day: date, zone: str) -> int:
    """Return epoch seconds for 23:59:59 local time, using the later one if DST repeats it."""
    return int(
        datetime.combine(day, time(23, 59, 59, fold=1), ZoneInfo(zone)).timestamp()
    )
