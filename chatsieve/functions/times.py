"""Time arithmetic in UTC that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), DAY) / HOUR).cast("int")


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def shift_time(ts: Column | str, seconds: int) -> Column:
    """Shift a timestamp by elapsed seconds, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)
