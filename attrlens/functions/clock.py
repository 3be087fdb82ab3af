"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

_MICROSECOND = timedelta(microseconds=1)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period // _MICROSECOND)))


def next_poll_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round the timestamp up to a multiple of the period, leaving exact multiples unchanged."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(period // _MICROSECOND)))


def utc_date(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, day)) / day.total_seconds()).cast("int")
    )
