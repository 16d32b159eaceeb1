"""Event-time expressions. All of them are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a datetime ``pattern`` as a UTC wall time; null if it fails."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


#: The largest epoch second that a timestamp holds.
LAST_SECOND = (2 ** 63 - 1) // 1_000_000


def timestamp_or_null(epoch_seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null beyond the range of timestamps."""
    return F.timestamp_seconds(F.when(epoch_seconds.between(-LAST_SECOND, LAST_SECOND), epoch_seconds))


def to_event_time(col: Column, unit: str) -> Column:
    """Epoch ``seconds`` or ``millis`` to a timestamp."""
    if unit == "seconds":
        return F.timestamp_seconds(col)
    if unit == "millis":
        return F.timestamp_millis(col)
    raise ValueError(f"unknown unit {unit!r}")


def floor_seconds(epoch_seconds: Column, size: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``size``."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(size))


def utc_date(epoch_seconds: Column, offset_seconds: int = 0) -> Column:
    """Calendar date of epoch seconds in a fixed offset from UTC."""
    return F.date_from_unix_date(F.floor((epoch_seconds + offset_seconds) / 86400).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def time_label(epoch_seconds: Column, unit: str, offset_seconds: int = 0) -> Column:
    """``yyyy-MM-dd``, ``yyyy-MM-dd HH`` or ``yyyy-MM-dd HH:mm`` label at a fixed UTC offset."""
    shifted = epoch_seconds + offset_seconds
    day = F.date_format(utc_date(shifted), "yyyy-MM-dd")
    if unit == "day":
        return day
    hour = F.lpad(F.pmod(F.floor(shifted / 3600), F.lit(24)).cast("string"), 2, "0")
    if unit == "hour":
        return F.concat(day, F.lit(" "), hour)
    minute = F.lpad(F.pmod(F.floor(shifted / 60), F.lit(60)).cast("string"), 2, "0")
    if unit == "minute":
        return F.concat(day, F.lit(" "), hour, F.lit(":"), minute)
    raise ValueError(f"unknown unit {unit!r}")
