"""Time helpers.

Local day and hour are computed from the instant and an explicit zone, so the
result never depends on the session time zone.  The platform's local time is
UTC+8, which is the default zone everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "+08:00"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _local_micros(ts: Column, zone: str) -> Column:
    # from_utc_timestamp shifts the stored instant by the zone's offset and
    # does not read the session zone; the shifted micros are the wall clock.
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_day(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.date_from_unix_date(F.floor(_local_micros(ts, zone) / _MICROS_PER_DAY).cast("int"))


def local_hour(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.floor(F.pmod(_local_micros(ts, zone), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def next_midnight(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """The instant at which the local day after that of ``ts`` begins."""
    wall = (F.floor(_local_micros(ts, zone) / _MICROS_PER_DAY) + 1) * _MICROS_PER_DAY
    return F.to_utc_timestamp(F.timestamp_micros(wall), zone)


def local_day_key(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local date as the integer yyyyMMdd."""
    day = local_day(ts, zone)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


# Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def valid_millis(millis: Column) -> Column:
    """``millis``, or null where no timestamp can hold it."""
    return F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis)


def millis_to_ts(millis: Column) -> Column:
    return F.timestamp_millis(valid_millis(millis))


def seconds_floor(ts: Column, width_seconds: int = 1) -> Column:
    """Start of the epoch-aligned window of ``width_seconds`` holding ``ts``."""
    width = width_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def hour_floor(ts: Column) -> Column:
    return seconds_floor(ts, 3600)


def oplog_seconds(oplog_ts: Column) -> Column:
    """High 32 bits of an oplog ``ts``: epoch seconds of the change."""
    return F.shiftrightunsigned(oplog_ts, 32)


def oplog_change_ts(oplog_ts: Column) -> Column:
    return F.timestamp_seconds(oplog_seconds(oplog_ts))


def oplog_ordinal(oplog_ts: Column) -> Column:
    """Low 32 bits of an oplog ``ts``: the ordinal within the second."""
    return oplog_ts.bitwiseAND(F.lit(0xFFFFFFFF))


# Access-log time text: day/month-abbreviation/year:hour:minute:second and a
# numeric zone offset, e.g. "02/Mar/2026:7:05:09 +0800".  The hour has one or
# two digits and runs 0-23.
ACCESS_TIME_PATTERN = "dd/MMM/yyyy:H:mm:ss Z"


def parse_access_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(ACCESS_TIME_PATTERN))
