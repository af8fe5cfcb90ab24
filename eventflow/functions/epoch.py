"""Epoch numbers to UTC dates and wall-clock timestamps, independent of the session time zone.

Casting a session-zone timestamp to a date or to TIMESTAMP_NTZ uses
``spark.sql.session.timeZone``; these expressions work on the epoch number instead, so a
day or an hour is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Seconds after the epoch of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range of
# dates and timestamps; values outside it give null instead of failing the job.
MIN_SECONDS = -62_135_596_800
MAX_SECONDS = 253_402_300_799


def _in_range(seconds: Column) -> Column:
    return (seconds >= MIN_SECONDS) & (seconds <= MAX_SECONDS)


def utc_date_from_seconds(seconds: Column) -> Column:
    """DATE of the UTC day holding ``seconds`` after the epoch (null out of range)."""
    return F.when(_in_range(seconds),
                  F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))


def utc_date_from_millis(millis: Column) -> Column:
    """DATE of the UTC day holding ``millis`` milliseconds after the epoch (null out of range)."""
    return utc_date_from_seconds(F.floor(millis / 1000))


def utc_ntz_from_seconds(seconds: Column) -> Column:
    """TIMESTAMP_NTZ showing the UTC wall-clock time of ``seconds`` after the epoch
    (null out of range)."""
    day = utc_date_from_seconds(seconds)
    of_day = F.pmod(seconds, F.lit(86400))
    return F.when(day.isNotNull(), F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(of_day / 3600).cast("int"), F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("decimal(8,6)")))


def timestamp_from_millis(millis: Column) -> Column:
    """TIMESTAMP of ``millis`` milliseconds after the epoch (null out of range)."""
    return F.when(_in_range(F.floor(millis / 1000)), F.timestamp_millis(millis))
