"""Parsing of the accident feeds' date-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_datetime(c: Column, date_sep: str = ":") -> Column:
    """Parse ``year<sep>month<sep>day hour:minute:second`` to TIMESTAMP_NTZ.

    The year has four digits, the other fields one or two.  Text of any other
    shape, or an impossible date or time, gives NULL.
    """
    sep = "\\" + date_sep if date_sep in ".-" else date_sep
    pattern = (rf"^(\d{{4}}){sep}(\d{{1,2}}){sep}(\d{{1,2}}) "
               r"(\d{1,2}):(\d{1,2}):(\d{1,2})\z")
    parts = [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    in_range = (c.rlike(pattern) & (hour < 24) & (minute < 60) & (second < 60))
    return F.when(in_range, F.try_make_timestamp_ntz(
        year, month, day, hour, minute, second.cast("decimal(8,6)")))


def half_hour_label(ts: Column) -> Column:
    """'HH:00:00' or 'HH:30:00' for the half-hour slot of the day of ``ts``."""
    return F.format_string("%02d:%02d:00", F.hour(ts), F.floor(F.minute(ts) / 30) * 30)


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ read as UTC wall-clock time,
    whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(1e6)
