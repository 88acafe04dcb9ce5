"""Calendar features as column expressions, all in UTC.

The session time zone must be UTC (see :func:`cellscope.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Night runs from 22:00 to 05:59 and crosses midnight; office hours are
# Monday to Friday, 09:00 to 17:59.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6
OFFICE_START_HOUR = 9
OFFICE_END_HOUR = 18


def iso_dow(ts: Column) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def is_night(ts: Column) -> Column:
    h = F.hour(ts)
    return (h >= NIGHT_START_HOUR) | (h < NIGHT_END_HOUR)


def is_office(ts: Column) -> Column:
    h = F.hour(ts)
    return (iso_dow(ts) <= 5) & (h >= OFFICE_START_HOUR) & (h < OFFICE_END_HOUR)


def bin_index(ts: Column, slot_seconds: int) -> Column:
    """floor(seconds since the epoch / slot), a bin aligned to the hour for slots dividing it."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000 * slot_seconds)).cast("long")


def bin_start(ts: Column, slot_seconds: int) -> Column:
    """Start timestamp of the bin of ``ts``."""
    return F.timestamp_seconds(bin_index(ts, slot_seconds) * slot_seconds)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def time_features(df, ts_col: str = "ts", slot_seconds: int = 900):
    """Add day, dow, hour, time_bin, is_night and is_office of ``ts_col``."""
    ts = F.col(ts_col)
    return df.select(
        "*",
        F.to_date(ts).alias("day"),
        iso_dow(ts).alias("dow"),
        F.hour(ts).alias("hour"),
        bin_index(ts, slot_seconds).alias("time_bin"),
        is_night(ts).alias("is_night"),
        is_office(ts).alias("is_office"),
    )
