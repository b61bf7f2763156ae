"""Epoch arithmetic for windows and days.

Windows are aligned to the Unix epoch and computed on integers, so results do
not depend on the session time zone and stay exact for any 64-bit time,
including clock faults far from the data's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def floor_to(value: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``value`` (exact for negatives)."""
    return value - F.pmod(value, F.lit(step))


def utc_day(ts_s: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date((floor_to(ts_s, DAY_S) / F.lit(DAY_S)).cast("int"))


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date((floor_to(ms, DAY_S * 1000) / F.lit(DAY_S * 1000)).cast("int"))


def seconds_to_timestamp(ts_s: Column) -> Column:
    """The instant ``ts_s`` seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(ts_s)


def first_window_end(ts_s: Column, size_s: int, slide_s: int) -> Column:
    """End of the earliest sliding window holding ``ts_s``.

    A window starts at every multiple of ``slide_s`` and holds ``[start, start + size_s)``;
    neither length need divide the other.
    """
    return floor_to(ts_s - F.lit(size_s), slide_s) + F.lit(slide_s + size_s)


def last_window_end(ts_s: Column, size_s: int, slide_s: int) -> Column:
    """End of the latest sliding window holding ``ts_s``; at or before ``ts_s`` if it lies in a
    gap between windows, which there are when the slide is longer than the window."""
    return floor_to(ts_s, slide_s) + F.lit(size_s)


def window_ends_s(ts_s: Column, size_s: int, slide_s: int) -> Column:
    """Array of the ends (epoch seconds) of all sliding windows holding ``ts_s``."""
    first, last = first_window_end(ts_s, size_s, slide_s), last_window_end(ts_s, size_s, slide_s)
    ends = F.sequence(first, last, F.lit(slide_s).cast("long"))
    if slide_s <= size_s:
        return ends
    return F.when(last > ts_s, ends).otherwise(F.array().cast("array<bigint>"))
