"""Event-time windows over behaviour records: views, panes, sliding counts.

Sliding windows are computed from panes (Li et al., "No Pane, No Gain",
SIGMOD Record 2005).  A sliding window of ``size`` every ``slide`` is a union of
consecutive tumbling panes as long as the greatest common divisor of both, so:

1. each row is counted once into its (key, pane) with a partial (map-side)
   aggregate - a hot key collapses to one row per pane per task before any
   shuffle;
2. pane rows are shuffled by key only (one row per key and pane, not one per
   window);
3. each pane row fans out to the windows that hold it and is summed per
   (key, window) in the same task - the key partitioning already satisfies the
   grouping, so this step adds no shuffle.

Raw rows therefore pass through one hash aggregate instead of twelve, and the
12-fold fan-out never crosses the network.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwindows.functions.timecols import floor_to, seconds_to_timestamp, utc_day, window_ends_s

VIEW = "pv"


def with_event_time(records: DataFrame, ts_col: str = "ts_s") -> DataFrame:
    """Records with ``event_time``: the instant ``ts_s`` seconds after the epoch."""
    return records.withColumn("event_time", seconds_to_timestamp(F.col(ts_col)))


def only_behavior(records: DataFrame, code: str = VIEW) -> DataFrame:
    """Rows whose behaviour equals ``code`` exactly (no trimming or case folding)."""
    return records.where(F.col("behavior") == F.lit(code))


def views(records: DataFrame) -> DataFrame:
    """Page-view rows only."""
    return only_behavior(records, VIEW)


def pane_counts(rows: DataFrame, keys: Sequence[str], pane_s: int, ts_col: str = "ts_s",
                out: str = "view_count") -> DataFrame:
    """Rows per (key, epoch-aligned pane of ``pane_s`` seconds): ``pane_end_s``, keys, ``out``."""
    pane_end = floor_to(F.col(ts_col), pane_s) + F.lit(pane_s)
    return rows.groupBy(pane_end.alias("pane_end_s"), *keys).agg(F.count(F.lit(1)).alias(out))


def sliding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    size_s: int = 3600,
    slide_s: int = 300,
    ts_col: str = "ts_s",
    end_name: str = "window_end_ms",
    end_scale: int = 1000,
) -> DataFrame:
    """``measures`` per (sliding window, key): ``end_name``, keys, one column for each measure.

    A measure is an aggregate whose values add up, such as a count, a conditional count or a
    sum.  A window starts at every multiple of ``slide_s`` since the epoch and holds
    ``[start, start + size_s)``, whatever the two lengths; a row counts once in each window
    holding it, and in none if it lies in a gap between windows.  Only (window, key) pairs
    with a row appear.  Lengths are in the unit of ``ts_col``; the exclusive window end is
    reported times ``end_scale`` (seconds to milliseconds by default).
    """
    pane_s = math.gcd(size_s, slide_s)
    pane = floor_to(F.col(ts_col), pane_s).alias("pane_s")
    per_pane = rows.groupBy(pane, *keys).agg(*[m.alias(name) for name, m in measures.items()])
    # An explicit partition count: the pane rows are few bytes, but each fans out to
    # many windows after this exchange, so letting adaptive execution coalesce it by
    # input size would starve the fan-out stage of tasks.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = per_pane.repartition(parts, *[F.col(k) for k in keys]) if keys else per_pane
    ends = F.explode(window_ends_s(F.col("pane_s"), size_s, slide_s)).alias("end_s")
    return by_key.select(ends, *keys, *measures).groupBy(
        (F.col("end_s") * end_scale).alias(end_name), *keys
    ).agg(*[F.sum(name).alias(name) for name in measures])


def sliding_counts(rows: DataFrame, keys: Sequence[str], size_s: int = 3600, slide_s: int = 300,
                   ts_col: str = "ts_s", out: str = "view_count", end_name: str = "window_end_ms",
                   end_scale: int = 1000) -> DataFrame:
    """Rows per (sliding window, key): ``end_name``, keys, ``out`` (see :func:`sliding_sums`)."""
    return sliding_sums(rows, keys, {out: F.count(F.lit(1))}, size_s, slide_s, ts_col, end_name, end_scale)


def tumbling_counts(
    rows: DataFrame,
    keys: Sequence[str],
    size_s: int,
    ts_col: str = "ts_s",
    out: str = "view_count",
) -> DataFrame:
    """Rows per (tumbling window, key): ``window_end_ms``, keys, ``out``."""
    panes = pane_counts(rows, keys, size_s, ts_col, out)
    return panes.select((F.col("pane_end_s") * 1000).alias("window_end_ms"), *keys, out)


def daily_counts(rows: DataFrame, keys: Sequence[str], ts_col: str = "ts_s",
                 out: str = "view_count") -> DataFrame:
    """Rows per (UTC day, key): ``day``, keys, ``out``."""
    return rows.groupBy(utc_day(F.col(ts_col)).alias("day"), *keys).agg(F.count(F.lit(1)).alias(out))
