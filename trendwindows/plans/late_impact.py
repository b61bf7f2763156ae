"""What the late rows of a feed would change on the leaderboards that a live job publishes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.functions.timecols import first_window_end, floor_to, last_window_end, window_ends_s
from trendwindows.operators.ranking import top_n
from trendwindows.operators.scan import running_aggregate
from trendwindows.operators.windows import VIEW
from trendwindows.plans.ingest import CLASSIFIED_SQL, classify, valid_records
from trendwindows.sources.tables import behavior_lines


def live_and_late_counts(lines: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Views per (sliding window, item), and how many of them came after the window had closed.

    A window is closed for a line once an earlier one, of any behaviour, has a time at or after
    the window's end.  The running maximum cuts each view's windows into closed and open ones,
    which a single fan-out counts side by side.  Output: end_s, item_id, views, late_views.
    """
    valid = valid_records(classify(lines)).select("file_name", "line_no", "item_id", "behavior", "ts_s")
    seen = running_aggregate(valid, [], ["file_name", "line_no"], "ts_s", "max", inclusive=False, out="latest_s")
    ts, latest = F.col("ts_s"), F.col("latest_s")
    # the last closed end, the same for all views of a pane that are late for the same windows
    closed = F.least(floor_to(latest - size_s, slide_s) + size_s, last_window_end(ts, size_s, slide_s))
    late = F.when(first_window_end(ts, size_s, slide_s) <= latest, closed)
    pane = floor_to(ts, math.gcd(size_s, slide_s))
    panes = seen.where(F.col("behavior") == VIEW).groupBy(
        "item_id", pane.alias("pane_s"), late.alias("closed_s")).agg(F.count(F.lit(1)).alias("n"))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = F.explode(window_ends_s(F.col("pane_s"), size_s, slide_s)).alias("end_s")
    return panes.repartition(parts, "item_id").select("item_id", "closed_s", "n", ends).groupBy("end_s", "item_id").agg(
        F.sum("n").alias("views"),
        F.sum(F.when(F.col("end_s") <= F.col("closed_s"), F.col("n")).otherwise(0)).alias("late_views"))


def late_impact_of(lines: DataFrame, n: int = 3, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Windows with late views: all views, late ones, and the top ``n`` without and with them."""
    counts = live_and_late_counts(lines, size_s, slide_s)
    totals = counts.groupBy("end_s").agg(*[F.sum(c).alias(c) for c in ("views", "late_views")]).where("late_views > 0")
    boards = F.array(
        F.struct(F.lit(True).alias("live"), (F.col("views") - F.col("late_views")).alias("score")),
        F.struct(F.lit(False).alias("live"), F.col("views").alias("score")))
    scores = counts.select("end_s", "item_id", F.inline(boards)).where("score > 0")
    ranked = top_n(scores, ["end_s", "live"], "score", "item_id", n)

    def top(which) -> F.Column:
        entries = F.sort_array(F.collect_list(F.when(which, F.struct("rnk", "item_id"))))
        return F.transform(entries, lambda e: e["item_id"])

    tops = ranked.groupBy("end_s").agg(top(F.col("live")).alias("live_top"), top(~F.col("live")).alias("full_top"))
    return totals.join(tops, "end_s").select(
        (F.col("end_s") * 1000).alias("window_end_ms"), "views", "late_views", "live_top", "full_top")


def hot_items_late_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late lines change each leaderboard of the past hour."""
    return late_impact_of(behavior_lines(spark, tables_dir))


HOT_ITEMS_LATE_IMPACT_SQL = f"""
WITH v AS (
    SELECT item_id, behavior, ts_s, max(ts_s) OVER (
        ORDER BY file_name COLLATE "binary", line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_s
    FROM ({CLASSIFIED_SQL}) WHERE status = 'valid'
), w AS (
    SELECT item_id, ts_s - ((ts_s % 300) + 300) % 300 + 300 * r.i AS end_s, latest_s
    FROM v, range(1, 13) AS r(i) WHERE behavior = 'pv'
), c AS (
    SELECT end_s, item_id, count(*) AS views, count(*) FILTER (end_s <= latest_s) AS late FROM w GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS full_rank,
           row_number() OVER (PARTITION BY end_s ORDER BY views - late DESC, item_id) AS live_rank
    FROM c
)
SELECT end_s * 1000 AS window_end_ms, sum(views)::BIGINT AS views, sum(late)::BIGINT AS late_views,
       coalesce(list(item_id ORDER BY live_rank) FILTER (live_rank <= 3 AND views > late), []) AS live_top,
       list(item_id ORDER BY full_rank) FILTER (full_rank <= 3) AS full_top
FROM ranked GROUP BY end_s HAVING sum(late) > 0
"""
