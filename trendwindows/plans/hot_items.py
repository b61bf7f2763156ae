"""Hot-items queries: sliding-window view counts, leaderboards and their audits.

Each ``*_of`` function takes a records DataFrame (user_id, item_id,
category_id, behavior, ts_s) so it serves tables and files alike; the plain
functions take ``(spark, tables_dir)`` and read the ``user_behavior`` table.

The SQL constants state the same results in plain SQL over a
``user_behavior`` view; tests compare both.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwindows.functions.report import leaderboard_report
from trendwindows.functions.timecols import utc_day_of_ms
from trendwindows.operators.ranking import rank_all, sorted_entries, tie_range, top_n
from trendwindows.operators.windows import sliding_counts, tumbling_counts, views
from trendwindows.sources.tables import behavior_records

HOUR_S = 3600
FIVE_MIN_S = 300
TOP_N = 3

# ---------------------------------------------------------------- reusable


def item_window_counts_of(records: DataFrame, size_s: int = HOUR_S,
                          slide_s: int = FIVE_MIN_S) -> DataFrame:
    """Views per (sliding window, item): window_end_ms, item_id, view_count."""
    counts = sliding_counts(views(records).select("item_id", "ts_s"), ["item_id"], size_s, slide_s)
    return counts.select("window_end_ms", "item_id", "view_count")


def hot_items_of(records: DataFrame, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S,
                 n: int = TOP_N) -> DataFrame:
    """Top ``n`` viewed items per sliding window: window_end_ms, item_id, view_count, rnk."""
    counts = item_window_counts_of(records, size_s, slide_s)
    ranked = top_n(counts, ["window_end_ms"], "view_count", "item_id", n)
    return ranked.select("window_end_ms", "item_id", "view_count", "rnk")


def reports_of(top: DataFrame) -> DataFrame:
    """One leaderboard text per window from ranked rows: window_end_ms, report."""
    per_window = top.groupBy("window_end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "item_id", "view_count"))).alias("ranked")
    )
    return per_window.select(
        "window_end_ms", leaderboard_report(F.col("window_end_ms"), F.col("ranked")).alias("report")
    )


# ---------------------------------------------------------------- queries


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5 minutes of event time, the 3 most viewed items of the past hour."""
    return hot_items_of(behavior_records(spark, tables_dir))


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-items leaderboard as one text report per window."""
    return reports_of(hot_items(spark, tables_dir))


def item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View count of every item in every 60-minute window sliding by 5 minutes."""
    return item_window_counts_of(behavior_records(spark, tables_dir))


def window_top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` (default 10) viewed items per sliding window."""
    return hot_items_of(behavior_records(spark, tables_dir), n=n)


def window_rank_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item ranked within every sliding window, no cut."""
    records = behavior_records(spark, tables_dir)
    # each view's range of items is looked up once, before the view counts in 12 windows
    seen = views(records).select("item_id", "ts_s", tie_range(records, "item_id").alias("items"))
    counts = sliding_counts(seen, ["item_id", "items"], HOUR_S, FIVE_MIN_S)
    ranked = rank_all(counts, ["window_end_ms"], "view_count", "item_id", within="items")
    return ranked.select("window_end_ms", "item_id", "view_count", "rnk")


def window_sorted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sliding window, all viewed items sorted by views as one array."""
    counts = item_window_counts(spark, tables_dir)
    return sorted_entries(counts, ["window_end_ms"], "view_count", "item_id",
                          ["item_id", "view_count"], "items")


def hot_items_by_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 items per sliding hour window for each behaviour code separately."""
    rows = behavior_records(spark, tables_dir).where(F.col("behavior").isNotNull())
    counts = sliding_counts(rows.select("behavior", "item_id", "ts_s"), ["behavior", "item_id"],
                            HOUR_S, FIVE_MIN_S, out="cnt")
    ranked = top_n(counts, ["behavior", "window_end_ms"], "cnt", "item_id", TOP_N)
    return ranked.select("behavior", "window_end_ms", "rnk", "item_id", "cnt")


def category_window_counts_of(records: DataFrame) -> DataFrame:
    rows = views(records).where(F.col("category_id").isNotNull()).select("category_id", "ts_s")
    return sliding_counts(rows, ["category_id"], HOUR_S, FIVE_MIN_S)


def category_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of every category in every sliding hour window."""
    counts = category_window_counts_of(behavior_records(spark, tables_dir))
    return counts.select("window_end_ms", "category_id", "view_count")


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 most viewed categories per sliding hour window."""
    counts = category_window_counts_of(behavior_records(spark, tables_dir))
    ranked = top_n(counts, ["window_end_ms"], "view_count", "category_id", TOP_N)
    return ranked.select("window_end_ms", "rnk", "category_id", "view_count")


def hot_items_per_category(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top ``n`` viewed items within each category per sliding hour window.

    Counted per (category, item, pane) before the shuffle; a hot category's
    window is cut to ``n`` rows per task by the partial group limit.
    """
    rows = views(behavior_records(spark, tables_dir)).where(F.col("category_id").isNotNull())
    counts = sliding_counts(rows.select("category_id", "item_id", "ts_s"), ["category_id", "item_id"],
                            HOUR_S, FIVE_MIN_S)
    ranked = top_n(counts, ["category_id", "window_end_ms"], "view_count", "item_id", n)
    return ranked.select("window_end_ms", "category_id", "rnk", "item_id", "view_count")


def active_users_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 users with most views per sliding hour window (crawler spotting)."""
    rows = views(behavior_records(spark, tables_dir)).select("user_id", "ts_s")
    counts = sliding_counts(rows, ["user_id"], HOUR_S, FIVE_MIN_S)
    ranked = top_n(counts, ["window_end_ms"], "view_count", "user_id", TOP_N)
    return ranked.select("window_end_ms", "rnk", "user_id", "view_count")


def window_item_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewed items and view rows per sliding hour window."""
    counts = item_window_counts(spark, tables_dir)
    return counts.groupBy("window_end_ms").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("view_count").alias("n_views")
    )


def windows_short_of_n(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Windows with fewer distinct viewed items than the leaderboard size."""
    card = window_item_cardinality(spark, tables_dir)
    return card.where(F.col("n_items") < n).select("window_end_ms", "n_items")


def window_ties_at_cut(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Windows whose n-th and (n+1)-th largest item counts tie at the cut."""
    counts = item_window_counts(spark, tables_dir)
    edge = top_n(counts, ["window_end_ms"], "view_count", "item_id", n + 1)
    cut = edge.groupBy("window_end_ms").agg(
        F.max(F.when(F.col("rnk") == n, F.col("view_count"))).alias("c_in"),
        F.max(F.when(F.col("rnk") == n + 1, F.col("view_count"))).alias("c_out"),
    ).where(F.col("c_in") == F.col("c_out"))
    tied = counts.join(cut, "window_end_ms").where(F.col("view_count") == F.col("c_in"))
    return tied.groupBy("window_end_ms").agg(
        F.first("c_in").alias("cut_count"), F.count(F.lit(1)).alias("n_tied")
    )


def hot_items_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items in a window's top 3 that were not in the previous window's top 3."""
    top = hot_items(spark, tables_dir)
    earlier = top.select(
        (F.col("window_end_ms") + FIVE_MIN_S * 1000).alias("window_end_ms"), "item_id"
    )
    entered = top.join(earlier, ["window_end_ms", "item_id"], "left_anti")
    return entered.select("window_end_ms", "item_id", "rnk", "view_count")


def hot_item_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive windows in which an item stayed in the top 3.

    Gaps and islands: along an item's window ends, end / slide minus the
    running position is constant exactly within a run of consecutive ends.
    Per item that is one row per window it led, bounded by the time span.
    """
    top = hot_items(spark, tables_dir).select("item_id", "window_end_ms")
    step = FIVE_MIN_S * 1000
    pos = F.row_number().over(Window.partitionBy("item_id").orderBy("window_end_ms"))
    grouped = top.withColumn("run", (F.col("window_end_ms") / step).cast("long") - pos)
    return grouped.groupBy("item_id", "run").agg(
        F.min("window_end_ms").alias("first_end_ms"),
        F.max("window_end_ms").alias("last_end_ms"),
        F.count(F.lit(1)).alias("n_windows"),
    ).drop("run")


def hot_items_daily_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 items of the past 24 hours, refreshed every hour."""
    return hot_items_of(behavior_records(spark, tables_dir), size_s=24 * HOUR_S, slide_s=HOUR_S)


def item_view_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each item per 5-minute pane: the blocks sliding windows sum."""
    rows = views(behavior_records(spark, tables_dir)).select("item_id", "ts_s")
    panes = tumbling_counts(rows, ["item_id"], FIVE_MIN_S)
    return panes.select(F.col("window_end_ms").alias("pane_end_ms"), "item_id", "view_count")


VERSION_SCHEMA = "window_day date, version long"


def backfill_hot_items_day(records: DataFrame, day: dt.date, table_path: str,
                           size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S,
                           n: int = TOP_N) -> DataFrame:
    """Recompute one UTC day of the hot-items table; the new rows supersede the day's old ones.

    Only the views that can fall in a window ending on ``day`` are read (the
    bounds reach the parquet scan).  The day's rows are appended as a new
    version (``window_day=D/version=V``) and readers take the latest version
    of each day (:func:`current_hot_items`), so other days stay untouched,
    nothing stored is deleted, a re-run gives the same current table and a
    failed run leaves the previous version current.  Returns the day's
    current rows.
    """
    start_s = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    end_s = start_s + 86400
    needed = records.where(
        (F.col("ts_s") >= start_s - size_s) & (F.col("ts_s") < end_s - slide_s)
    )
    version = time.time_ns()
    top = hot_items_of(needed, size_s, slide_s, n).where(
        (F.col("window_end_ms") >= start_s * 1000) & (F.col("window_end_ms") < end_s * 1000)
    )
    (top.withColumn("window_day", utc_day_of_ms(F.col("window_end_ms")))
        .withColumn("version", F.lit(version))
        .write.mode("append").partitionBy("window_day", "version").parquet(table_path))
    spark = records.sparkSession
    made = spark.createDataFrame([(day, version)], VERSION_SCHEMA)  # also for a day without rows
    made.write.mode("append").parquet(f"{table_path}-versions")
    current = current_hot_items(records.sparkSession, table_path)
    return current.where(F.col("window_day") == F.lit(day)).select(
        "window_end_ms", "item_id", "view_count", "rnk"
    )


def current_hot_items(spark: SparkSession, table_path: str) -> DataFrame:
    """The backfilled hot-items table as of now: the latest version of every day."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{table_path}-versions")
    schema = f"window_end_ms long, item_id long, view_count long, rnk int, {VERSION_SCHEMA}"
    stored = spark.read.schema(schema).parquet(table_path)
    latest = versions.groupBy("window_day").agg(F.max("version").alias("version"))
    return stored.join(latest, ["window_day", "version"], "left_semi")


BACKFILL_DAY = dt.date(2021, 3, 3)


def hot_items_daily_backfill(spark: SparkSession, tables_dir: str,
                             day: dt.date = BACKFILL_DAY,
                             table_path: str | None = None) -> DataFrame:
    """Rebuild one day (default 2021-03-03) of the hot-items table at ``table_path`` (default: a new one)."""
    from trendwindows.session import fresh_path

    table = table_path or fresh_path(spark, "tables/hot_items_by_day")
    return backfill_hot_items_day(behavior_records(spark, tables_dir), day, table)


# ---------------------------------------------------------------- reference SQL

VIEW_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT item_id, ts_s FROM user_behavior WHERE behavior = 'pv')
SELECT ((ts_s - (((ts_s % 300) + 300) % 300)) + 300 * r.i) * 1000 AS window_end_ms,
       item_id, count(*) AS view_count
FROM v, range(1, 13) AS r(i)
GROUP BY 1, 2
"""

HOT_ITEMS_SQL = f"""
WITH c AS ({VIEW_WINDOW_COUNTS_SQL})
SELECT window_end_ms, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""

WINDOW_TOP_10_SQL = HOT_ITEMS_SQL.replace("rnk <= 3", "rnk <= 10")

WINDOW_RANK_ALL_SQL = HOT_ITEMS_SQL.replace("QUALIFY rnk <= 3", "")

HOT_ITEMS_REPORT_SQL = f"""
WITH t AS ({HOT_ITEMS_SQL})
SELECT window_end_ms,
       '=============================' || chr(10) || '时间:' ||
       strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('No' || rnk || ': 商品ID=' || item_id || ' 浏览量=' || view_count || chr(10), ''
                  ORDER BY rnk) ||
       '=============================' || chr(10) AS report
FROM t GROUP BY window_end_ms
"""

WINDOW_SORTED_ITEMS_SQL = f"""
WITH c AS ({VIEW_WINDOW_COUNTS_SQL})
SELECT window_end_ms,
       list({{'item_id': item_id, 'view_count': view_count}}
            ORDER BY view_count DESC, item_id) AS items
FROM c GROUP BY window_end_ms
"""

HOT_ITEMS_BY_BEHAVIOR_SQL = """
WITH c AS (
  SELECT behavior, ((ts_s - (((ts_s % 300) + 300) % 300)) + 300 * r.i) * 1000 AS window_end_ms,
         item_id, count(*) AS cnt
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior IS NOT NULL GROUP BY 1, 2, 3)
SELECT behavior, window_end_ms,
       CAST(row_number() OVER (PARTITION BY behavior, window_end_ms
                               ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk, item_id, cnt
FROM c QUALIFY rnk <= 3
"""

CATEGORY_WINDOW_COUNTS_SQL = """
SELECT ((ts_s - (((ts_s % 300) + 300) % 300)) + 300 * r.i) * 1000 AS window_end_ms,
       category_id, count(*) AS view_count
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv' AND category_id IS NOT NULL
GROUP BY 1, 2
"""

HOT_CATEGORIES_SQL = f"""
WITH c AS ({CATEGORY_WINDOW_COUNTS_SQL})
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, category_id) AS INTEGER) AS rnk,
       category_id, view_count
FROM c QUALIFY rnk <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT ((ts_s - (((ts_s % 300) + 300) % 300)) + 300 * r.i) * 1000 AS window_end_ms,
         category_id, item_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT window_end_ms, category_id,
       CAST(row_number() OVER (PARTITION BY category_id, window_end_ms
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk,
       item_id, view_count
FROM c QUALIFY rnk <= 3
"""

ACTIVE_USERS_SQL = """
WITH c AS (
  SELECT ((ts_s - (((ts_s % 300) + 300) % 300)) + 300 * r.i) * 1000 AS window_end_ms,
         user_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, user_id) AS INTEGER) AS rnk,
       user_id, view_count
FROM c QUALIFY rnk <= 3
"""

WINDOW_ITEM_CARDINALITY_SQL = f"""
WITH c AS ({VIEW_WINDOW_COUNTS_SQL})
SELECT window_end_ms, count(*) AS n_items, CAST(sum(view_count) AS BIGINT) AS n_views
FROM c GROUP BY window_end_ms
"""

WINDOWS_SHORT_OF_3_SQL = f"""
WITH c AS ({WINDOW_ITEM_CARDINALITY_SQL})
SELECT window_end_ms, n_items FROM c WHERE n_items < 3
"""

WINDOW_TIES_AT_CUT_SQL = f"""
WITH c AS ({VIEW_WINDOW_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end_ms
                                   ORDER BY view_count DESC, item_id) AS rn FROM c),
cut AS (SELECT window_end_ms, max(view_count) FILTER (WHERE rn = 3) AS c3,
               max(view_count) FILTER (WHERE rn = 4) AS c4
        FROM r GROUP BY window_end_ms)
SELECT cut.window_end_ms, c3 AS cut_count, count(*) AS n_tied
FROM cut JOIN c ON c.window_end_ms = cut.window_end_ms AND c.view_count = cut.c3
WHERE c3 = c4
GROUP BY cut.window_end_ms, c3
"""

HOT_ITEMS_MOVERS_SQL = f"""
WITH t AS ({HOT_ITEMS_SQL})
SELECT a.window_end_ms, a.item_id, a.rnk, a.view_count
FROM t a
WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.item_id = a.item_id
                  AND b.window_end_ms = a.window_end_ms - 300000)
"""

HOT_ITEM_STREAKS_SQL = f"""
WITH t AS ({HOT_ITEMS_SQL}),
g AS (SELECT item_id, window_end_ms,
             window_end_ms // 300000 - row_number() OVER (PARTITION BY item_id
                                                          ORDER BY window_end_ms) AS run
      FROM t)
SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
       count(*) AS n_windows
FROM g GROUP BY item_id, run
"""

HOT_ITEMS_DAILY_SLIDING_SQL = """
WITH c AS (
  SELECT ((ts_s - (((ts_s % 3600) + 3600) % 3600)) + 3600 * r.i) * 1000 AS window_end_ms,
         item_id, count(*) AS view_count
  FROM user_behavior, range(1, 25) AS r(i)
  WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT window_end_ms, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""

ITEM_VIEW_PANES_SQL = """
SELECT (ts_s - (((ts_s % 300) + 300) % 300) + 300) * 1000 AS pane_end_ms,
       item_id, count(*) AS view_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

HOT_ITEMS_DAILY_BACKFILL_SQL = f"""
SELECT * FROM ({HOT_ITEMS_SQL})
WHERE window_end_ms >= epoch_ms(TIMESTAMP '2021-03-03 00:00:00')
  AND window_end_ms < epoch_ms(TIMESTAMP '2021-03-04 00:00:00')
"""
