"""Record-level and per-day queries over the behaviour feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwindows.functions.timecols import HOUR_S, utc_day
from trendwindows.operators.ranking import top_n
from trendwindows.operators.windows import (
    VIEW,
    daily_counts,
    pane_counts,
    tumbling_counts,
    views,
    with_event_time,
)
from trendwindows.sources.tables import behavior_records

FUNNEL_CODES = ["pv", "cart", "fav", "buy"]


def event_time_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each behaviour record with its event time as a timestamp."""
    return with_event_time(behavior_records(spark, tables_dir))


def behavior_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only page-view records, matching the view code exactly."""
    return views(behavior_records(spark, tables_dir))


def duplicate_behavior_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records occurring more than once, identical in every field, with their count.

    Grouping treats nulls as equal.  Partial aggregation collapses repeats of a
    hot record inside each task before the shuffle.
    """
    cols = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
    counted = behavior_records(spark, tables_dir).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return counted.where(F.col("copies") >= 2)


def daily_behavior_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: rows, views, distinct users, distinct items, null behaviours."""
    rows = behavior_records(spark, tables_dir)
    return rows.groupBy(utc_day(F.col("ts_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("behavior") == VIEW).alias("n_views"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(F.col("behavior").isNull()).alias("n_null_behavior"),
    )


def hourly_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each item in each clock hour."""
    rows = views(behavior_records(spark, tables_dir)).select("item_id", "ts_s")
    hours = tumbling_counts(rows, ["item_id"], HOUR_S)
    start = F.timestamp_seconds((F.col("window_end_ms") / 1000).cast("long") - HOUR_S)
    return hours.select(start.alias("hour_start"), "item_id", "view_count")


def behavior_mix_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each behaviour code per 5-minute slice; null is its own code."""
    rows = behavior_records(spark, tables_dir).select("behavior", "ts_s")
    mix = pane_counts(rows, ["behavior"], 300, out="cnt")
    return mix.select((F.col("pane_end_s") * 1000).alias("window_end_ms"), "behavior", "cnt")


def item_behavior_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and day: views, carts, favourites and purchases."""
    rows = behavior_records(spark, tables_dir).where(F.col("behavior").isin(FUNNEL_CODES))
    return rows.groupBy("item_id", utc_day(F.col("ts_s")).alias("day")).agg(
        *[F.count_if(F.col("behavior") == c).alias(c) for c in FUNNEL_CODES]
    )


def hot_items_per_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category and day, the 3 most viewed items."""
    rows = views(behavior_records(spark, tables_dir)).where(F.col("category_id").isNotNull())
    counts = daily_counts(rows.select("category_id", "item_id", "ts_s"), ["category_id", "item_id"])
    ranked = top_n(counts, ["category_id", "day"], "view_count", "item_id", 3)
    return ranked.select("category_id", "day", "rnk", "item_id", "view_count")


def daily_hot_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` (default 10) most viewed items of each day."""
    rows = views(behavior_records(spark, tables_dir)).select("item_id", "ts_s")
    ranked = top_n(daily_counts(rows, ["item_id"]), ["day"], "view_count", "item_id", n)
    return ranked.select("day", "rnk", "item_id", "view_count")


def user_top_items_daily(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For each user and day, the ``n`` items that user viewed most."""
    rows = views(behavior_records(spark, tables_dir)).select("user_id", "item_id", "ts_s")
    counts = daily_counts(rows, ["user_id", "item_id"])
    ranked = top_n(counts, ["user_id", "day"], "view_count", "item_id", n)
    return ranked.select("user_id", "day", "rnk", "item_id", "view_count")


def item_view_totals_top(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items over the whole input.

    ``orderBy(...).limit(n)`` is planned as a per-task top-n and a merge of
    those short lists, so no task sees more than ``n`` rows per input task.
    """
    totals = views(behavior_records(spark, tables_dir)).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("view_count")
    )
    best = totals.orderBy(F.col("view_count").desc(), F.col("item_id").asc()).limit(n)
    order = Window.orderBy(F.col("view_count").desc(), F.col("item_id").asc())
    return best.select(F.row_number().over(order).alias("rnk"), "item_id", "view_count")


def distinct_viewers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewing users and view rows per item and day."""
    rows = views(behavior_records(spark, tables_dir))
    return rows.groupBy("item_id", utc_day(F.col("ts_s")).alias("day")).agg(
        F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("views")
    )


# ---------------------------------------------------------------- reference SQL

DAY_OF_TS_SQL = "CAST(to_timestamp(ts_s - (((ts_s % 86400) + 86400) % 86400)) AT TIME ZONE 'UTC' AS DATE)"

EVENT_TIME_STAMP_SQL = """
SELECT user_id, item_id, category_id, behavior, ts_s, make_timestamp(ts_s * 1000000) AS event_time
FROM user_behavior
"""

BEHAVIOR_FILTER_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"

DUPLICATE_BEHAVIOR_ROWS_SQL = """
SELECT user_id, item_id, category_id, behavior, ts_s, count(*) AS copies
FROM user_behavior GROUP BY ALL HAVING count(*) >= 2
"""

DAILY_BEHAVIOR_SUMMARY_SQL = """
SELECT CAST(make_timestamp((ts_s - (((ts_s % 86400) + 86400) % 86400)) * 1000000) AS DATE) AS day,
       count(*) AS n_rows, count(*) FILTER (WHERE behavior = 'pv') AS n_views,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (WHERE behavior IS NULL) AS n_null_behavior
FROM user_behavior GROUP BY 1
"""

HOURLY_ITEM_VIEWS_SQL = """
SELECT make_timestamp((ts_s - (((ts_s % 3600) + 3600) % 3600)) * 1000000) AS hour_start,
       item_id, count(*) AS view_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

BEHAVIOR_MIX_PER_WINDOW_SQL = """
SELECT (ts_s - (((ts_s % 300) + 300) % 300) + 300) * 1000 AS window_end_ms, behavior,
       count(*) AS cnt
FROM user_behavior GROUP BY 1, 2
"""

_DAY = "CAST(make_timestamp((ts_s - (((ts_s % 86400) + 86400) % 86400)) * 1000000) AS DATE)"

ITEM_BEHAVIOR_FUNNEL_SQL = f"""
SELECT item_id, {_DAY} AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""

HOT_ITEMS_PER_CATEGORY_DAILY_SQL = f"""
WITH c AS (SELECT category_id, {_DAY} AS day, item_id, count(*) AS view_count
           FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT category_id, day,
       CAST(row_number() OVER (PARTITION BY category_id, day
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk,
       item_id, view_count
FROM c QUALIFY rnk <= 3
"""

DAILY_HOT_ITEMS_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, item_id, count(*) AS view_count
           FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day
                                    ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk,
       item_id, view_count
FROM c QUALIFY rnk <= 10
"""

USER_TOP_ITEMS_DAILY_SQL = f"""
WITH c AS (SELECT user_id, {_DAY} AS day, item_id, count(*) AS view_count
           FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2, 3)
SELECT user_id, day,
       CAST(row_number() OVER (PARTITION BY user_id, day
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk,
       item_id, view_count
FROM c QUALIFY rnk <= 3
"""

ITEM_VIEW_TOTALS_TOP_SQL = """
WITH c AS (SELECT item_id, count(*) AS view_count FROM user_behavior
           WHERE behavior = 'pv' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk,
       item_id, view_count
FROM c QUALIFY rnk <= 10
"""

DISTINCT_VIEWERS_DAILY_SQL = f"""
SELECT item_id, {_DAY} AS day, count(DISTINCT user_id) AS viewers, count(*) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""
