"""Approximate queries with stated error bounds, built on mergeable sketches.

Sliding windows use the pane trick with sketches instead of counts: one
sketch per 5-minute pane, then each window merges the sketches of its 12
panes.  Raw rows are read once, and what crosses the network per window is
bounded by the sketch size, however many items or rows a window holds.

* Frequent items (``approx_top_k_*``, a Misra-Gries style sketch): with
  ``maxItemsTracked`` of 10,000 the count error is a few ten-thousandths of the
  window's rows, inside the 0.001 n the leaderboard needs.  Where so many items are
  alike that the sketch names too few, that window's items are counted exactly.
* Distinct counts (``hll_sketch_*``, HyperLogLog): relative standard error
  about 1.04 / sqrt(2^lgK); exact-sized lists for small sets.
* Quantiles (``percentile_approx``): rank error at most 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwindows.functions.timecols import floor_to, utc_day
from trendwindows.operators.lines import tokens_of
from trendwindows.operators.ranking import top_n
from trendwindows.operators.windows import daily_counts, pane_counts, views
from trendwindows.plans.words import window_start
from trendwindows.sources.tables import behavior_records, text_lines

HOUR_S = 3600
PANE_S = 300
FANOUT = HOUR_S // PANE_S
TRACKED_ITEMS = 10_000


def _call(name: str, *args) -> Column:
    return F.call_function(name, *[a if isinstance(a, Column) else F.lit(a) for a in args])


def _pane_windows(df: DataFrame, pane_end_s: str) -> DataFrame:
    """Each pane row once per sliding window holding the pane: adds window_end_ms."""
    first = F.col(pane_end_s) * 1000
    ends = F.sequence(first, first + F.lit((FANOUT - 1) * PANE_S * 1000),
                      F.lit(PANE_S * 1000).cast("long"))
    return df.withColumn("window_end_ms", F.explode(ends))


def _exact_top(rows: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """Rows (window_end_ms, exact): the top ``n`` items of the given windows, from pane counts."""
    end = (F.col("window_end_ms") / 1000).cast("long")
    held = F.sequence(end - (FANOUT - 1) * PANE_S, end, F.lit(PANE_S).cast("long"))
    panes = windows.select(F.explode(held).alias("pane_end_s")).distinct()
    counted = pane_counts(rows, ["item_id"], PANE_S).join(panes, "pane_end_s", "left_semi")
    fanned = _pane_windows(counted, "pane_end_s").join(windows, "window_end_ms", "left_semi")
    items = fanned.groupBy("window_end_ms", "item_id").agg(F.sum("view_count").alias("view_count"))
    entry = F.struct(F.col("item_id").alias("item"), F.col("view_count").alias("count"))
    best = top_n(items, ["window_end_ms"], "view_count", "item_id", n)
    return best.groupBy("window_end_ms").agg(F.collect_list(entry).alias("exact"))


def approx_hot_items(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Approximate top-``n`` viewed items per sliding hour window, bounded count error."""
    rows = views(behavior_records(spark, tables_dir))
    panes = rows.groupBy((floor_to(F.col("ts_s"), PANE_S) + PANE_S).alias("pane_end_s")).agg(
        _call("approx_top_k_accumulate", F.col("item_id"), TRACKED_ITEMS).alias("sketch")
    )
    windows = _pane_windows(panes, "pane_end_s").groupBy("window_end_ms").agg(
        _call("approx_top_k_combine", F.col("sketch"), TRACKED_ITEMS).alias("sketch")
    )
    named = windows.select("window_end_ms", _call("approx_top_k_estimate", F.col("sketch"), n).alias("top"))
    few = F.size("top") < n
    exact = _exact_top(rows, named.where(few).select("window_end_ms"), n)
    entries = F.when(few, F.coalesce("exact", "top")).otherwise(F.col("top"))
    top = named.join(exact, "window_end_ms", "left").select(
        "window_end_ms", F.explode(entries).alias("e")
    ).select("window_end_ms", F.col("e.item").alias("item_id"), F.col("e.count").alias("est_count"))
    order = Window.partitionBy("window_end_ms").orderBy(F.col("est_count").desc(), F.col("item_id"))
    return top.select("window_end_ms", F.row_number().over(order).alias("rnk"), "item_id", "est_count")


def approx_distinct_viewers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per item and day (HyperLogLog, ~0.8% error at lgK 14)."""
    rows = views(behavior_records(spark, tables_dir))
    return rows.groupBy("item_id", utc_day(F.col("ts_s")).alias("day")).agg(
        _call("hll_sketch_estimate", _call("hll_sketch_agg", F.col("user_id"), lg_k))
        .cast("double").alias("est_viewers")
    )


def approx_distinct_words_hourly(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct words per hour of arrival (~0.4% error at lgK 16).

    The sketch ignores empty strings, but the empty token is a word; every
    word is prefixed with one fixed character first, which keeps distinct
    words distinct and makes the empty word countable.
    """
    toks = tokens_of(text_lines(spark, tables_dir).select("arrival_time", "line"), ["arrival_time"])
    word = F.concat(F.lit("w"), F.col("token"))
    return toks.groupBy(window_start("arrival_time", HOUR_S).alias("window_start")).agg(
        _call("hll_sketch_estimate", _call("hll_sketch_agg", word, lg_k))
        .cast("double").alias("est_words")
    )


def approx_window_item_cardinality(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct items per sliding hour window, merged from pane sketches."""
    rows = views(behavior_records(spark, tables_dir))
    panes = rows.groupBy((floor_to(F.col("ts_s"), PANE_S) + PANE_S).alias("pane_end_s")).agg(
        _call("hll_sketch_agg", F.col("item_id"), lg_k).alias("sketch")
    )
    merged = _pane_windows(panes, "pane_end_s").groupBy("window_end_ms").agg(
        _call("hll_union_agg", F.col("sketch")).alias("sketch")
    )
    return merged.select(
        "window_end_ms", _call("hll_sketch_estimate", F.col("sketch")).cast("double").alias("est_items")
    )


def approx_word_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01,
                              slack: float = 0.0005) -> DataFrame:
    """Per hour, words making up at least ``share`` of its tokens, with estimated counts.

    A word is reported when its estimate reaches ``share - slack`` of the
    hour's tokens; with the sketch's error below ``slack`` that includes every
    word at ``share`` and excludes every word below ``share - 2 * slack``.
    """
    toks = tokens_of(text_lines(spark, tables_dir).select("arrival_time", "line"), ["arrival_time"])
    cap = int(1 / (share - slack)) + 1
    hours = toks.groupBy(window_start("arrival_time", HOUR_S).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        _call("approx_top_k", F.col("token"), cap, TRACKED_ITEMS).alias("top"),
    )
    hits = hours.select("window_start", "n_tokens", F.explode("top").alias("e"))
    return hits.where(F.col("e.count") >= F.col("n_tokens") * (share - slack)).select(
        "window_start", F.col("e.item").alias("word"), F.col("e.count").alias("est_cnt")
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_item_view_quantiles(spark: SparkSession, tables_dir: str,
                               accuracy: int = 1000) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of views per viewed item."""
    rows = views(behavior_records(spark, tables_dir)).select("item_id", "ts_s")
    per_item = daily_counts(rows, ["item_id"])
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_day = per_item.groupBy("day").agg(
        F.percentile_approx("view_count", qs, accuracy).alias("values")
    )
    return per_day.select(
        "day", F.posexplode("values").alias("i", "value")
    ).select("day", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("long"))
