"""Continuous windowed jobs: hot items, window counts, top words.

Closed-window jobs take a watermark on event time and emit each window once,
when the watermark reaches its end; nothing is updated later.  Those on behaviour
records carry their open counts as tables (:mod:`trendwindows.streaming.closing`).
Updating jobs (update mode) keep every window open and emit changed counts
each micro-batch.

:func:`hot_items_stream_of` is the same ranking as a streaming DataFrame, to go on from
with other streaming operators.  Its state holds a count for every window and item.  Its
watermark follows every record, not only views: the view test is applied inside the
aggregate (``count_if``) rather than as a filter, which the optimizer would otherwise push
below the watermark.

Top-N on a stream: Spark has no ``row_number`` over a stream, so ranking is a
second aggregation keyed by window.  To keep a window with a huge catalogue off
a single task, items are first reduced to their top N per (window, bucket),
with buckets from a hash of the key; the short bucket lists are then merged per
window.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows import schemas
from trendwindows.operators.lines import tokens_of
from trendwindows.operators.ranking import top_n
from trendwindows.operators.windows import VIEW
from trendwindows.plans import hot_items as hot_sql
from trendwindows.plans import words as word_sql
from trendwindows.sources.tables import stream_table, table_path
from trendwindows.sources.textfiles import text_file_lines
from trendwindows.streaming.closing import run_closed_counts
from trendwindows.streaming.runner import (
    batch_log_writer,
    job_paths,
    latest_rows,
    run_append,
    run_batches,
)
from trendwindows.streaming.versions import all_batches, write_version


LEADER_SCHEMA = "window_end_ms long, item_id long, view_count long, rnk int"


def behavior_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, "user_behavior"), schemas.BEHAVIOR, **options)


def text_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, "text_lines"), schemas.TEXT_LINE, **options)


def closed_window_counts(
    records: DataFrame, key: str, size: str = "60 minutes", slide: str = "5 minutes",
    delay: str = "0 seconds", counted: Column | None = None, out: str = "view_count",
) -> DataFrame:
    """Per (window, key) counts of ``counted`` rows, emitted once per closed window.

    Every record advances the watermark; only rows where ``counted`` holds
    are counted (views by default), and keys without such rows are dropped.
    """
    counted = (F.col("behavior") == VIEW) if counted is None else counted
    timed = records.withColumn("event_time", F.timestamp_seconds("ts_s")).withWatermark(
        "event_time", delay
    )
    counts = timed.groupBy(F.window("event_time", size, slide).alias("window"), key).agg(
        F.count_if(counted).alias(out)
    )
    return counts.where(F.col(out) > 0)


def stream_top_lists(counts: DataFrame, key: str, score: str, n: int,
                     buckets: int | None = None) -> DataFrame:
    """Top ``n`` keys per window of a windowed-count stream, as one sorted list:
    window, top (array of struct<neg, key>, ``neg`` the negated score).

    Ties are broken by ``key`` ascending.  Runs in append mode.  A window's
    keys are spread over ``buckets`` lists (default: the shuffle partition
    count, which a cluster sizes to its data), so one list holds about
    1/buckets of a window's keys and the final merge per window at most
    ``buckets * n`` entries.
    """
    if buckets is None:
        buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entry = F.struct((-F.col(score)).alias("neg"), F.col(key).alias("key"))
    if buckets > 1:
        lists = counts.groupBy("window", F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")).agg(
            F.slice(F.sort_array(F.collect_list(entry)), 1, n).alias("top")
        )
        return lists.groupBy("window").agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, n).alias("top")
        )
    return counts.groupBy("window").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, n).alias("top"))


def stream_top_n(counts: DataFrame, key: str, score: str, n: int,
                 buckets: int | None = None) -> DataFrame:
    """Top ``n`` keys per window of a windowed-count stream: window, key, score, rnk."""
    ranked = stream_top_lists(counts, key, score, n, buckets).select(
        "window", F.posexplode("top").alias("pos", "e")
    )
    return ranked.select(
        "window", F.col("e.key").alias(key), (-F.col("e.neg")).alias(score),
        (F.col("pos") + 1).cast("int").alias("rnk"),
    )


def window_end_ms(col: str = "window") -> Column:
    return F.unix_millis(F.col(col).end).alias("window_end_ms")


def hot_items_stream_of(records: DataFrame, n: int = 3, delay: str = "0 seconds",
                        size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    counts = closed_window_counts(records, "item_id", f"{size_s} seconds", f"{slide_s} seconds", delay)
    top = stream_top_n(counts, "item_id", "view_count", n)
    return top.select(window_end_ms(), "item_id", "view_count", "rnk")


# ---------------------------------------------------------------- jobs
# Each job runs until the available input is consumed, writes to ``out`` and keeps its progress
# under ``checkpoint``; run again with the same two folders, it goes on where it stopped.  It
# returns the result of all its runs so far.


def _run_closed(records: DataFrame, key: str, rows_of: Callable[[DataFrame], DataFrame], schema: str, out: str,
                checkpoint: str, **options) -> DataFrame:
    """Write ``rows_of`` the counts of each window to ``out`` when it closes; returns all rows so far."""
    run_closed_counts(records, key, lambda counts, batch_id: write_version(rows_of(counts), out, batch_id),
                      checkpoint, **options)
    return all_batches(records.sparkSession, out, schema).drop("batch_id")


def hot_items_job(records: DataFrame, out: str, checkpoint: str, n: int = 3, delay: str = "0 seconds",
                  size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Most viewed items per sliding window, each window written once, when it closes."""
    return _run_closed(records, "item_id", lambda counts: leaders(counts, "item_id", n), LEADER_SCHEMA, out,
                       checkpoint, delay=delay, size_s=size_s, slide_s=slide_s)


def leaders(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` keys per window of closed windows: window_end_ms, key, view_count, rnk."""
    return top_n(counts, ["window_end_ms"], "view_count", key, n).select("window_end_ms", key, "view_count", "rnk")


def hot_items_report_job(records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Leaderboard reports, written as a table (``out``/table) and as text (``out``/text)."""

    def write(counts: DataFrame, batch_id: int) -> None:
        reports = hot_sql.reports_of(leaders(counts, "item_id", 3)).persist()
        write_version(reports, f"{out}/table", batch_id)
        write_version(reports.select("report"), f"{out}/text", batch_id, fmt="text")
        reports.unpersist()

    run_closed_counts(records, "item_id", write, checkpoint)
    stored = all_batches(records.sparkSession, f"{out}/table", "window_end_ms long, report string")
    return stored.select("window_end_ms", "report")


def item_window_counts_job(records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """View counts of every item per sliding hour, each window written once, when it closes."""
    columns = ["window_end_ms", "item_id", "view_count"]
    return _run_closed(records, "item_id", lambda counts: counts.select(*columns),
                       "window_end_ms long, item_id long, view_count long", out, checkpoint)


def hot_categories_job(records: DataFrame, out: str, checkpoint: str, n: int = 3) -> DataFrame:
    """Most viewed categories per sliding hour, each window written once, when it closes."""
    columns = ["window_end_ms", "rnk", "category_id", "view_count"]
    return _run_closed(records, "category_id", lambda counts: leaders(counts, "category_id", n).select(*columns),
                       "window_end_ms long, rnk int, category_id int, view_count long", out, checkpoint,
                       counted=(F.col("behavior") == VIEW) & F.col("category_id").isNotNull())


def top_words_job(lines: DataFrame, out: str, checkpoint: str, n: int = 10) -> DataFrame:
    """Most frequent words per hour of arrival, each hour written once, when it closes."""
    timed = lines.withWatermark("arrival_time", "0 seconds")
    toks = tokens_of(timed.select("arrival_time", "line"), ["arrival_time"])
    counts = toks.groupBy(F.window("arrival_time", "1 hour").alias("window"),
                          F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))
    top = stream_top_n(counts, "word", "cnt", n)
    return run_append(top.select(F.col("window.start").alias("window_start"), "rnk", "word", "cnt"),
                      out, checkpoint)


def word_counts_updating(lines: DataFrame, time_col: Column, size: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of ``time_col``, for update-mode jobs."""
    toks = tokens_of(lines.select(time_col.alias("t"), "line"), ["t"])
    counts = toks.groupBy(F.window("t", size).alias("window"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "word", "cnt",
    )


WORD_COUNT_COLUMNS = ["window_start", "window_end", "word", "cnt"]


def word_count_job(lines: DataFrame, out: str, checkpoint: str, time_col: Column | None = None,
                   size: str = "5 seconds") -> DataFrame:
    """Word counts per window of arrival (or of ``time_col``), updated with every micro-batch."""
    counts = word_counts_updating(lines, F.col("arrival_time") if time_col is None else time_col, size)
    run_batches(counts, batch_log_writer(out), checkpoint)
    return latest_rows(lines.sparkSession, out, ["window_start", "word"], WORD_COUNT_COLUMNS)


def item_view_panes_job(records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """View counts of every item per 5 minutes, updated with every micro-batch."""
    counts = records.where(F.col("behavior") == VIEW).groupBy(
        F.window(F.timestamp_seconds("ts_s"), "5 minutes").alias("window"), "item_id"
    ).agg(F.count(F.lit(1)).alias("view_count")).select(
        window_end_ms().alias("pane_end_ms"), "item_id", "view_count"
    )
    run_batches(counts, batch_log_writer(out), checkpoint)
    return latest_rows(records.sparkSession, out, ["pane_end_ms", "item_id"],
                       ["pane_end_ms", "item_id", "view_count"])


def word_count_text_files_stream(spark: SparkSession, path: str, out: str, checkpoint: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """The live word count over text files arriving under ``path``.

    Each file is read once, in the micro-batch that finds it; a line arrives at
    its file's write time.  Returns the current counts.
    """
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return word_count_job(text_file_lines(spark, path, stream=True, **options), out, checkpoint)


# ---------------------------------------------------------------- jobs over the stored tables


def hot_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot items as a continuous job; each window emitted once when closed."""
    return hot_items_job(behavior_stream(spark, tables_dir), *job_paths(spark, "hot_items"))


def hot_items_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard reports from the continuous job, written as text and as a table."""
    return hot_items_report_job(behavior_stream(spark, tables_dir), *job_paths(spark, "hot_items_report"))


def item_window_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item sliding-window view counts, each window emitted once when closed."""
    return item_window_counts_job(behavior_stream(spark, tables_dir), *job_paths(spark, "item_window_counts"))


def hot_categories_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 categories per sliding hour window, each window emitted once."""
    return hot_categories_job(behavior_stream(spark, tables_dir), *job_paths(spark, "hot_categories"))


def top_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent words per hour of arrival, each hour emitted once closed."""
    return top_words_job(text_stream(spark, tables_dir), *job_paths(spark, "top_words"))


def window_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word count as a continuous job with counts updated each batch."""
    return word_count_job(text_stream(spark, tables_dir), *job_paths(spark, "window_word_count"))


def processing_time_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second window of the wall clock when each batch runs.

    As the live job counts: the window comes from the processing time, not
    from the data, so results differ from run to run; totals match the
    number of tokens.
    """
    out, checkpoint = job_paths(spark, "processing_time_word_count")
    return word_count_job(text_stream(spark, tables_dir), out, checkpoint, time_col=F.current_timestamp())


def item_view_panes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item 5-minute view counts, updated as rows arrive."""
    return item_view_panes_job(behavior_stream(spark, tables_dir), *job_paths(spark, "item_view_panes"))


# ---------------------------------------------------------------- reference SQL
# A closed-window job emits exactly the batch result of the windows ending at
# or before the watermark: the largest event time of all rows.

_BEHAVIOR_WATERMARK_MS = "(SELECT max(ts_s) * 1000 FROM user_behavior)"
_TEXT_WATERMARK = "(SELECT max(arrival_time) FROM text_lines)"

HOT_ITEMS_STREAM_SQL = (
    f"SELECT * FROM ({hot_sql.HOT_ITEMS_SQL}) WHERE window_end_ms <= {_BEHAVIOR_WATERMARK_MS}"
)
HOT_ITEMS_REPORT_STREAM_SQL = (
    f"SELECT * FROM ({hot_sql.HOT_ITEMS_REPORT_SQL}) WHERE window_end_ms <= {_BEHAVIOR_WATERMARK_MS}"
)
ITEM_WINDOW_COUNTS_STREAM_SQL = (
    f"SELECT * FROM ({hot_sql.VIEW_WINDOW_COUNTS_SQL}) WHERE window_end_ms <= {_BEHAVIOR_WATERMARK_MS}"
)
HOT_CATEGORIES_STREAM_SQL = (
    f"SELECT * FROM ({hot_sql.HOT_CATEGORIES_SQL}) WHERE window_end_ms <= {_BEHAVIOR_WATERMARK_MS}"
)
TOP_WORDS_STREAM_SQL = (
    f"SELECT * FROM ({word_sql.TOP_WORDS_HOURLY_SQL}) "
    f"WHERE window_start + INTERVAL 1 HOUR <= {_TEXT_WATERMARK}"
)
# Updating jobs end with the batch result.
WINDOW_WORD_COUNT_STREAM_SQL = word_sql.WINDOW_WORD_COUNT_SQL
ITEM_VIEW_PANES_STREAM_SQL = hot_sql.ITEM_VIEW_PANES_SQL
