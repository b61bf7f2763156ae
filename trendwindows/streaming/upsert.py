"""Keyed tables kept current by continuous jobs (merge on each micro-batch).

An update-mode job emits, per micro-batch, the rows whose count changed, with
their full current value.  Each batch is merged into a parquet table keyed by
the job's key and partitioned by a coarse time bucket (the hour of the
window), copy-on-write:

1. the latest earlier version of each touched bucket is found by folder names
   and read; no other file of the table is opened;
2. stored rows of changed keys are replaced by the batch's rows;
3. the merged buckets are appended as a new version of those buckets
   (``bucket=B/batch_id=N/attempt=A``).

Sliding-window counts of behaviour rows are merged by addition instead: each batch adds its views
to the stored counts, so that no count has to stay in memory between batches.

Readers take the latest version of every bucket (:func:`current_rows`), so
untouched buckets stay as they are and nothing stored is ever deleted.  A
batch replayed after a restart merges into the versions before it and writes
the same rows as another attempt; either attempt is the same current table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendwindows import schemas
from trendwindows.functions.timecols import window_ends_s
from trendwindows.operators.windows import pane_counts, views
from trendwindows.plans import hot_items as hot_sql
from trendwindows.plans import words as word_sql
from trendwindows.session import fresh_path
from trendwindows.sources.tables import stream_table, table_path
from trendwindows.streaming.runner import run_batches
from trendwindows.streaming.versions import (
    VERSION,
    latest_version,
    partition_names,
    write_version,
)
from trendwindows.streaming.windowed import word_counts_updating

PART = "bucket"
NULL_BUCKET = "__HIVE_DEFAULT_PARTITION__"
HOUR_S, SLIDE_S = 3600, 300
# Hours this far apart share a folder: rows with wrong clocks would otherwise open one each.
HOUR_BUCKETS = 1024


def _read_versions(spark: SparkSession, target: str, buckets: Sequence[str],
                   before: int | None = None) -> DataFrame | None:
    """Latest versions of the bucket folders named ``buckets`` (None if none was stored yet)."""
    found = [latest_version(spark, f"{target}/{name}", before) for name in buckets]
    folders = [folder for folder in found if folder]
    return spark.read.option("basePath", target).parquet(*folders) if folders else None


def current_rows(spark: SparkSession, target: str, schema: str | StructType) -> DataFrame:
    """The columns ``schema`` of the table at ``target`` as of now: the latest version of every bucket.

    A table that never got a row is empty.
    """
    rows = _read_versions(spark, target, partition_names(spark, target, PART))
    empty = spark.createDataFrame([], schema)
    return empty if rows is None else rows.select(*empty.columns)


def merge_into(changes: DataFrame, target: str, keys: Sequence[str], bucket: Column,
               batch_id: int) -> None:
    """Insert or replace ``changes`` by ``keys`` in the table at ``target``.

    ``bucket`` is a whole number computed from the keys.  Null keys are equal to each other.
    """
    changes = changes.withColumn(PART, bucket)
    touched = [row[0] for row in changes.select(PART).distinct().collect()]
    names = [f"{PART}={NULL_BUCKET if b is None else b}" for b in touched]
    stored = _read_versions(changes.sparkSession, target, names, before=batch_id)
    merged = changes
    if stored is not None:
        new = changes.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        replaced = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
        merged = stored.drop(*VERSION).join(new, replaced, "left_anti").unionByName(changes)
    write_version(merged, target, batch_id, partition=PART)


def upsert_job(stream: DataFrame, target: str, checkpoint: str, keys: Sequence[str],
               bucket: Column) -> None:
    """Run an update-mode job, merging every micro-batch into ``target``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        merge_into(batch, target, keys, bucket, batch_id)
        batch.unpersist()

    run_batches(stream, merge, checkpoint, mode="update")


def _bucket(end_s: Column) -> Column:
    return F.pmod(F.floor(end_s / HOUR_S), F.lit(HOUR_BUCKETS)).cast("long")


def add_views(views_of_batch: DataFrame, target: str, batch_id: int) -> None:
    """Add the views of a micro-batch to the sliding-window counts at ``target``.

    The views are counted per 5 minutes and sent to the hours that hold their windows, in several
    parts for each hour; only there do they fan out to the windows.
    """
    spark = views_of_batch.sparkSession
    panes = pane_counts(views_of_batch, ["item_id"], SLIDE_S).withColumn(
        "pane_s", F.col("pane_end_s") - SLIDE_S).persist()
    ends = window_ends_s(F.col("pane_s"), HOUR_S, SLIDE_S)
    hours = F.explode(F.array_distinct(F.transform(ends, _bucket))).alias(PART)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(tasks // 16, 1))).alias("part")
    dealt = panes.select("pane_s", "item_id", "view_count", part, hours).repartition(tasks, PART, "part")
    held = F.explode(F.filter(ends, lambda end: _bucket(end) == F.col(PART))).alias("end_s")
    counts = dealt.select(PART, "part", held, "item_id", "view_count").groupBy(
        PART, "part", (F.col("end_s") * 1000).alias("window_end_ms"), "item_id"
    ).agg(F.sum("view_count").alias("view_count")).drop("part")

    touched = panes.select("pane_s").distinct().select(hours).distinct().collect()
    stored = _read_versions(spark, target, [f"{PART}={row[0]}" for row in touched], before=batch_id)
    if stored is not None:
        counts = stored.drop(*VERSION).unionByName(counts).groupBy(PART, "window_end_ms", "item_id").agg(
            F.sum("view_count").alias("view_count"))
    write_version(counts, target, batch_id, partition=PART)
    panes.unpersist()


def window_counts_job(records: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep per-item sliding-window view counts of a behaviour stream current at ``target``.

    The table itself holds the counts so far, so the stream needs no state.
    """
    run_batches(records, lambda batch, batch_id: add_views(views(batch), target, batch_id), checkpoint, mode="append")
    return current_rows(records.sparkSession, target, "window_end_ms long, item_id long, view_count long")


def word_counts_job(lines: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep word counts per 5 seconds of arrival of a line stream current at ``target``."""
    counts = word_counts_updating(lines, F.col("arrival_time"))
    hour = F.floor(F.unix_seconds("window_start") / 3600).cast("long")
    upsert_job(counts, target, checkpoint, ["window_start", "word"], hour)
    return current_rows(lines.sparkSession, target, counts.schema)


def window_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item sliding-window view counts kept current in a keyed table."""
    rows = stream_table(spark, table_path(tables_dir, "user_behavior"), schemas.BEHAVIOR)
    base = fresh_path(spark, "upserts/window_counts")
    return window_counts_job(rows, f"{base}/table", f"{base}/checkpoint")


def word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word counts kept current in a table keyed by (window_start, word)."""
    lines = stream_table(spark, table_path(tables_dir, "text_lines"), schemas.TEXT_LINE)
    base = fresh_path(spark, "upserts/word_counts")
    return word_counts_job(lines, f"{base}/table", f"{base}/checkpoint")


WINDOW_COUNTS_UPSERT_SQL = hot_sql.VIEW_WINDOW_COUNTS_SQL
WORD_COUNT_UPSERT_SQL = word_sql.WINDOW_WORD_COUNT_SQL
