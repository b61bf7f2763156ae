"""Continuous line splitting with unfinished lines carried between micro-batches as a table.

Each micro-batch is split into lines by the batch operator
(:func:`trendwindows.operators.lines.line_parts`), whose line numbering is a
range-partitioned running sum: a connection carrying a large share of all
chunks is spread over many tasks, and no Python runs per connection.

The state is each connection's unfinished line: its raw text after the last
LF, the number it will get and the arrival time of the latest chunk.  A batch
reads the tails left by the previous batch, puts each one in front of its
connection's chunks as a chunk that sorts first, and writes

* the lines whose LF has arrived, and
* the new tails (connections without new chunks carry theirs forward),

both as a new version of that batch (:mod:`trendwindows.streaming.versions`).
A batch finds the tails before it by folder names and opens no other file, and
one replayed after a restart replaces nothing and double-counts nothing.  The
stream's own checkpoint records which chunks each batch took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows import schemas
from trendwindows.functions.csvfields import strip_one_cr
from trendwindows.operators.lines import line_parts
from trendwindows.plans import words as word_sql
from trendwindows.plans.words import windowed_word_counts
from trendwindows.session import fresh_path
from trendwindows.sources.tables import stream_table, table_path
from trendwindows.streaming.runner import run_batches
from trendwindows.streaming.versions import all_batches, latest_version, write_version

# Chunk id given to a carried line: it sorts before every chunk of the batch.
CARRIED_CHUNK_ID = -(2**63)
TAIL_SCHEMA = "conn_id long, tail string, next_line long, tail_arrival timestamp"
LINE_SCHEMA = "conn_id long, line_no long, line string, arrival_time timestamp"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, cnt long"


def chunk_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, "text_chunks"), schemas.TEXT_CHUNK, **options)


def previous_tails(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Tails left by the last batch before ``batch_id``, or by the last batch of
    all when it is None (none before the first batch)."""
    last = latest_version(spark, path, before=batch_id)
    if last is None:
        return spark.createDataFrame([], TAIL_SCHEMA)
    return spark.read.schema(TAIL_SCHEMA).parquet(last)


def split_with_tails(chunks: DataFrame, tails: DataFrame) -> DataFrame:
    """Lines of ``tails`` followed by ``chunks``: conn_id, line_no, text, ended, arrival_time."""
    carried = tails.select(
        "conn_id", F.lit(CARRIED_CHUNK_ID).alias("chunk_id"),
        F.col("tail_arrival").alias("arrival_time"), F.col("tail").alias("payload"),
    )
    combined = chunks.select("conn_id", "chunk_id", "arrival_time", "payload").unionByName(carried)
    offsets = tails.select("conn_id", (F.col("next_line") - 1).alias("_offset"))
    parts = line_parts(combined).join(offsets, "conn_id", "left")
    return parts.withColumn("line_no", F.col("line_no") + F.coalesce("_offset", F.lit(0))).drop("_offset")


def completed(parts: DataFrame) -> DataFrame:
    """Lines whose LF has arrived: conn_id, line_no, line, arrival_time."""
    return parts.where("ended").select(
        "conn_id", "line_no", strip_one_cr(F.col("text")).alias("line"), "arrival_time"
    )


def carry_lines_job(chunks: DataFrame, base: str, checkpoint: str, count_words: bool = False) -> None:
    """Run the line splitter over a chunk stream until the available input is consumed.

    Lines go to ``base``/lines and tails to ``base``/tails; with
    ``count_words`` each batch's 5-second word counts go to ``base``/counts.
    """
    spark = chunks.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = split_with_tails(batch, previous_tails(spark, f"{base}/tails", batch_id)).persist()
        lines = completed(parts)
        write_version(lines, f"{base}/lines", batch_id)
        if count_words:
            write_version(windowed_word_counts(lines), f"{base}/counts", batch_id)
        tails = parts.where(~F.col("ended")).select(
            "conn_id", F.col("text").alias("tail"), F.col("line_no").alias("next_line"),
            F.col("arrival_time").alias("tail_arrival"),
        )
        write_version(tails, f"{base}/tails", batch_id)
        parts.unpersist()

    run_batches(chunks, process, checkpoint, mode="append")


def final_lines(spark: SparkSession, base: str) -> DataFrame:
    """At the end of input: the non-empty unfinished lines, as final lines."""
    tails = previous_tails(spark, f"{base}/tails")
    return tails.where(F.col("tail") != "").select(
        "conn_id", F.col("next_line").alias("line_no"), strip_one_cr(F.col("tail")).alias("line"),
        F.col("tail_arrival").alias("arrival_time"),
    )


def emitted_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line emitted so far, once: conn_id, line_no, line, arrival_time."""
    return all_batches(spark, f"{base}/lines", LINE_SCHEMA).drop("batch_id")


def current_word_counts(spark: SparkSession, base: str, with_final_lines: bool) -> DataFrame:
    """Word counts so far: the sum of every batch's counts, plus the final lines' when asked."""
    counts = all_batches(spark, f"{base}/counts", COUNT_SCHEMA).drop("batch_id")
    if with_final_lines:
        counts = counts.unionByName(windowed_word_counts(final_lines(spark, base)))
    return counts.groupBy("window_start", "word").agg(
        F.first("window_end").alias("window_end"), F.sum("cnt").alias("cnt")
    ).select("window_start", "window_end", "word", "cnt")


def line_source_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines from raw chunks as a continuous job, final lines flushed at the end of input."""
    base = fresh_path(spark, "streams/carried_lines")
    carry_lines_job(chunk_stream(spark, tables_dir), base, f"{base}/checkpoint")
    return emitted_lines(spark, base).unionByName(final_lines(spark, base))


def word_count_from_chunks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live word count on raw connection chunks; counts grow with every micro-batch."""
    base = fresh_path(spark, "streams/carried_word_counts")
    carry_lines_job(chunk_stream(spark, tables_dir), base, f"{base}/checkpoint", count_words=True)
    return current_word_counts(spark, base, with_final_lines=True)


LINE_SOURCE_STREAM_SQL = word_sql.LINE_SOURCE_SQL
WORD_COUNT_FROM_CHUNKS_STREAM_SQL = word_sql.WORD_COUNT_FROM_CHUNKS_SQL
