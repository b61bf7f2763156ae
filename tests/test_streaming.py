"""Continuous jobs: stream equals batch, late rows, restarts, updating counts."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendwindows import schemas
from trendwindows.operators.lines import lines_from_chunks
from trendwindows.plans.hot_items import hot_items_of
from trendwindows.plans.words import windowed_word_counts
from trendwindows.streaming.runner import batch_log_writer, latest_rows, run_append, run_batches
from trendwindows.streaming import carried_lines as cl
from trendwindows.streaming import upsert
from trendwindows.streaming.windowed import (
    WORD_COUNT_COLUMNS,
    hot_items_stream_of,
    word_counts_updating,
)

T = 1511658000
# Made-up behaviour rows (see test_operators): 24 windows, 12 closed by the data itself.
MAIN_CASE = [
    (1, 10, 1, "pv", T), (1, 10, 1, "pv", T + 10), (2, 20, 1, "pv", T + 20),
    (3, 30, 2, "pv", T + 30), (3, 40, 2, "buy", T + 40), (4, 40, 2, "pv", T + 299),
    (4, 20, 1, "pv", T + 300), (5, 20, 1, "pv", T + 301), (5, 30, 2, "cart", T + 400),
    (6, 10, 1, "fav", T + 500), (6, 50, 3, "pv", T + 3600),
]


def _folder(scratch: str, kind: str) -> str:
    return os.path.join(scratch, kind, uuid.uuid4().hex)


def _write_batches(spark, root: str, batches: list[list[tuple]], schema) -> None:
    """One parquet file per batch, with increasing modification times."""
    os.makedirs(root)
    start = time.time() - 10_000
    for i, rows in enumerate(batches):
        tmp = os.path.join(root, f"_tmp{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        final = os.path.join(root, f"batch-{i:03d}.parquet")
        os.rename(os.path.join(tmp, part), final)
        os.utime(final, (start + 10 * i, start + 10 * i))


def _stream(spark, root, schema, files_per_batch=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
            .option("pathGlobFilter", "batch-*.parquet").parquet(root))


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


COLS = ["window_end_ms", "item_id", "view_count", "rnk"]
COUNT_SCHEMA = "window_end_ms long, item_id long, view_count long"


def test_stream_equals_batch_with_sentinel(spark, scratch):
    source = _folder(scratch, "src")
    sentinel = (0, -1, None, "pv", T + 100_000)
    _write_batches(spark, source, [MAIN_CASE[:5], MAIN_CASE[5:], [sentinel]], schemas.BEHAVIOR)
    out, ckpt = _folder(scratch, "out"), _folder(scratch, "ckpt")
    run_append(hot_items_stream_of(_stream(spark, source, schemas.BEHAVIOR)), out, ckpt)
    got = _rows(spark.read.parquet(out), COLS)
    want = _rows(hot_items_of(spark.createDataFrame(MAIN_CASE, schemas.BEHAVIOR)), COLS)
    assert sum(got.values()) == 49 and got == want


def test_stream_closes_only_passed_windows_and_restarts(spark, scratch):
    source = _folder(scratch, "src")
    _write_batches(spark, source, [MAIN_CASE], schemas.BEHAVIOR)
    out, ckpt = _folder(scratch, "out"), _folder(scratch, "ckpt")
    run_append(hot_items_stream_of(_stream(spark, source, schemas.BEHAVIOR)), out, ckpt)
    first = _rows(spark.read.parquet(out), COLS)
    assert {end for end, *_ in first} == {(T + 300 * i) * 1000 for i in range(1, 13)}
    # a non-view sentinel advances event time too: every record moves the watermark
    late_file = os.path.join(scratch, "more", uuid.uuid4().hex)
    _write_batches(spark, late_file, [[(0, 99, None, "buy", T + 100_000)]], schemas.BEHAVIOR)
    os.rename(os.path.join(late_file, "batch-000.parquet"), os.path.join(source, "batch-001.parquet"))
    run_append(hot_items_stream_of(_stream(spark, source, schemas.BEHAVIOR)), out, ckpt)
    both = _rows(spark.read.parquet(out), COLS)
    want = _rows(hot_items_of(spark.createDataFrame(MAIN_CASE, schemas.BEHAVIOR)), COLS)
    assert both == want  # restart on the checkpoint: nothing repeated, nothing lost


def _counted_windows(batches, size, slide, watermarks):
    """(item, window end) pairs that count, and (rows, partly late, late rows) for each batch."""
    counted, report = set(), []
    for rows, closed in zip(batches, watermarks):
        late = []
        for _, item, _, _, t in rows:
            ends = [e for e in range(t - t % slide - size, t + size + 1)
                    if (e - size) % slide == 0 and e - size <= t < e]
            counted |= {(item, e * 1000) for e in ends if e > closed}
            late.append(sum(e <= closed for e in ends) / len(ends))
        report.append((len(rows), sum(0 < x < 1 for x in late), sum(x == 1 for x in late)))
    return counted, report


def test_upserts_without_a_view_or_a_word(spark, scratch):
    folder = _folder(scratch, "none")
    spark.createDataFrame([(1, 2, 3, "buy", T)], schemas.BEHAVIOR).write.parquet(f"{folder}/user_behavior.parquet")
    spark.createDataFrame([(1, 2, NOON, "  ")], schemas.TEXT_LINE).write.parquet(f"{folder}/text_lines.parquet")
    assert upsert.window_counts_upsert(spark, folder).count() == 0
    assert upsert.word_count_upsert(spark, folder).columns == WORD_COUNT_COLUMNS


# Made-up lines and behaviour rows, in two deliveries.
NOON = dt.datetime(2021, 3, 1, 12)
LINES = [[(1, 1, NOON, "a b a"), (2, 1, NOON + dt.timedelta(seconds=3), "b")],
         [(3, 2, NOON + dt.timedelta(seconds=4), "a c"), (4, 2, NOON + dt.timedelta(hours=3), "d")]]
RECORDS = [MAIN_CASE[:6], [*MAIN_CASE[6:], (0, -1, None, "pv", T + 100_000)]]


def test_updating_word_counts_equal_batch(spark, scratch):
    base = 1_700_000_000
    # Made-up received lines for the test, in three arrival batches.
    lines = [
        (1, 1, base + 0.0, "a b a"), (2, 1, base + 4.999, "b"), (3, 2, base + 5.0, "a"),
        (4, 2, base + 6.5, ""), (5, 1, base + 7.0, "  "), (6, 1, base + 9.0, " x\tb "),
        (7, 2, base + 12.0, "lomo lomo"),
    ]
    rows = [(i, c, t, s) for i, c, t, s in lines]
    schema = "line_id long, conn_id long, t double, line string"
    source = _folder(scratch, "src")
    _write_batches(spark, source, [rows[:2], rows[2:5], rows[5:]], schema)
    stream = _stream(spark, source, "line_id long, conn_id long, t double, line string") \
        .withColumn("arrival_time", F.timestamp_micros((F.col("t") * 1e6).cast("long")))
    out, ckpt = _folder(scratch, "out"), _folder(scratch, "ckpt")
    run_batches(word_counts_updating(stream, F.col("arrival_time")), batch_log_writer(out), ckpt)
    got = _rows(latest_rows(spark, out, ["window_start", "word"], WORD_COUNT_COLUMNS),
                WORD_COUNT_COLUMNS)
    batch = spark.createDataFrame(rows, schema).withColumn(
        "arrival_time", F.timestamp_micros((F.col("t") * 1e6).cast("long")))
    want = _rows(windowed_word_counts(batch), WORD_COUNT_COLUMNS)
    assert got == want
    first = {(r[2], r[3]) for r in want.elements() if r[0].timestamp() == base}
    assert first == {("a", 2), ("b", 2)}


def test_streamed_lines_equal_batch_split(spark, scratch):
    # Made-up connection payloads cut at arbitrary characters.
    texts = {1: "alpha beta\r\ngam", 2: "one\ntwo\r\r\n\nthree", 7: "x\ny\nz\n"}
    chunks, cid = [], 0
    for conn, text in texts.items():
        for i in range(0, len(text), 3):
            chunks.append((cid, conn, 1_600_000_000 + cid, text[i:i + 3]))
            cid += 1
    schema = "chunk_id long, conn_id long, t long, payload string"
    source = _folder(scratch, "src")
    _write_batches(spark, source, [chunks[:4], chunks[4:9], chunks[9:]], schema)
    stream = _stream(spark, source, schema).withColumn("arrival_time", F.timestamp_seconds("t"))
    base = _folder(scratch, "carried")
    cl.carry_lines_job(stream, base, f"{base}/checkpoint")
    streamed = cl.emitted_lines(spark, base).unionByName(cl.final_lines(spark, base))
    cols = ["conn_id", "line_no", "line", "arrival_time"]
    batch = spark.createDataFrame(chunks, schema).withColumn("arrival_time", F.timestamp_seconds("t"))
    assert _rows(streamed, cols) == _rows(lines_from_chunks(batch), cols)
    assert {(r.conn_id, r.line) for r in streamed.collect()} == {
        (1, "alpha beta"), (1, "gam"), (2, "one"), (2, "two\r"), (2, ""), (2, "three"),
        (7, "x"), (7, "y"), (7, "z")}


def test_upsert_keeps_one_current_row_per_key(spark, scratch):
    from trendwindows.streaming.upsert import current_rows, upsert_job

    def pv(item, secs):
        return (1, item, 1, "pv", T + secs)

    source = _folder(scratch, "src")
    _write_batches(spark, source, [[pv(1, 0), pv(2, 10)], [pv(1, 20), pv(1, 4000)], [pv(2, 30)]],
                   schemas.BEHAVIOR)
    counts = _stream(spark, source, schemas.BEHAVIOR).where("behavior = 'pv'").groupBy(
        F.window(F.timestamp_seconds("ts_s"), "60 minutes", "5 minutes").alias("window"), "item_id"
    ).agg(F.count(F.lit(1)).alias("view_count")).select(
        F.unix_millis(F.col("window.end")).alias("window_end_ms"), "item_id", "view_count")
    target, ckpt = _folder(scratch, "table"), _folder(scratch, "ckpt")
    hour = F.floor(F.col("window_end_ms") / 3_600_000).cast("long")
    upsert_job(counts, target, ckpt, ["window_end_ms", "item_id"], hour)
    got = _rows(current_rows(spark, target, COUNT_SCHEMA), ["window_end_ms", "item_id", "view_count"])
    batch = spark.createDataFrame([pv(1, 0), pv(2, 10), pv(1, 20), pv(1, 4000), pv(2, 30)],
                                  schemas.BEHAVIOR)
    from trendwindows.plans.hot_items import item_window_counts_of

    want = _rows(item_window_counts_of(batch), ["window_end_ms", "item_id", "view_count"])
    assert got == want and max(got.values()) == 1
    # earlier versions of merged buckets are kept alongside the current one
    assert spark.read.parquet(target).count() > sum(got.values())


def test_carried_lines_over_batches_and_restart(spark, scratch):
    # Made-up connection payloads cut at arbitrary characters; connection 7 is hot.
    texts = {1: "alpha beta\r\ngam", 2: "one\ntwo\r\r\n\nthree", 7: "x y\nz\n \n" * 5 + "end\r"}
    chunks, cid = [], 0
    for i in range(0, max(len(t) for t in texts.values()), 2):
        for conn, text in texts.items():
            if i < len(text):
                chunks.append((cid, conn, 1_600_000_000 + cid, text[i:i + 2]))
                cid += 1
    schema = "chunk_id long, conn_id long, t long, payload string"
    source = _folder(scratch, "src")
    third = len(chunks) // 3
    _write_batches(spark, source, [chunks[:third], chunks[third:2 * third]], schema)
    base = _folder(scratch, "carried")

    def run():
        stream = _stream(spark, source, schema).withColumn("arrival_time", F.timestamp_seconds("t"))
        cl.carry_lines_job(stream, base, f"{base}/checkpoint", count_words=True)

    run()
    # the last third arrives after a stop; the job restarts on its checkpoint
    more = _folder(scratch, "more")
    _write_batches(spark, more, [chunks[2 * third:]], schema)
    os.rename(os.path.join(more, "batch-000.parquet"), os.path.join(source, "batch-002.parquet"))
    run()
    cols = ["conn_id", "line_no", "line", "arrival_time"]
    streamed = cl.emitted_lines(spark, base).unionByName(cl.final_lines(spark, base))
    batch = spark.createDataFrame(chunks, schema).withColumn("arrival_time", F.timestamp_seconds("t"))
    want = _rows(lines_from_chunks(batch), cols)
    assert _rows(streamed, cols) == want and max(want.values()) == 1
    counts = _rows(cl.current_word_counts(spark, base, with_final_lines=True), WORD_COUNT_COLUMNS)
    assert counts == _rows(windowed_word_counts(lines_from_chunks(batch)), WORD_COUNT_COLUMNS)


def test_stream_table_reads_file_and_folder_tables(spark, scratch):
    from trendwindows.sources.tables import stream_table

    folder = _folder(scratch, "tables")
    _write_batches(spark, os.path.join(folder, "as_folder"), [MAIN_CASE[:4], MAIN_CASE[4:]],
                   schemas.BEHAVIOR)
    single = os.path.join(folder, "single")
    _write_batches(spark, single, [MAIN_CASE], schemas.BEHAVIOR)
    for path in (os.path.join(folder, "as_folder"), os.path.join(single, "batch-000.parquet")):
        out, ckpt = _folder(scratch, "out"), _folder(scratch, "ckpt")
        run_append(stream_table(spark, path, schemas.BEHAVIOR), out, ckpt)
        assert _rows(spark.read.parquet(out), ["item_id", "ts_s"]) == \
            Counter((r[1], r[4]) for r in MAIN_CASE)


def test_upsert_replay_leaves_current_table_unchanged(spark, scratch):
    from trendwindows.streaming.upsert import current_rows, merge_into

    schema = "window_end_ms long, item_id long, view_count long"
    target = _folder(scratch, "table")
    bucket = F.floor(F.col("window_end_ms") / 3_600_000).cast("long")
    keys = ["window_end_ms", "item_id"]
    merge_into(spark.createDataFrame([(300_000, 1, 1), (300_000, 2, 1), (7_500_000, 1, 4)], schema),
               target, keys, bucket, 0)
    second = spark.createDataFrame([(300_000, 1, 2), (600_000, 3, 1)], schema)
    merge_into(second, target, keys, bucket, 1)
    after = _rows(current_rows(spark, target, COUNT_SCHEMA), ["window_end_ms", "item_id", "view_count"])
    assert after == Counter({(300_000, 1, 2): 1, (300_000, 2, 1): 1, (600_000, 3, 1): 1,
                             (7_500_000, 1, 4): 1})
    merge_into(second, target, keys, bucket, 1)  # the same batch replayed after a restart
    assert _rows(current_rows(spark, target, COUNT_SCHEMA), ["window_end_ms", "item_id", "view_count"]) == after
