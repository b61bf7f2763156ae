"""Jobs on files of one's own, and jobs whose result is empty."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from trendwindows import schemas
from trendwindows.plans import hot_items as hi
from trendwindows.plans.ingest import hot_items_files_job, ingest_lines, scan_job, tolerant_hot_items_job
from trendwindows.plans.word_trends import trending_words_job
from trendwindows.plans.words import printed_word_counts_job, word_count_chunks_job, word_count_files_job
from trendwindows.sources.csvfiles import numbered_lines
from trendwindows.streaming import carried_lines
from trendwindows.streaming.windowed import hot_categories_stream


def test_one_file_is_read_by_several_tasks_with_exact_line_numbers(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(folder)
    lines = [f"line {i}" * (i % 5) + "\r" * (i % 3 == 0) for i in range(3000)]
    for name, mark in (("a.csv", b""), ("b.csv", b"\xef\xbb\xbf")):
        with open(f"{folder}/{name}", "wb") as file:
            file.write(mark + "\n".join(lines).encode() + b"\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = numbered_lines(spark, folder)
        got = sorted(map(tuple, found.collect()))
        tasks = spark.read.text(folder).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [("a.csv", i + 1, x) for i, x in enumerate(lines)]
    want += [("b.csv", i + 1, ("\ufeff" if i == 0 else "") + x) for i, x in enumerate(lines)]
    assert got == sorted(want) and tasks > 4


def test_jobs_write_their_results(spark, scratch):
    base = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(f"{base}/in")
    with open(f"{base}/in/views.csv", "w") as file:
        file.write("1,7,3,pv,100\n1,7,3,pv,130\n2,8,3,pv,110\n2,9,3,buy,110\n")
    hot_items_files_job(spark, f"{base}/in/views.csv", f"{base}/hot", size_s=60, slide_s=60, n=1)
    assert sorted(map(tuple, spark.read.parquet(f"{base}/hot/ranked").collect())) == [
        (120000, 7, 1, 1), (180000, 7, 1, 1)
    ]
    word_count_files_job(spark, f"{base}/in", f"{base}/words")
    assert spark.read.parquet(f"{base}/words").agg(F.sum("cnt")).first()[0] == 4


def test_jobs_on_lines_and_chunks_write_their_results(spark, scratch):
    base = os.path.join(scratch, uuid.uuid4().hex)
    lines = ["1,7,3,pv,100", "1,7,3,pv,130\r", "", "x,7,3,pv,1", "2,8,3,pv,110"]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], schemas.BEHAVIOR_LINE)
    assert scan_job(lines, f"{base}/scan").count() == 3
    assert [tuple(r) for r in spark.read.parquet(f"{base}/scan/line_counts").collect()] == [(1, 3, 1)]
    assert [r.line for r in spark.read.parquet(f"{base}/scan/quarantine").collect()] == ["x,7,3,pv,1"]
    tolerant_hot_items_job(lines, f"{base}/hot", size_s=60, slide_s=60, n=1)
    reports = "\n".join(r.value for r in spark.read.text(f"{base}/hot/reports").collect())
    assert spark.read.parquet(f"{base}/hot/ranked").count() == 2 and reports.count("ID=7") == 2
    assert spark.read.parquet(f"{base}/hot/quarantine").count() == 1

    now = dt.datetime(2021, 3, 1)
    text = spark.createDataFrame([(1, 5, now, "b a b")], schemas.TEXT_LINE)
    printed_word_counts_job(text, f"{base}/printed")
    assert sorted(r.value for r in spark.read.text(f"{base}/printed/text").collect()) == ["(a,1)", "(b,2)"]
    chunks = [(1, 5, now, "b a b\na"), (2, 5, now + dt.timedelta(hours=1), "a a\nb c")]
    spark.createDataFrame(chunks, schemas.TEXT_CHUNK).write.parquet(f"{base}/chunks")
    word_count_chunks_job(spark.read.parquet(f"{base}/chunks"), f"{base}/words")
    assert spark.read.parquet(f"{base}/words").agg(F.sum("cnt")).first()[0] == 7
    trending_words_job(spark, f"{base}/chunks", f"{base}/trends", size_s=3600, n=1)
    found = spark.read.parquet(f"{base}/trends").orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in found] == [(1, "b", 2, 0), (1, "aa", 1, 0)]


def test_backfill_of_a_day_that_becomes_empty(spark, scratch):
    table = os.path.join(scratch, uuid.uuid4().hex)
    day = dt.date(2021, 3, 3)
    at = int(dt.datetime(2021, 3, 3, 12, tzinfo=dt.timezone.utc).timestamp())
    some = spark.createDataFrame([(1, 2, 3, "pv", at)], schemas.BEHAVIOR)
    assert hi.backfill_hot_items_day(some.limit(0), day, table).count() == 0
    assert hi.backfill_hot_items_day(some, day, table).count() == 12
    assert hi.backfill_hot_items_day(some.where("false"), day, table).count() == 0


def test_ingest_without_a_valid_line(spark, scratch):
    base = os.path.join(scratch, uuid.uuid4().hex)
    lines = spark.createDataFrame([("f", 1, "x"), ("f", 2, "")], schemas.BEHAVIOR_LINE)
    for _ in range(2):
        assert ingest_lines(lines, f"{base}/t", f"{base}/q").count() == 0


def test_chunks_without_a_line_feed(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    now = dt.datetime(2021, 3, 1)
    chunks = spark.createDataFrame([(1, 5, now, "ab c"), (2, 5, now, "d")], schemas.TEXT_CHUNK)
    chunks.write.parquet(f"{folder}/text_chunks.parquet")
    assert [r.line for r in carried_lines.line_source_stream(spark, folder).collect()] == ["ab cd"]
    words = carried_lines.word_count_from_chunks_stream(spark, folder).collect()
    assert sorted((r.word, r.cnt) for r in words) == [("ab", 1), ("cd", 1)]


def test_rows_without_a_category_move_the_watermark(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    rows = [(1, 2, 3, "pv", 1_614_600_000), (1, 2, None, "pv", 1_614_690_000)]
    spark.createDataFrame(rows, schemas.BEHAVIOR).write.parquet(f"{folder}/user_behavior.parquet")
    assert hot_categories_stream(spark, folder).count() == 12
