"""Approximate queries against exact counts; file reading and idempotent loads."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from trendwindows.plans import approx
from trendwindows.plans import behavior_stats as bs
from trendwindows.plans import hot_items as hi
from trendwindows.plans import words as w
import pytest

from trendwindows.plans import ingest
from trendwindows.plans.ingest import (
    classify,
    hot_items_files_job,
    hot_items_from_csv_files,
    ingest_lines,
)
from trendwindows.sources.csvfiles import numbered_lines
from trendwindows.streaming.ingest import ingest_files_stream


def _tables(data_root: str, scale: str = "sf0.01") -> str:
    return os.path.join(data_root, scale)


def _days(df):
    """Rows with ``day`` as days since the epoch: clock-fault dates lie beyond
    the years Python's dates hold."""
    return df.withColumn("day", F.unix_date("day")).collect()


def test_approx_distinct_counts_within_error(spark, data_root):
    tables = _tables(data_root)
    exact = {(r.item_id, r.day): r.viewers for r in _days(bs.distinct_viewers_daily(spark, tables))}
    est = {(r.item_id, r.day): r.est_viewers for r in _days(approx.approx_distinct_viewers(spark, tables))}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(1.0, 0.03 * v) for k, v in exact.items())
    card = {r.window_end_ms: r.n_items for r in hi.window_item_cardinality(spark, tables).collect()}
    est_card = {r.window_end_ms: r.est_items
                for r in approx.approx_window_item_cardinality(spark, tables).collect()}
    assert est_card.keys() == card.keys()
    assert all(abs(est_card[k] - v) <= max(1.0, 0.03 * v) for k, v in card.items())
    words = w.windowed_word_counts(w.text_lines(spark, tables), 3600)
    exact_words = {r.window_start: r.n for r in words.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    est_words = {r.window_start: r.est_words
                 for r in approx.approx_distinct_words_hourly(spark, tables).collect()}
    assert est_words.keys() == exact_words.keys()
    assert all(abs(est_words[k] - v) <= max(1.0, 0.03 * v) for k, v in exact_words.items())


def test_approx_hot_items_close_to_exact(spark, data_root):
    tables = _tables(data_root)
    exact: dict[int, dict[int, int]] = {}
    for r in hi.item_window_counts(spark, tables).collect():
        exact.setdefault(r.window_end_ms, {})[r.item_id] = r.view_count
    returned: dict[int, list] = {}
    for r in approx.approx_hot_items(spark, tables).collect():
        returned.setdefault(r.window_end_ms, []).append(r)
    assert returned.keys() == exact.keys()
    for end, counts in exact.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c3 = ranked[2] if len(ranked) >= 3 else 0
        rows = returned[end]
        assert sorted(r.rnk for r in rows) == list(range(1, len(rows) + 1)) and len(rows) <= 3
        items = {r.item_id for r in rows}
        for r in rows:
            true = counts.get(r.item_id, 0)
            assert abs(r.est_count - true) <= 0.001 * n
            assert true >= c3 - 0.002 * n
        assert all(x in items for x, c in counts.items() if c > c3 + 0.002 * n)


def test_hot_items_of_a_window_with_more_items_than_the_sketch_tracks(spark, scratch):
    tables = os.path.join(scratch, uuid.uuid4().hex)
    rows = spark.range(600_000).selectExpr(
        "id as user_id", "id % 60000 as item_id", "1 as category_id", "'pv' as behavior", "1000L as ts_s")
    rows.write.parquet(os.path.join(tables, "user_behavior.parquet"))
    got = sorted(map(tuple, approx.approx_hot_items(spark, tables).collect()))
    ends = range(1_200_000, 1_200_000 + 12 * 300_000, 300_000)
    assert got == [(end, k + 1, k, 10) for end in ends for k in range(3)]


def test_heavy_hitters_include_every_frequent_word(spark, data_root):
    tables = _tables(data_root)
    counts = w.windowed_word_counts(w.text_lines(spark, tables), 3600)
    hours = counts.groupBy("window_start").agg(F.sum("cnt").alias("n"))
    frequent = counts.join(hours, "window_start").where(F.col("cnt") >= 0.01 * F.col("n"))
    want = {(r.window_start, r.word) for r in frequent.collect()}
    got = {(r.window_start, r.word) for r in approx.approx_word_heavy_hitters(spark, tables).collect()}
    assert want <= got
    weak = counts.join(hours, "window_start").where(F.col("cnt") < 0.009 * F.col("n"))
    assert not got & {(r.window_start, r.word) for r in weak.collect()}
    exact = {(r.window_start, r.word): (r.cnt, r.n)
             for r in counts.join(hours, "window_start").collect()}
    for r in approx.approx_word_heavy_hitters(spark, tables).collect():
        cnt, n = exact[(r.window_start, r.word)]
        assert abs(r.est_cnt - cnt) <= 0.001 * n


def test_quantiles_bracket_exact_ranks(spark, data_root):
    tables = _tables(data_root)
    got = {(r.day, r.q): r.value for r in _days(approx.approx_item_view_quantiles(spark, tables))}
    rows = hi.views(hi.behavior_records(spark, tables)).select("item_id", "ts_s")
    per_item = _days(bs.daily_counts(rows, ["item_id"]))
    by_day = {}
    for r in per_item:
        by_day.setdefault(r.day, []).append(r.view_count)
    for day, values in by_day.items():
        values.sort()
        for q in approx.QUANTILES:
            v = got[(day, q)]
            below = sum(1 for x in values if x < v) / len(values)
            upto = sum(1 for x in values if x <= v) / len(values)
            assert below - 0.002 <= q <= upto + 0.002, (day, q, v)


def _write_files(root: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


# Made-up raw behaviour files: a header, a byte-order mark, CR endings, a blank
# line, a bad id and a missing final newline.
FILES = {
    "ub/dt=2021-03-01/a.csv": "user_id,item_id,category_id,behavior,ts_s\n1,10,5,pv,1614556800\n",
    "ub/dt=2021-03-01/b.csv": "\ufeff2,20,5,pv,1614556801\r\n3,30,,cart,1614556802\r\n\n4,x,1,pv,5\n",
    "ub/dt=2021-03-02/c.csv": "5,50,7,pv,1614643200\n6,60,7,buy,1614643201",
}


def test_numbered_lines_keep_raw_bytes(spark, scratch):
    root = os.path.join(scratch, "files", uuid.uuid4().hex)
    _write_files(root, FILES)
    got = {(r.file_name, r.line_no, r.line) for r in numbered_lines(spark, root).collect()}
    want = set()
    for name, text in FILES.items():
        parts = text.split("\n")
        if parts[-1] == "":
            parts.pop()
        want |= {(name, i, line) for i, line in enumerate(parts, 1)}
    assert got == want
    status = {(r.file_name, r.line_no): r.status for r in classify(numbered_lines(spark, root)).collect()}
    assert status[("ub/dt=2021-03-01/b.csv", 1)] == "invalid"
    assert status[("ub/dt=2021-03-01/b.csv", 2)] == "valid"
    assert status[("ub/dt=2021-03-01/b.csv", 3)] == "blank"
    assert status[("ub/dt=2021-03-02/c.csv", 2)] == "valid"


def test_ingest_is_idempotent_and_streams_each_file_once(spark, scratch):
    root = os.path.join(scratch, "files", uuid.uuid4().hex)
    _write_files(root, FILES)
    base = os.path.join(scratch, "ingest", uuid.uuid4().hex)
    table = ingest_lines(numbered_lines(spark, root), f"{base}/t", f"{base}/q")
    n = table.count()
    assert n == 4
    again = ingest_lines(numbered_lines(spark, root), f"{base}/t", f"{base}/q")
    assert again.count() == n
    assert spark.read.parquet(f"{base}/q").count() == 3
    assert {str(r.event_date) for r in again.collect()} == {"2021-03-01", "2021-03-02"}
    # continuous form: two runs on one checkpoint, a new file arriving between them
    sbase = os.path.join(scratch, "ingest", uuid.uuid4().hex)
    src = os.path.join(scratch, "files", uuid.uuid4().hex)
    _write_files(src, dict(list(FILES.items())[:2]))
    args = (spark, src, f"{sbase}/t", f"{sbase}/q", f"{sbase}/ckpt")
    assert ingest_files_stream(*args, files_per_batch=1).count() == 2
    _write_files(src, dict(list(FILES.items())[2:]))
    streamed = ingest_files_stream(*args, files_per_batch=1)
    cols = ["file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "ts_s"]
    assert sorted(tuple(r[c] for c in cols) for r in streamed.collect()) == \
        sorted(tuple(r[c] for c in cols) for r in again.collect())


def test_batches_of_a_run_are_not_compared_with_each_other(spark, scratch, monkeypatch):
    compared = []
    append = ingest.append_new_rows

    def spy(rows, stored, path, *by):
        compared.append(stored is not None and stored.count())
        append(rows, stored, path, *by)

    monkeypatch.setattr(ingest, "append_new_rows", spy)
    src, base = (os.path.join(scratch, kind, uuid.uuid4().hex) for kind in ("files", "ingest"))
    line = "1,10,5,pv,300\nno record"  # made up for the test
    _write_files(src, {f"{i}.csv": line for i in range(3)})
    args = (spark, src, f"{base}/t", f"{base}/q", f"{base}/ckpt")
    assert ingest_files_stream(*args, files_per_batch=1).count() == 3
    assert compared == [False] * 6
    _write_files(src, {f"{i}.csv": line for i in range(3, 5)})
    assert ingest_files_stream(*args, files_per_batch=1).count() == 5
    assert compared[6:] == [3] * 4  # what the run before stored, not what this one adds
    assert spark.read.parquet(f"{base}/q").count() == 5


def test_strict_job_over_files(spark, scratch):
    bad = os.path.join(scratch, "files", uuid.uuid4().hex)
    _write_files(bad, FILES)
    with pytest.raises(Exception, match=r"invalid behaviour CSV line: ub/dt=2021-03-0[12]/[abc]\.csv:\d"):
        hot_items_from_csv_files(spark, bad).collect()
    good = os.path.join(scratch, "files", uuid.uuid4().hex)
    # Made-up clean file: a blank line and CR endings are allowed.
    _write_files(good, {"d/x.csv": "1,10,5,pv,300\r\n\n2,10,5,pv,301\n3,20,5,pv,302\n4,30,5,buy,303"})
    rows = sorted((r.window_end_ms, r.rnk, r.item_id, r.view_count)
                  for r in hot_items_from_csv_files(spark, good).collect())
    assert rows[:2] == [(600_000, 1, 10, 2), (600_000, 2, 20, 1)]
    assert len(rows) == 24
    out = os.path.join(scratch, "jobs", uuid.uuid4().hex)
    stored = hot_items_files_job(spark, good, out)
    assert stored.count() == 24
    reports = spark.read.text(f"{out}/reports", wholetext=True).collect()
    text = "".join(r.value for r in reports)
    assert text.count("时间:") == 12 and "No1: 商品ID=10 浏览量=2\n" in text
    failed = os.path.join(scratch, "jobs", uuid.uuid4().hex)
    with pytest.raises(Exception, match="invalid behaviour CSV line"):
        hot_items_files_job(spark, bad, failed)
    assert not os.path.exists(os.path.join(failed, "ranked", "_SUCCESS"))
    assert not os.path.exists(os.path.join(failed, "reports"))
