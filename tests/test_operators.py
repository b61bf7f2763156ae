"""Operators against hand-computed results and brute-force Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendwindows.operators.lines import lines_from_chunks
from trendwindows.operators.ranking import rank_all, sorted_entries, top_n
from trendwindows.operators.scan import range_index, running_aggregate
from trendwindows.operators.windows import sliding_counts, tumbling_counts
from trendwindows.plans.hot_items import hot_items_of, item_window_counts_of, reports_of
from trendwindows.schemas import BEHAVIOR

T = 1511658000
# Made-up behaviour rows: filtered codes, a repeat view, window edges, ties and
# windows with fewer than three items.
MAIN_CASE = [
    (1, 10, 1, "pv", T), (1, 10, 1, "pv", T + 10), (2, 20, 1, "pv", T + 20),
    (3, 30, 2, "pv", T + 30), (3, 40, 2, "buy", T + 40), (4, 40, 2, "pv", T + 299),
    (4, 20, 1, "pv", T + 300), (5, 20, 1, "pv", T + 301), (5, 30, 2, "cart", T + 400),
    (6, 10, 1, "fav", T + 500), (6, 50, 3, "pv", T + 3600),
]


def brute_sliding(rows, size=3600, slide=300):
    """A window starts at every multiple of the slide."""
    counts = Counter()
    for key, t in rows:
        start = t // slide * slide
        while start + size > t:
            counts[(start + size, key)] += 1
            start -= slide
    return counts


def test_main_case_windows_and_top3(spark):
    df = spark.createDataFrame(MAIN_CASE, BEHAVIOR)
    counts = item_window_counts_of(df).collect()
    assert len(counts) == 61
    assert sum(r.view_count for r in counts) == 96
    assert len({r.window_end_ms for r in counts}) == 24
    top = hot_items_of(df).collect()
    assert len(top) == 49
    by_end = defaultdict(list)
    for r in sorted(top, key=lambda r: (r.window_end_ms, r.rnk)):
        by_end[(r.window_end_ms // 1000 - T) // 60].append((r.item_id, r.view_count))
    assert by_end[5] == [(10, 2), (20, 1), (30, 1)]
    for minute in range(10, 61, 5):
        assert by_end[minute] == [(20, 3), (10, 2), (30, 1)]
    assert by_end[65] == [(20, 2), (50, 1)]
    for minute in range(70, 121, 5):
        assert by_end[minute] == [(50, 1)]
    first = reports_of(hot_items_of(df)).orderBy("window_end_ms").first()
    assert first.report.splitlines()[1] == "时间:2017-11-26 01:05:00.0"
    assert first.report.splitlines()[2:5] == ["No1: 商品ID=10 浏览量=2", "No2: 商品ID=20 浏览量=1",
                                              "No3: 商品ID=30 浏览量=1"]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-4000, 8000)), min_size=1, max_size=200))
def test_sliding_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k long, t long")
    got = {(r.window_end_ms // 1000, r.k): r.view_count
           for r in sliding_counts(df, ["k"], ts_col="t").collect()}
    assert got == dict(brute_sliding(rows))


@pytest.mark.parametrize("size, slide", [(3600, 420), (5400, 1200), (90, 60), (60, 60), (60, 100), (7, 3600)])
def test_windows_of_any_size_and_slide(spark, size, slide):
    rows = [(i % 3, 37 * i - 4000) for i in range(400)] + [(1, 60), (1, 100), (1, 0), (1, -1), (1, 3600)]
    df = spark.createDataFrame(rows, "k long, t long")
    got = {(r.window_end_ms // 1000, r.k): r.view_count
           for r in sliding_counts(df, ["k"], size, slide, ts_col="t").collect()}
    assert got == dict(brute_sliding(rows, size, slide))


def test_tumbling_counts_and_far_times(spark):
    rows = [(1, 0), (1, 299), (1, 300), (2, -1), (2, 1614556800123), (2, 1614556800123)]
    df = spark.createDataFrame(rows, "k long, t long")
    got = {(r.window_end_ms, r.k): r.view_count for r in tumbling_counts(df, ["k"], 300, "t").collect()}
    want = Counter(((t // 300 + 1) * 300 * 1000, k) for k, t in rows)
    assert got == dict(want)


def _ranked_brute(rows):
    out = {}
    groups = defaultdict(list)
    for g, key, score in rows:
        groups[g].append((key, score))
    for g, members in groups.items():
        for pos, (key, score) in enumerate(sorted(members, key=lambda m: (-m[1], m[0])), 1):
            out[(g, key)] = pos
    return out


def test_top_n_and_rank_all_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for g in range(4):
        # group 0 is hot: most rows and many ties
        size = 400 if g == 0 else 25
        keys = rnd.sample(range(-50, 5000), size)
        rows += [(g, k, rnd.randint(0, 6)) for k in keys]
    df = spark.createDataFrame(rows, "g int, k long, score long")
    want = _ranked_brute(rows)
    got_all = {(r.g, r.k): r.rnk for r in rank_all(df, ["g"], "score", "k", buckets=16).collect()}
    assert got_all == want
    got_top = {(r.g, r.k): r.rnk for r in top_n(df, ["g"], "score", "k", 3).collect()}
    assert got_top == {gk: p for gk, p in want.items() if p <= 3}
    # text as tie keys
    sdf = df.withColumn("k", F.format_string("%06d", F.col("k") + 100))
    got_str = {(r.g, int(r.k) - 100): r.rnk for r in rank_all(sdf, ["g"], "score", "k").collect()}
    assert got_str == want  # zero-padded text sorts as the numbers do
    lists = {r.g: [(e.k, e.score) for e in r.items]
             for r in sorted_entries(df, ["g"], "score", "k", ["k", "score"], "items").collect()}
    for g in range(4):
        members = sorted([(k, s) for gg, k, s in rows if gg == g], key=lambda m: (-m[1], m[0]))
        assert lists[g] == members


def test_running_aggregate_with_hot_key(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        key = 7 if rnd.random() < 0.6 else rnd.randint(0, 20)
        rows.append((key, i, rnd.randint(-100, 100)))
    df = spark.createDataFrame(rows, "key long, pos long, v long")
    per_key = defaultdict(list)
    for key, pos, v in rows:
        per_key[key].append((pos, v))
    for how, fn in (("sum", sum), ("max", max), ("min", min)):
        for inclusive in (True, False):
            got = {(r.key, r.pos): r.running for r in running_aggregate(
                df, ["key"], ["pos"], "v", how, inclusive=inclusive, ranges=6).collect()}
            for key, items in per_key.items():
                seen = []
                for pos, v in sorted(items):
                    if inclusive:
                        seen.append(v)
                    assert got[(key, pos)] == (fn(seen) if seen else None), (how, inclusive)
                    if not inclusive:
                        seen.append(v)
    # no key: one running value over the whole order, with few and with many ranges
    best, want = None, []
    for _, _, v in rows:
        best = v if best is None else max(best, v)
        want.append(best)
    for ranges in (5, 200):
        got = [r.running for r in running_aggregate(df, [], ["pos"], "v", "max", ranges=ranges)
               .orderBy("pos").collect()]
        assert got == want, ranges
    # the range of a row is a binary search over sampled bounds
    from trendwindows.operators.scan import range_index

    idx = [r.i for r in df.select(range_index(df, ["key", "pos"], 200).alias("i"), "key", "pos")
           .orderBy("key", "pos").collect()]
    assert idx == sorted(idx) and idx[0] == 0 and idx[-1] > 64


def _brute_lines(chunks):
    """Lines per connection from its whole text, cut at LF."""
    text = defaultdict(str)
    for chunk_id, conn, payload in sorted(chunks):
        text[conn] += payload
    out = set()
    for conn, body in text.items():
        pieces = body.split("\n")
        last = pieces.pop()
        for no, piece in enumerate(pieces, 1):
            out.add((conn, no, piece[:-1] if piece.endswith("\r") else piece))
        if last != "":
            out.add((conn, len(pieces) + 1, last[:-1] if last.endswith("\r") else last))
    return out


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.text(alphabet="ab \r\n", max_size=9)),
                min_size=1, max_size=120))
def test_lines_from_chunks_match_brute_force(spark, pieces):
    chunks = [(i, conn, payload) for i, (conn, payload) in enumerate(pieces)]
    df = spark.createDataFrame(
        [(i, conn, 1_600_000_000 + i, p) for i, conn, p in chunks],
        "chunk_id long, conn_id long, t long, payload string",
    ).withColumn("arrival_time", F.timestamp_seconds("t")).drop("t")
    got = {(r.conn_id, r.line_no, r.line) for r in lines_from_chunks(df).collect()}
    assert got == _brute_lines(chunks)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-300, 300), st.integers(0, 4)),
                min_size=1, max_size=250, unique_by=lambda r: (r[0], r[1])),
       st.sampled_from([1, 2, 7, 64]))
def test_rank_all_matches_brute_force_for_any_bucket_count(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g int, k long, score long")
    got = {(r.g, r.k): r.rnk for r in rank_all(df, ["g"], "score", "k", buckets=buckets).collect()}
    assert got == _ranked_brute(rows)


def test_sparse_ids_are_ranked_in_even_buckets(spark):
    from trendwindows.operators.scan import range_index

    rnd = random.Random(3)
    # one window whose ids are spread over all 64-bit numbers, many with equal scores
    rows = [(0, rnd.randrange(-(2**63), 2**63), rnd.randint(1, 2)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g int, k long, score long")
    sizes = [r["count"] for r in df.groupBy(range_index(df, ["k"], 16)).count().collect()]
    assert len(sizes) == 16 and max(sizes) < len(rows) / 4
    got = {(r.g, r.k): r.rnk for r in rank_all(df, ["g"], "score", "k", buckets=16).collect()}
    assert got == _ranked_brute(rows)


def test_range_search_follows_the_order_with_nulls_first(spark):
    from trendwindows.operators.scan import range_index

    rnd = random.Random(3)
    rows = [(rnd.choice("abcdefgh"), rnd.randint(-1000, 1000)) for _ in range(2000)]
    df = spark.createDataFrame([*rows, (None, 5)], "s string, v long")
    found = df.select(range_index(df, ["s", "v"], 150).alias("i"), "s", "v").orderBy("s", "v").collect()
    ranges = [r.i for r in found]
    assert ranges == sorted(ranges) and ranges[0] == 0 and ranges[-1] > 64
