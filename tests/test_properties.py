"""Laws of the windowed counts and rankings, and the shape of their plans."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendwindows.plans.hot_items import hot_items_of, item_window_counts_of
from trendwindows.plans.words import windowed_word_counts
from trendwindows.schemas import BEHAVIOR

CODES = ["pv", "pv", "pv", "buy", "cart", "fav", "PV", " pv", None]

records = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 9), st.sampled_from(CODES), st.integers(0, 20_000)),
    min_size=1, max_size=150,
)


def _frame(spark, rows, partitions=1):
    data = [(u, i, 1, b, t) for u, i, b, t in rows]
    return spark.createDataFrame(data, BEHAVIOR).repartition(partitions)


@settings(max_examples=4, deadline=None)
@given(records)
def test_counts_and_ranks_obey_their_laws(spark, rows):
    df = _frame(spark, rows)
    counts = item_window_counts_of(df).collect()
    n_views = sum(1 for _, _, b, _ in rows if b == "pv")
    assert sum(r.view_count for r in counts) == 12 * n_views
    top3 = {(r.window_end_ms, r.rnk): (r.item_id, r.view_count) for r in hot_items_of(df).collect()}
    top4 = {(r.window_end_ms, r.rnk): (r.item_id, r.view_count) for r in hot_items_of(df, n=4).collect()}
    # top-N is a prefix of top-(N+1)
    assert top3 == {k: v for k, v in top4.items() if k[1] <= 3}
    by_window: dict[int, list[int]] = {}
    for end, rnk in top4:
        by_window.setdefault(end, []).append(rnk)
    # ranks run 1, 2, ... without gaps
    assert all(sorted(r) == list(range(1, len(r) + 1)) for r in by_window.values())
    # order and partitioning of the input change nothing
    shuffled = _frame(spark, list(reversed(rows)), partitions=5)
    assert {(r.window_end_ms, r.rnk, r.item_id, r.view_count) for r in hot_items_of(shuffled).collect()} \
        == {(k[0], k[1], *v) for k, v in top3.items()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_parallel(spark):
    df = _frame(spark, [(1, 1, "pv", 10)], partitions=3)
    # Made-up text line for the test.
    lines = spark.createDataFrame([(1, 1, "a b")], "line_id long, conn_id long, line string") \
        .withColumn("arrival_time", F.current_timestamp())
    for plan in (_plan(hot_items_of(df)), _plan(windowed_word_counts(lines))):
        assert "EvalPython" not in plan and "SinglePartition" not in plan
    assert "WindowGroupLimit" in _plan(hot_items_of(df))


lines = st.lists(
    st.tuples(st.integers(0, 30_000_000), st.text(alphabet="ab \t\x0b ", max_size=8)),
    min_size=1, max_size=120,
)


@settings(max_examples=4, deadline=None)
@given(lines)
def test_word_counts_match_brute_force_in_any_order(spark, rows):
    import re

    def split(line):
        if line == "":
            return [""]
        parts = re.split("[ \t\n\x0b\f\r]", line)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    want = {}
    base = 1_700_000_000_000_000
    for us, line in rows:
        start = (base + us) // 5_000_000 * 5_000_000
        for tok in split(line):
            want[(start, tok)] = want.get((start, tok), 0) + 1
    data = [(base + us, line) for us, line in rows]
    for order, parts in ((data, 1), (list(reversed(data)), 4)):
        df = spark.createDataFrame(order, "us long, line string").repartition(parts) \
            .select(F.timestamp_micros("us").alias("arrival_time"), "line")
        counted = windowed_word_counts(df).select(F.unix_micros("window_start").alias("s"), "word", "cnt")
        got = {(r.s, r.word): r.cnt for r in counted.collect()}
        assert got == want
