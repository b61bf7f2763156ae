"""Each batch query against its reference SQL, evaluated by DuckDB.

Run over the smallest scale and over the small tables full of nulls, repeats
and repeated keys.  Results are compared as multisets of rows.
"""

from __future__ import annotations

import os

import pytest

from compare import differences
from trendwindows.plans import hot_items as hi
from trendwindows.plans import ingest as ing
from trendwindows.plans import word_trends as wt


def test_connection_keywords_match_sql(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    found = wt.connection_keywords(spark, tables).selectExpr("conn_id", "rnk", "word", "cnt", "round(score, 9) AS score")
    sql = f"SELECT * REPLACE (round(score, 9) AS score) FROM ({wt.CONNECTION_KEYWORDS_SQL})"
    d = differences(found, sql, tables, scratch)
    assert d["got"] == d["want"] > 0 and d["only_got"] == 0 and d["only_want"] == 0, d


def test_backfill_replaces_only_its_day(spark, data_root, scratch):
    import datetime as dt

    from trendwindows.sources.tables import behavior_records

    tables = os.path.join(data_root, "sf0.001")
    records = behavior_records(spark, tables)
    target = os.path.join(scratch, "backfill", "hot_items_by_day")
    first = hi.backfill_hot_items_day(records, dt.date(2021, 3, 2), target)
    second = hi.backfill_hot_items_day(records, dt.date(2021, 3, 3), target)
    n_first, n_second = first.count(), second.count()
    again = hi.backfill_hot_items_day(records, dt.date(2021, 3, 3), target)
    assert again.count() == n_second
    assert hi.current_hot_items(spark, target).count() == n_first + n_second
    # the superseded version is kept, not deleted
    assert spark.read.parquet(target).count() == n_first + 2 * n_second
    d = differences(again.select("window_end_ms", "item_id", "view_count", "rnk"),
                    hi.HOT_ITEMS_DAILY_BACKFILL_SQL, tables, scratch)
    assert d["only_got"] == 0 and d["only_want"] == 0, d


def test_strict_files_fail_naming_a_line(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    with pytest.raises(Exception, match=r"invalid behaviour CSV line: .+\.csv:\d+"):
        ing.hot_items_from_files(spark, tables).collect()
