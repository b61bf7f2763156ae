"""Column functions: tokenising, strict CSV fields, report text, epoch arithmetic."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendwindows.functions import (
    leaderboard_report,
    parse_fields,
    parse_lines,
    printed_pair,
    tokenize,
    utc_day,
    utc_text_of_ms,
    window_ends_s,
)

WS = re.compile("[ \t\n\x0b\f\r]")


def split_like_java(line: str) -> list[str]:
    """Brute-force statement of the tokenising rule: cut at every single
    whitespace character, drop trailing empty pieces; an empty line is one
    empty token."""
    if line == "":
        return [""]
    parts = WS.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of_lines(spark, lines: list[str]) -> list[list[str]]:
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", tokenize(F.col("line")).alias("t")).orderBy("i").collect()
    return [list(r.t) for r in rows]


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    ("a\tb\x0bc", ["a", "b", "c"]),
    ("A a, a", ["A", "a,", "a"]),
    ("a\u3000b", ["a\u3000b"]),
    ("a\u00a0b", ["a\u00a0b"]),
    ("x\fy\r", ["x", "y"]),
    ("\r", []),
    ("été lomo", ["été", "lomo"]),
]


def test_tokenize_cases(spark):
    got = tokens_of_lines(spark, [line for line, _ in TOKEN_CASES])
    assert got == [want for _, want in TOKEN_CASES]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=" \t\x0b\f\r\na\u00e9\u3000\u00a0,", max_size=12), min_size=1,
                max_size=300))
def test_tokenize_matches_brute_force(spark, lines):
    assert tokens_of_lines(spark, lines) == [split_like_java(s) for s in lines]


# Made-up raw lines for the test: (line, status, parsed record or None).
CSV_CASES = [
    ("1,10,100,pv,1614556800", "valid", (1, 10, 100, "pv", 1614556800)),
    ("1,10,100,pv,1614556800\r", "valid", (1, 10, 100, "pv", 1614556800)),
    ("1,10,100,buy\r,1614556800", "valid", (1, 10, 100, "buy\r", 1614556800)),
    ("1,10,,pv,1614556800", "valid", (1, 10, None, "pv", 1614556800)),
    (",10,5,pv,1614556800", "valid", (None, 10, 5, "pv", 1614556800)),
    ("1,10,5,,1614556800", "valid", (1, 10, 5, None, 1614556800)),
    ('1,10,5,"pv",1614556800', "valid", (1, 10, 5, '"pv"', 1614556800)),
    ("-3,-1,-7,pv,0", "valid", (-3, -1, -7, "pv", 0)),
    ("", "blank", None),
    ("\r", "blank", None),
    ("   ", "invalid", None),
    ("user_id,item_id,category_id,behavior,timestamp", "invalid", None),
    ("\ufeff1,10,100,pv,1614556800", "invalid", None),
    ("1,10,100,pv", "invalid", None),
    ("1,10,100,pv,1614556800,z", "invalid", None),
    ("1,x,100,pv,1614556800", "invalid", None),
    ("1,N/A,100,pv,1614556800", "invalid", None),
    ("1,1e6,100,pv,1614556800", "invalid", None),
    ("1,0x1F,100,pv,1614556800", "invalid", None),
    ("1,,100,pv,1614556800", "invalid", None),
    ("1,99999999999999999999,100,pv,1614556800", "invalid", None),
    ("1,10,3000000000,pv,1614556800", "invalid", None),
    ("1,10,100,pv,1614556800.0", "invalid", None),
    ("1,10,100,pv,", "invalid", None),
    (" 1,10,100,pv,1614556800", "invalid", None),
    ("1,10,100,pv,1614556800\r\r", "invalid", None),
]


def test_parse_fields_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CSV_CASES)], "i int, line string")
    f = parse_fields(F.col("line"))
    cols = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
    rows = df.select("i", f["status"].alias("status"), *[f[c].alias(c) for c in cols]) \
        .orderBy("i").collect()
    for row, (line, status, record) in zip(rows, CSV_CASES):
        assert row.status == status, line
        got = tuple(row[c] for c in cols)
        assert got == (record or (None,) * 5), line
    staged = parse_lines(df).orderBy("i").collect()
    assert [tuple(r[c] for c in ["status", *cols]) for r in staged] == \
        [tuple(r[c] for c in ["status", *cols]) for r in rows]


def test_report_text_matches_layout(spark):
    ranked = [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    df = spark.createDataFrame([(1511658300000, ranked)],
                               "end long, ranked array<struct<rnk:int,item_id:long,view_count:long>>")
    text = df.select(leaderboard_report(F.col("end"), F.col("ranked"))).first()[0]
    assert text == (
        "=============================\n"
        "时间:2017-11-26 01:05:00.0\n"
        "No1: 商品ID=10 浏览量=2\n"
        "No2: 商品ID=20 浏览量=1\n"
        "No3: 商品ID=30 浏览量=1\n"
        "=============================\n"
    )


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(0,), (1614556800000,), (-1000,), (1672531199000,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = [r[0] for r in df.select(utc_text_of_ms(F.col("ms"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["1970-01-01 00:00:00.0", "2021-03-01 00:00:00.0", "1969-12-31 23:59:59.0",
                   "2022-12-31 23:59:59.0"]


def test_printed_pair(spark):
    df = spark.createDataFrame([("lomo", 3), ("", 1)], "w string, c long")
    assert [r[0] for r in df.select(printed_pair(F.col("w"), F.col("c"))).collect()] == \
        ["(lomo,3)", "(,1)"]


def test_window_ends_and_days(spark):
    df = spark.createDataFrame([(0,), (299,), (300,), (-1,), (86399,), (86400,)], "t long")
    rows = df.select("t", window_ends_s(F.col("t"), 3600, 300).alias("e"),
                     utc_day(F.col("t")).alias("d")).collect()
    for r in rows:
        first = (r.t // 300 + 1) * 300
        assert list(r.e) == [first + 300 * i for i in range(12)]
        assert r.d.toordinal() - 719163 == r.t // 86400
