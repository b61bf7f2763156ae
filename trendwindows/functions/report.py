"""Text renderings: leaderboard reports and printed word-count pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendwindows.functions.timecols import DAY_S

# Report layout of the hot-items leaderboard: a rule of 29 '=' characters, the
# window end after the label "时间:" ("time:"), one line per ranked item with
# the labels "商品ID=" ("item ID=") and "浏览量=" ("views="), then the rule again.
REPORT_RULE = "=" * 29
REPORT_TIME_LABEL = "时间:"
REPORT_ITEM_LABEL = "商品ID="
REPORT_VIEWS_LABEL = "浏览量="


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_text_of_ms(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.0`` of whole-second epoch milliseconds, in UTC.

    Built from integer parts so that the year prints as plain digits at any
    magnitude and the session time zone plays no part.
    """
    secs = (ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)
    secs = secs.cast("long")
    day_no = ((secs - F.pmod(secs, F.lit(DAY_S))) / F.lit(DAY_S)).cast("int")
    day = F.date_from_unix_date(day_no)
    in_day = F.pmod(secs, F.lit(DAY_S))
    hh = (in_day / 3600).cast("int")
    mm = (F.pmod(in_day, F.lit(3600)) / 60).cast("int")
    ss = F.pmod(in_day, F.lit(60))
    return F.concat(
        F.year(day).cast("string"), F.lit("-"), _two(F.month(day)), F.lit("-"),
        _two(F.dayofmonth(day)), F.lit(" "), _two(hh), F.lit(":"), _two(mm), F.lit(":"),
        _two(ss), F.lit(".0"),
    )


def leaderboard_report(window_end_ms: Column, ranked: Column) -> Column:
    """One report text from a window end and an array of ranked entries.

    ``ranked`` is an ``array<struct<rnk, item_id, view_count>>`` already in
    rank order.  Every line ends in LF.
    """
    lines = F.transform(
        ranked,
        lambda e: F.concat(
            F.lit("No"), e["rnk"].cast("string"), F.lit(": " + REPORT_ITEM_LABEL),
            e["item_id"].cast("string"), F.lit(" " + REPORT_VIEWS_LABEL),
            e["view_count"].cast("string"), F.lit("\n"),
        ),
    )
    return F.concat(
        F.lit(REPORT_RULE + "\n" + REPORT_TIME_LABEL),
        utc_text_of_ms(window_end_ms),
        F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(REPORT_RULE + "\n"),
    )


def printed_pair(word: Column, cnt: Column) -> Column:
    """A count as the word-count job prints it: ``(word,cnt)``."""
    return F.concat(F.lit("("), word, F.lit(","), cnt.cast("string"), F.lit(")"))
