"""Column expressions: tokenising, epoch arithmetic, CSV fields, report text.

All are built from Spark's own functions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from trendwindows.functions.csvfields import parse_fields, parse_lines, strip_one_cr
from trendwindows.functions.report import leaderboard_report, printed_pair, utc_text_of_ms
from trendwindows.functions.timecols import (
    floor_to,
    seconds_to_timestamp,
    utc_day,
    window_ends_s,
)
from trendwindows.functions.tokens import WHITESPACE_CLASS, tokenize

__all__ = [
    "WHITESPACE_CLASS",
    "floor_to",
    "leaderboard_report",
    "parse_fields",
    "parse_lines",
    "printed_pair",
    "seconds_to_timestamp",
    "strip_one_cr",
    "tokenize",
    "utc_day",
    "utc_text_of_ms",
    "window_ends_s",
]
