"""The continuous jobs over the stored tables, run to the end of input, against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from trendwindows.operators.lines import tokens_of
from trendwindows.sources.tables import text_lines
from trendwindows.streaming import windowed as wd


def test_processing_time_counts_cover_every_token(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    counts = wd.processing_time_word_count(spark, tables)
    total = counts.agg(F.sum("cnt")).first()[0]
    assert total == tokens_of(text_lines(spark, tables).select("line"), []).count()
    assert counts.where(F.col("window_end") <= F.col("window_start")).count() == 0
