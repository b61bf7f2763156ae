"""Text files as a line feed: raw line cutting, batch and continuous word counts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

from trendwindows.plans.ingest import behavior_csv_records
from trendwindows.plans.words import word_count_text_files
from trendwindows.sources.textfiles import text_file_lines
from trendwindows.streaming.windowed import WORD_COUNT_COLUMNS, word_count_text_files_stream

BASE = 1_700_000_000
# Made-up text files with their write times (seconds after BASE).
FILES = [
    ("a.txt", 0, "a b a\nb\r\n\n  \nx\ry\n"),
    ("b.txt", 4, "lomo lomo\n a"),
    ("c.txt", 7, "b\r"),
]


def _write(root: str, files) -> None:
    os.makedirs(root, exist_ok=True)
    for name, secs, text in files:
        path = os.path.join(root, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        os.utime(path, (BASE + secs, BASE + secs))


def _brute(files):
    counts = Counter()
    for _, secs, text in files:
        pieces = text.split("\n")
        if pieces[-1] == "":
            pieces.pop()
        for line in pieces:
            line = line[:-1] if line.endswith("\r") else line
            if line == "":
                toks = [""]
            else:
                toks = line.replace("\t", " ").replace("\r", " ").split(" ")
                while toks and toks[-1] == "":
                    toks.pop()
            start = (BASE + secs) // 5 * 5
            for t in toks:
                counts[(start, t)] += 1
    return counts


def test_lines_cut_at_lf_only(spark, scratch):
    root = os.path.join(scratch, "text", uuid.uuid4().hex)
    _write(root, FILES)
    got = sorted((os.path.basename(r.file_path), r.line, int(r.arrival_time.timestamp()))
                 for r in text_file_lines(spark, root).collect())
    assert got == sorted([
        ("a.txt", "a b a", BASE), ("a.txt", "b", BASE), ("a.txt", "", BASE), ("a.txt", "  ", BASE),
        ("a.txt", "x\ry", BASE), ("b.txt", "lomo lomo", BASE + 4), ("b.txt", " a", BASE + 4),
        ("c.txt", "b", BASE + 7),
    ])


def test_word_counts_over_files_batch_and_stream(spark, scratch):
    root = os.path.join(scratch, "text", uuid.uuid4().hex)
    _write(root, FILES[:2])
    want = _brute(FILES)
    out = os.path.join(scratch, "out", uuid.uuid4().hex)
    ckpt = os.path.join(scratch, "ckpt", uuid.uuid4().hex)
    word_count_text_files_stream(spark, root, out, ckpt, files_per_batch=1)
    _write(root, FILES[2:])
    streamed = word_count_text_files_stream(spark, root, out, ckpt, files_per_batch=1)
    batch = word_count_text_files(spark, root)
    for df in (streamed, batch):
        assert df.columns == WORD_COUNT_COLUMNS
        got = Counter({(int(r.window_start.timestamp()), r.word): r.cnt for r in df.collect()})
        assert got == want
        assert all(r.window_end - r.window_start == dt.timedelta(seconds=5) for r in df.collect())


def test_typed_csv_records_strict_and_tolerant(spark, scratch):
    root = os.path.join(scratch, "csv", uuid.uuid4().hex)
    # Made-up behaviour file: a header line, a good row and a blank line.
    _write(root, [("x.csv", 0, "user_id,item_id,category_id,behavior,ts_s\n1,2,3,pv,4\n\n")])
    rows = behavior_csv_records(spark, root, strict=False).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3, "pv", 4)]
    import pytest

    with pytest.raises(Exception, match=r"invalid behaviour CSV line: x\.csv:1"):
        behavior_csv_records(spark, root).collect()
