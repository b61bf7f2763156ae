"""Lines that many documents share, against brute force.  All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from trendwindows.llm import common_lines
from trendwindows.llm.perfect_hash import PerfectHash

BLANKS = " \t\n\v\f\r"


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 70, 5000):
        keys = rng.integers(0, 2**64, (n, 2), np.uint64)
        keys[: n // 2, 0] = 7  # half of the keys differ in their second part only
        numbers = PerfectHash.of(keys)
        assert sorted(numbers(keys)) == list(range(n))
        assert len(numbers.words) * 64 <= 6 * n + 64 * 12


def key_of(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(texts: list, min_docs: int, min_chars: int) -> list[tuple]:
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for each in lines for k in {key_of(x) for x in each})
    rows = []
    for each in lines:
        kept = [x for x in each if len(key_of(x)) < min_chars or seen[key_of(x)] < min_docs]
        rows.append((len(each), len(each) - len(kept), "\n".join(kept)))
    return rows


@pytest.mark.parametrize("min_docs, min_chars, shard", [(3, 1, 1 << 17), (2, 4, 5)])
def test_equals_brute_force(spark, monkeypatch, min_docs, min_chars, shard):
    monkeypatch.setattr(common_lines, "LINES_PER_SHARD", shard)
    rng = random.Random(4)
    pool = ["Home", " home\t", "HOME\r", "Éte", "éte", "", " ", " ", "a", "été", "© all rights", *map(str, range(40))]
    texts = [None, "", "\n", "\n\n", "Home", "once\nHome\nonce", " x\nx"]
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60)] + ["same\nrow"] * 3
    texts.append("\n".join(map(str, range(20_000))))
    # a column named as one of the results changes nothing
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, kept string").repartition(4)
    index = common_lines.build_line_index(docs, min_docs=min_docs, min_chars=min_chars)
    drop = common_lines.without_common_lines(index, min_docs)
    got = docs.select("id", drop("text").alias("lines")).orderBy("id").collect()
    assert [tuple(r.lines) for r in got] == expected(texts, min_docs, min_chars)


def test_no_rows_and_no_common_lines(spark):
    docs = spark.createDataFrame([("a\nb",)], "text string")
    for rows in (docs, docs.limit(0)):
        drop = common_lines.without_common_lines(common_lines.build_line_index(rows))
        assert [tuple(r.x) for r in rows.select(drop("text").alias("x")).collect()] == [(2, 0, "a\nb")] * rows.count()
