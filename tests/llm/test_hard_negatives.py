"""Hard negatives against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendwindows.llm import hard_negatives


@pytest.mark.parametrize("size, number", [(1, np.int64), (300, np.int64), (2**25, object), (2**100, object)])
def test_packed_scores_are_exact(size, number):
    rng = random.Random(size)
    whole = lambda n: [[rng.randint(-size, size) for _ in range(7)] for _ in range(n)]
    a, b = whole(5), whole(70)
    a, b = ([[int(float(x)) for x in row] for row in m] for m in (a, b))  # whole numbers that doubles hold
    found, bound = hard_negatives.scores(np.array(a, float), np.array(b, float))
    want = [[sum(x * y for x, y in zip(r, s)) for s in b] for r in a]
    assert found.dtype == number and found.tolist() == want and max(map(max, want)) < bound


def expected(rows: dict) -> set[tuple]:
    found = set()
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in rows.items()}
    for a, (label, vector) in whole.items():
        if a % 5:
            continue
        score = {k: sum(x * y for x, y in zip(vector, v)) for k, (_, v) in whole.items()}
        ranked = sorted(whole, key=lambda k: (-score[k], k))
        for p in [k for k in ranked if whole[k][0] == label and k != a][:5]:
            fits = [k for k in ranked if whole[k][0] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            found |= {(a, p, i + 1, k, score[p], score[k]) for i, k in enumerate(fits[:5])}
    return found


@pytest.mark.parametrize("rows_at_once, anchors_at_once", [(1 << 15, 64), (20, 3)])
def test_equals_brute_force(spark, monkeypatch, rows_at_once, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    rng = random.Random(8)
    near = lambda: [round(rng.uniform(-0.2, 0.9), 1) for _ in range(4)]  # few values, so many ties
    rows = {i: (rng.randint(0, 3), near()) for i in range(-20, 200)}
    rows |= {300 + i: (i % 2, [0.5, 0.5, 0.5, 0.5]) for i in range(30)} | {400: (9, [1.0, 1.0, 1.0, 1.0])}
    rows |= {500: (1, [0.9, 0.8, 0.0, 0.0]), 505: (2, [0.0] * 4)}
    table = [(k, *r, "x") for k, r in rows.items()]
    table[-2] = (500, 1, [0.9, 0.8], "x")  # goes on with zeros
    table += [(0, *rows[0], "x"), (600, None, near(), "x"), (605, 1, None, "x"), (None, 1, near(), "x")]
    table += [(700 + i, 1, [0.5, bad, 0.5, 0.5], "x") for i, bad in enumerate([None, math.nan, math.inf, -math.inf])]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, id string").repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows)


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0
