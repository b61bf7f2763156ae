"""The word model against a plain version of its formulas.  All texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trendwindows.llm import word_model


def discount(counts: Counter):
    n1, n2, n3, n4 = (max(1, sum(v == k for v in counts.values())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    by = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, (0.95, 1.95, 2.95))
    return lambda n: by[min(n, 3) - 1] if n else 0.0


def expected(trusted: list[str], text: str) -> float:
    three = Counter()
    for t in trusted:
        words = ["<", "<", *t.lower().split(), ">"]
        three.update(zip(words, words[1:], words[2:]))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1] for g in two)
    cut = {k: discount(c) for k, c in ((3, three), (2, two), (1, one))}
    unknown = sum(map(cut[1], one.values())) / sum(one.values()) / (len(one) + 1)
    after = {3: defaultdict(list), 2: defaultdict(list)}
    for grams, k in ((three, 3), (two, 2)):
        for g, n in grams.items():
            after[k][g[:-1]].append(n)

    def p(gram: tuple) -> float:
        k = len(gram)
        if k == 1:
            return (one[gram[0]] - cut[1](one[gram[0]])) / sum(one.values()) + unknown
        counts, n = after[k].get(gram[:-1]), (three if k == 3 else two)[gram]
        if not counts:
            return p(gram[1:])
        return (n - cut[k](n)) / sum(counts) + sum(map(cut[k], counts)) / sum(counts) * p(gram[1:])

    words = ["<", "<", *text.lower().split(), ">"]
    return -sum(math.log(p(g)) for g in zip(words, words[1:], words[2:])) / (len(words) - 2)


def test_perplexity_equals_the_formulas(spark):
    rng = random.Random(9)
    words = "the The a river stone under light 水 öl x1 ... green walks slowly".split()
    weights = [1 / (i + 1) for i in range(len(words))]
    prose = lambda: " ".join(rng.choices(words, weights, k=rng.randint(1, 30)))
    trusted = [prose() for _ in range(60)]
    trusted = trusted + trusted  # so that no n-gram belongs to one text only
    keyed = [(i, t) for i, t in enumerate(trusted, 1)]
    read = [prose() + " unseen" * (i % 2) for i in range(20)] + ["the", "unseen"]
    model = word_model.read_model(*word_model.train(spark.createDataFrame(keyed, "key long, text string")))
    words, scores = word_model.word_perplexity(model, pa.array([*read, "", None, " \n"]), np.zeros(len(read) + 3, int))
    assert words.tolist() == [len(t.split()) for t in read] + [0] * 3
    assert np.allclose(scores[: len(read)], [expected(trusted, t) for t in read], atol=1e-4)


def test_grams_of_one_text_only_do_not_speak_for_it(spark):
    texts = ["one two three four", "five six seven eight", "one two five six"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(word_model.text_key(F.col("text")).alias("key"), "text")
    key = df.where(F.col("text") == texts[0]).first().key
    model = word_model.read_model(*word_model.train(df))
    _, (own, other) = word_model.word_perplexity(model, pa.array(texts[:1] * 2), np.array([key, 5]))
    assert own > other


def test_model_is_read_in_blocks_of_neighbouring_grams(spark):
    """So reading it takes little memory beside the model itself."""
    texts = [(i, " ".join(f"w{i * j % 97}" for j in range(1, 200))) for i in range(1, 60)]
    path, unknown = word_model.train(spark.createDataFrame(texts, "key long, text string"))
    model = word_model.read_model(path, unknown)
    blocks = [np.sort(pq.read_table(f, columns=["gram"])["gram"].to_numpy()) for f in Path(path).glob("*/*.parquet")]
    blocks.sort(key=lambda grams: grams[0])
    assert max(map(len, blocks)) < len(model.gram) / 20
    assert np.array_equal(np.concatenate(blocks), model.gram) and (np.diff(model.gram) > 0).all()
