"""Divergence of sources against brute force.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trendwindows.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in counts if g == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        apart = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:limit]
                found |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("block_bytes, pairs", [(24 << 20, 1 << 20), (40, 3)])
def test_equals_brute_force(spark, monkeypatch, block_bytes, pairs):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(divergence, "PART_ROWS", 7 if pairs == 3 else 256)
    monkeypatch.setattr(divergence, "PAIRS_AT_ONCE", pairs)
    rng = random.Random(6)
    words = "The the river Öl öl ÉTÉ don't a_b x1y 水 ~ ... moon Sun sun tree".split() + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "fr"]), rng.choice("abcd")) for _ in range(90)]
    rows += [(None, "en", "silent"), ("", None, None), ("alone", "xx", "one"), ("else", "xx", "two"), ("the " * 500, "en", None)]
    rows += [("same row", "en", "a")] * 4
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n long").repartition(5)
    got = divergence.source_divergence(docs, top_terms=6).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows, 3, 6)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
