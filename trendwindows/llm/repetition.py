"""Quality rules on counts and repetition.

``text_statistics`` gives per text the counts that web-corpus rules use, and what a
word-level suffix array says about repetition.  Neighbours in the suffix array share
the longest prefixes, so the intervals of its longest-common-prefix (LCP) array are
the maximal repeated word sequences.  Their spans, first copies included, are united;
the share of words they cover and the longest of them are limited.

A text is judged alone, in the task that reads it: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwindows.llm.textbytes import (
    SPACE,
    SpanHasher,
    Texts,
    combine,
    mix,
    per_document,
    repeated,
    text_slices,
    words_of,
)

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
WINDOW_WORDS = 8

FIELDS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"
)
STATISTICS = "struct<" + ",".join(f"{name}:bigint" for name in FIELDS) + ">"


class Limits(NamedTuple):
    """When the repetition rule keeps a text.

    Repeats of fewer than ``min_words`` words (common phrases) do not count.
    """

    min_words: int = 4
    max_covered: float = 0.3  # share of the words inside repeats
    max_repeat: int = 200  # words in the longest repeat


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and each one's LCP with the one before it.

    Prefix doubling: ranks by the first 1, 2, 4, ... symbols until all differ.  The
    ranks of every round are kept and give the LCP by the same steps downwards.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    rounds, step = [], 1
    while True:
        rounds.append(rank)
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        key = key[order]
        sorted_rank = np.zeros(n, np.int64)
        np.cumsum(key[1:] != key[:-1], out=sorted_rank[1:])
        rank = np.empty(n, np.int64)
        rank[order] = sorted_rank
        if sorted_rank[-1] == n - 1:
            break
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(n, np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        ranks = rounds[k]
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[a[inside]] == ranks[b[inside]]
        length = same.astype(np.int64) << k
        a += length
        b += length
        lcp[1:] += length
    return order, lcp


def repeated_spans(symbols: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mask of the positions inside repeats of ``min_length`` or more symbols, with
    the start and length of every repeat that two neighbouring suffixes share."""
    n = len(symbols)
    if n < 2:
        return np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, lcp = suffix_array(symbols)
    at = np.flatnonzero(lcp >= min_length)
    starts, lengths = np.r_[order[at], order[at - 1]], np.r_[lcp[at], lcp[at]]
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0, starts, lengths


def window_keys(words_hash: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """A key for each window of ``size`` words (a power of two), by its first word.

    Equal keys mean equal windows of one document; windows that would leave
    their document are missing at the end of it, marked by a key of their own.
    """
    keys = combine(mix(doc.astype(np.uint64)), words_hash)
    span = 1
    while span < size and span < len(keys):
        keys = combine(keys[:-span], keys[span:])
        span *= 2
    if span < size:
        return np.zeros(0, np.uint64)
    return keys


def _slice_statistics(texts: Texts, min_words: int) -> dict[str, np.ndarray]:
    data, offsets = texts.data, texts.offsets
    n = len(offsets) - 1
    hasher = SpanHasher(data)
    words = words_of(texts, hasher=hasher)
    out = {"n_words": np.bincount(words.doc, minlength=n)}
    out["word_chars"] = per_document(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    out["n_symbols"] = per_document(SYMBOL[data], offsets)

    # lines that hold a word, without those first of their kind
    newline = np.flatnonzero(data == 10)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[newline + 1] = True
    start = np.flatnonzero(edge[:-1])
    doc = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.r_[newline, len(data)][np.searchsorted(newline, start)], offsets[doc + 1])
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop, doc = start[filled], stop[filled], doc[filled]
    key = combine(mix(doc.astype(np.uint64)), hasher(start, stop))
    first = np.unique(key, return_index=True)[1]
    out["n_dup_lines"] = np.bincount(doc, minlength=n) - np.bincount(doc[first], minlength=n)

    # words inside windows that occur again
    keys = window_keys(words.hash, words.doc, WINDOW_WORDS)
    twice = np.flatnonzero(repeated(keys))
    twice = twice[words.doc[twice] == words.doc[twice + WINDOW_WORDS - 1]] if len(twice) else twice
    m = len(words.doc)
    change = np.bincount(twice, minlength=m + 1) - np.bincount(twice + WINDOW_WORDS, minlength=m + 1)[: m + 1]
    out["n_repeat_words"] = np.bincount(words.doc[np.cumsum(change)[:m] > 0], minlength=n)

    # suffix array over the documents that repeat at least the shortest counted sequence
    short = 1 << (max(1, min_words).bit_length() - 1)
    again = np.flatnonzero(repeated(window_keys(words.hash, words.doc, short)))
    some = np.zeros(n, bool)
    some[words.doc[again]] = True
    chosen = some[words.doc]
    doc = words.doc[chosen]
    symbols = combine(mix(doc.astype(np.uint64)), words.hash[chosen])
    covered, starts, lengths = repeated_spans(symbols, min_words)
    out["covered_words"] = np.bincount(doc[covered], minlength=n)
    out["longest_repeat"] = np.zeros(n, np.int64)
    np.maximum.at(out["longest_repeat"], doc[starts], lengths)
    return out


def text_statistics(text: Column, min_words: int = Limits().min_words) -> Column:
    """Struct of counts of a text; zeros for null and empty texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 8-word windows that occur twice or more),
    ``covered_words`` and ``longest_repeat`` (from the suffix array).
    """

    @F.arrow_udf(STATISTICS)
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_slice_statistics(s, min_words) for s in text_slices(texts)]
            columns = [
                pa.array(np.concatenate([p[name] for p in parts]) if parts else np.zeros(0), pa.int64())
                for name in FIELDS
            ]
            yield pa.StructArray.from_arrays(columns, names=list(FIELDS))

    return statistics.asNondeterministic()(text)  # else a filter on it would run it again


def quality_rules(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the struct ``quality``: the statistics, ``base_failed``, ``kept``.

    The base rules fail texts of fewer than 20 words and texts with over 30 % of
    their words in repeated 8-word windows.  Others are kept if their repeats stay
    within ``limits``.  Null and empty texts fail.  A column of ``docs`` that is named
    ``quality`` already is replaced.
    """
    counted = docs.withColumn("quality", text_statistics(F.col(text), limits.min_words))
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    within = (q["covered_words"] <= limits.max_covered * q["n_words"]) & (
        q["longest_repeat"] <= limits.max_repeat
    )
    return counted.withColumn(
        "quality", q.withField("base_failed", failed).withField("kept", ~failed & within)
    )
