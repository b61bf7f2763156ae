"""How far the wording of each source of a language is from the other sources and the whole.

For a language, the terms in at least ``min_docs`` of its documents are kept.  A group (a source
of the language, or all of it) gives a kept term the smoothed share ``p = 1 + floor(10**9 *
(count + 1) / (N + V))``, with N the group's occurrences of all V kept terms.  Two groups diverge
by the sum over terms of ``floor((p - q)**2 / q)``, all in whole numbers.

1. Blocks.  A task reads texts until a block is full, counts the terms of the block in arrays
   and sends the postings (term, source, occurrences, documents) as one run in term order.
2. Runs are cut into shards by the hash of language and term.  Spark's sort merges the runs of
   a shard, spilled ones included, through a heap, and equal terms are added up as they pass.
3. Most terms are missing in most sources, and a term that two sources lack always adds the
   same.  So each pair starts from V times that value.  Terms with equal counts in one source are
   corrected together; terms that both sources have are corrected while the merged terms stream by.

The result has a row for each pair of sources of a language, so tables of one row for each group
are far smaller than it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwindows.llm.storage import stored
from trendwindows.llm.textbytes import LOWER, text_slices
from trendwindows.operators.ranking import top_n

BLOCK_BYTES = 12 << 20
PART_ROWS, BLOCK_PARTS = 256, 256  # a block has 65,536 documents at most
PAIRS_AT_ONCE = 1 << 20
RUN = "lang string, term string, source string, n long, n_docs long"

_IN_TERM = np.zeros(256, bool)  # letters, and all bytes of characters beyond ASCII
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of some texts, given as bytes and their bounds, and each term's text."""
    inside = _IN_TERM[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:-1]
    start = np.flatnonzero(begins)
    letters = LOWER[data[inside]]
    bounds = np.append(np.cumsum(inside)[start] - 1, len(letters))
    terms = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)])
    return terms, np.searchsorted(offsets, start, "right") - 1


def _run(block: pa.Table) -> list[pa.RecordBatch]:
    """Postings of one block of documents, in the order of language and term."""
    block = block.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    lang, source = (block[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    lang_of, source_of = (c.indices.to_numpy().astype(np.int64) for c in (lang, source))
    texts = next(text_slices(block["text"], size=1 << 62))
    terms, doc = terms_of(texts.data, texts.offsets)

    coded = terms.dictionary_encode()
    names = coded.dictionary.take(in_order := pc.sort_indices(coded.dictionary))
    rank = np.empty(len(names), np.int64)
    rank[in_order.to_numpy()] = np.arange(len(names))
    # one sort by language, term, source and document: documents are in the order of their source
    found = np.sort((lang_of[doc] * len(names) + rank[coded.indices.to_numpy()]) * len(block) + doc)
    term, doc = np.divmod(found, len(block))
    next_doc = np.ones(len(found), bool)
    next_doc[1:] = found[1:] != found[:-1]
    next_posting = next_doc.copy()
    next_posting[1:] &= (term[1:] != term[:-1]) | (source_of[doc[1:]] != source_of[doc[:-1]])
    first = np.flatnonzero(next_posting)
    n_docs = np.diff(np.append(np.cumsum(next_doc)[first], next_doc.sum() + 1))
    run = pa.table({
        "lang": lang.dictionary.take(pa.array(lang_of[doc[first]])),
        "term": names.take(pa.array(term[first] % max(len(names), 1))).cast(pa.large_string()).cast(pa.string()),
        "source": source.dictionary.take(pa.array(source_of[doc[first]])),
        "n": np.diff(np.append(first, len(found))), "n_docs": n_docs,
    })
    return run.to_batches(max_chunksize=1 << 16)


def term_runs(docs: DataFrame) -> DataFrame:
    """Postings of ``docs`` (text, lang, source without nulls), a sorted run for each block."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(first, PART_ROWS)
                block.append(part)
                size += part.column("text").nbytes
                if size >= BLOCK_BYTES or len(block) >= BLOCK_PARTS:
                    yield from _run(pa.Table.from_batches(block))
                    block, size = [], 0
        if block:
            yield from _run(pa.Table.from_batches(block))

    return docs.select("text", "lang", "source").mapInArrow(index, RUN)


def _postings(rows: pa.Table) -> pa.Table:
    """Sorted postings with those of one language, term and source added up."""
    fresh = np.ones(len(rows), bool)
    if len(rows) > 1:
        same = [pc.equal(rows[c].slice(1), rows[c].slice(0, len(rows) - 1)) for c in ("lang", "term", "source")]
        fresh[1:] = ~np.logical_and.reduce([x.to_numpy() for x in same])
    first = np.flatnonzero(fresh)
    sums = {c: np.add.reduceat(rows[c].to_numpy(), first) for c in ("n", "n_docs")}
    found = rows.select(["lang", "term", "source"]).take(pa.array(first))
    return found.append_column("n", pa.array(sums["n"])).append_column("n_docs", pa.array(sums["n_docs"]))


def _term_starts(postings: pa.Table) -> np.ndarray:
    fresh = np.ones(len(postings), bool)
    if len(postings) > 1:
        same = [pc.equal(postings[c].slice(1), postings[c].slice(0, len(postings) - 1)) for c in ("lang", "term")]
        fresh[1:] = ~(same[0].to_numpy() & same[1].to_numpy())
    return np.flatnonzero(fresh)


def kept_terms(runs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Merge ``runs`` into one row for each term in ``min_docs`` or more documents of its language.

    Output: ``lang``, ``term``, ``sources`` and ``counts`` (occurrences in each).
    """

    def rows_of(postings: pa.Table) -> pa.RecordBatch:
        first = _term_starts(postings)
        often = np.add.reduceat(postings["n_docs"].to_numpy(), first) >= min_docs
        length = np.diff(np.append(first, len(postings)))
        kept = postings.filter(pa.array(np.repeat(often, length))).combine_chunks()
        ends = pa.array(np.append(0, np.cumsum(length[often])).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(kept[c].to_pandas(), t))
                 for c, t in (("source", pa.string()), ("n", pa.int64()))]
        names = [postings[c].combine_chunks().take(pa.array(first[often])) for c in ("lang", "term")]
        return pa.RecordBatch.from_arrays([*names, *lists], names=["lang", "term", "sources", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_term = None  # the last term may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            postings = _postings(pa.concat_tables([open_term, rows]) if open_term else rows)
            last = int(_term_starts(postings)[-1])
            open_term = postings.slice(last)
            if last:
                yield rows_of(postings.slice(0, last))
        if open_term:
            yield rows_of(open_term)

    ordered = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return ordered.mapInArrow(merge, "lang string, term string, sources array<string>, counts array<long>")


def _share(n: str, size: str) -> Column:
    """Smoothed share of a term with ``n`` of a group's ``size`` occurrences, in parts of 10**9."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(20)) * 1000000000) div greatest({size} + n_terms, 1)")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms add to the pairs of sources that both have them, beyond what each adds alone."""
    for batch in batches:
        lists = batch.column("postings")
        length = np.diff(lists.offsets.to_numpy())
        postings = lists.flatten()
        source, p, rare = (postings.field(i) for i in range(3))
        source = source.dictionary_encode()
        lang = batch.column("lang").dictionary_encode()
        p, rare, n_sources = p.to_numpy(), rare.to_numpy(), len(source.dictionary)
        group = np.repeat(lang.indices.to_numpy().astype(np.int64), length) * n_sources + source.indices.to_numpy()
        partners = np.repeat(length, length).astype(np.int64)  # of each posting, itself included
        begin = np.repeat(np.cumsum(length) - length, length)
        upto = np.cumsum(partners)
        lo = 0
        while lo < len(p):
            hi = max(lo + 1, int(np.searchsorted(upto, upto[lo] + PAIRS_AT_ONCE)))
            n = partners[lo:hi]
            a = np.repeat(np.arange(lo, hi), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n - begin[lo:hi], n)
            a, b = a[a != b], b[a != b]
            lo = hi
            if not len(a):
                continue
            apart = lambda x, y: (x - y) ** 2 // y
            value = apart(p[a], p[b]) - apart(p[a], rare[b]) - apart(rare[a], p[b]) + apart(rare[a], rare[b])
            pair = group[a] * n_sources + group[b] % n_sources
            order = np.argsort(pair, kind="stable")
            first = np.flatnonzero(np.diff(pair[order], prepend=-1))
            keys = pair[order][first]
            take = lambda names, at: names.dictionary.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [take(lang, keys // n_sources**2), take(source, keys // n_sources % n_sources),
                 take(source, keys % n_sources), pa.array(np.add.reduceat(value[order], first))],
                names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked divergences of every source: ``lang, source, part, item, value, rank``.

    Part ``pair``: from each other source of the language.  Part ``term``: the up to
    ``top_terms`` terms that a source uses more than its language does, and how far.  Higher
    values come first, equal ones in the order of ``item``.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls stand for empty strings, repeated rows
    count each, and other columns are ignored.  Terms are runs of letters A-Z (in lower case)
    and characters beyond ASCII.  Sources without terms are compared too.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(kept_terms(term_runs(docs), min_docs), "kept-terms")
    counts = terms.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("in_lang"),
                          F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    counts = counts.select("lang", "term", "in_lang", F.col("x.sources").alias("source"), F.col("x.counts").alias("n"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum(F.aggregate(
        "counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0).withColumn("rare", _share("0", "size")), "sources")

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "rare", _share("n", "size").alias("p"), _share("in_lang", "lang_size").alias("q"))
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))
    part = lambda name, rows: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    by_term = part("term", top_n(typical, ["lang", "source"], "value", "item", top_terms, rank="rank"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("rare").alias("rare_there"))
    pairs = groups.join(others, "lang").where("source != item")
    missing = pairs.select("lang", "source", "item", F.expr(f"n_terms * {_apart('rare', 'rare_there')}").alias("value"))
    equal = shares.groupBy("lang", "source", "p", "rare").agg(F.count("*").alias("n"))
    there, here = (f"n * ({_apart(*x)} - {_apart(*y)})" for x, y in (
        (("p", "rare_there"), ("rare", "rare_there")), (("rare_there", "p"), ("rare_there", "rare"))))
    alone = equal.join(others, "lang").where("source != item").select("lang", F.expr(
        f"inline(array(struct(source, item, {there} as value), struct(item as source, source as item, {here} as value)))"))
    posting = F.struct("source", "p", "rare")
    shared = shares.groupBy("lang", "term").agg(F.collect_list(posting).alias("postings")).mapInArrow(
        _shared_terms, "lang string, source string, item string, value long")
    total = missing.union(alone).union(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_pair = part("pair", top_n(total, ["lang", "source"], "value", "item", 2**31 - 1, rank="rank"))
    return by_pair.union(by_term)
