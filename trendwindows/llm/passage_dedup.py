"""Removal of passages that occurred before, byte for byte.

Every byte inside a string of ``length`` bytes that also starts earlier in the corpus is
removed.  Sorting all suffixes would move many times the corpus, so the suffixes are
sampled by their content and sorted bucket by bucket:

1. Cover sample.  In each string of ``length`` bytes, the k-gram with the least hash is
   an anchor.  Equal strings choose the same one, so two equal strings always share an
   anchor at the same offset - what a difference cover gives for suffixes, from 3 % of
   the positions.
2. Buckets.  Anchors with the same k-gram form a bucket, which is sorted by the text
   around them: everything that a string with this anchor can hold.  All but the first of
   equal surroundings are repeats as a whole.
3. Ties.  Where a bucket has several surroundings, the strings in the first of each are
   compared among each other, bucket by bucket.

Anchors that repeat within a task's batch are resolved there, so a passage that a third
of all documents share crosses the network once for each batch.  Strings are compared
by pairs of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwindows.llm.storage import stored
from trendwindows.llm.textbytes import Texts, combine, mix, repeated, text_slices

GRAM = 32  # bytes of an anchor


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` values along the last axis, by doubling."""
    span = 1
    while span * 2 <= size:
        data = combine(data[..., :-span], data[..., span:])
        span *= 2
    if span < size:
        data = combine(data[..., : span - size], data[..., size - span :])
    return data


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Least or largest of each run of ``size`` values."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: span - size], values[size - span :]) if span < size else values


def padded(texts: Texts, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts as numbers from 1, each with ``pad`` zeros around it, and their starts."""
    n = len(texts.offsets) - 1
    starts = texts.offsets[:-1] + pad * np.arange(1, n + 1)
    out = np.zeros(len(texts.data) + pad * (n + 1), np.uint64)
    out[np.arange(len(texts.data)) + np.repeat(starts - texts.offsets[:-1], np.diff(texts.offsets))] = (
        texts.data.astype(np.uint64) + np.uint64(1)
    )
    return out, starts


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, position, hash of the k-gram and of its surroundings for each anchor."""
    buffer, starts = padded(texts, length)
    grams = window_hashes(buffer, GRAM)
    reach = length - GRAM  # an anchor's strings start up to so many bytes before it
    least = _extreme(grams, reach + 1, np.minimum)
    sizes = np.diff(texts.offsets)
    inside = np.zeros(len(buffer) + 1, np.int64)  # strings that lie within one document
    full = sizes >= length
    inside[starts[full]] += 1
    inside[(starts + sizes - length + 1)[full]] -= 1
    least[np.cumsum(inside)[: len(least)] == 0] = 0
    edge = np.zeros(reach, np.uint64)
    at = np.flatnonzero((_extreme(np.r_[edge, least, edge], reach + 1, np.maximum) == grams) & (grams != 0))
    around = window_hashes(buffer, reach + length)[at - reach]
    doc = np.searchsorted(starts, at, "right") - 1
    return doc, at - starts[doc], grams[at], around


def anchor_rows(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Rows (gram, around, id, at, later): ``later`` marks those whose surroundings stand
    earlier in the same batch; they are settled, and their ``gram`` only spreads them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(p.first, anchors(p, length)) for p in text_slices(batch.column(1))]
            if not parts:
                continue
            row = np.concatenate([first + a[0] for first, a in parts])
            at, gram, around = (np.concatenate([a[k] for _, a in parts]) for k in (1, 2, 3))
            ids = batch.column(0)
            rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1][row]
            order = np.lexsort((at, rank, around, gram))
            row, at, gram, around, rank = (x[order] for x in (row, at, gram, around, rank))
            same = (gram[1:] == gram[:-1]) & (around[1:] == around[:-1])
            run = np.cumsum(np.r_[True, ~same][: len(at)]) - 1
            first = np.flatnonzero(np.r_[True, ~same][: len(at)])
            later = (rank != rank[first][run]) | (at != at[first][run])  # equal keys are no earlier
            gram = np.where(later, mix(around + at.astype(np.uint64) + (rank.astype(np.uint64) << np.uint64(32))), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), ids.take(pa.array(row)),
                 pa.array(at.astype(np.int32)), pa.array(later)],
                names=["gram", "around", "id", "at", "later"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).where(F.octet_length(text) >= length).where(F.col(key).isNotNull()).mapInArrow(
        find, f"gram bigint, around bigint, id {kind}, at int, later boolean"
    )


def settle(rows: DataFrame) -> DataFrame:
    """Rows (id, at, gram): anchors whose strings all occurred before (``gram`` is null),
    and the first ones of surroundings that share their k-gram with others."""
    bucket = Window.partitionBy("gram")
    ordered = bucket.orderBy("around", "id", "at")
    first = F.first(F.struct("id", "at")).over(
        Window.partitionBy("gram", "around").orderBy("id", "at").rowsBetween(Window.unboundedPreceding, 0)
    )
    judged = rows.select(
        "*",
        (F.col("later") | (first != F.struct("id", "at"))).alias("repeat"),
        (F.lag("around").over(ordered).eqNullSafe(F.col("around"))).alias("same"),
        (F.min("around").over(bucket) != F.max("around").over(bucket)).alias("several"),
    )
    return judged.where("repeat or (several and not same)").select(
        "id", "at", F.when(~F.col("repeat"), F.col("gram")).alias("gram")
    )


def surroundings(joined: DataFrame, kind: str, length: int) -> DataFrame:
    """Rows (gram, id, at, bytes) for the anchors listed in ``open``; ``bytes`` are those
    around the anchor, cut at the document's ends."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, rows, places, found = [], [], [], []
            texts, open_anchors = batch.column(1), batch.column(2)
            for i in np.flatnonzero(open_anchors.is_valid().to_numpy(zero_copy_only=False)).tolist():
                raw = texts[i].as_py().encode()
                for anchor in open_anchors[i].as_py():
                    at = anchor["at"]
                    grams.append(anchor["gram"])
                    rows.append(i)
                    places.append(at)
                    found.append(raw[max(0, at - length + GRAM) : at + length])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(places, pa.int32()), pa.array(found, pa.binary())],
                names=["gram", "id", "at", "bytes"],
            )

    return joined.mapInArrow(cut, f"gram bigint, id {kind}, at int, bytes binary")


def repeats_in_buckets(table: pa.Table, length: int) -> pa.Table:
    """Spans (id, start, stop) of the strings that occur earlier in the same bucket.

    ``table`` has whole buckets of ``surroundings``.
    """
    reach = length - GRAM
    at = table["at"].to_numpy()
    sizes = np.asarray(pa.compute.binary_length(table["bytes"]))
    ids = table["id"].combine_chunks()
    rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    flat = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    lead = reach - np.minimum(at, reach)  # missing bytes before the anchor
    grid = np.zeros((len(at), reach + length), np.uint64)
    row = np.repeat(np.arange(len(at)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes - lead, sizes)
    grid[row, column] = flat
    strings = window_hashes(grid, length)
    strings = combine(np.broadcast_to(mix(table["gram"].to_numpy().view(np.uint64))[:, None], strings.shape), strings)
    offset = np.arange(reach + 1)
    valid = (offset >= lead[:, None]) & (offset + length <= (lead + sizes)[:, None])
    row, offset = np.nonzero(valid)
    key = strings[row, offset]
    again = repeated(key)
    row, offset, key = row[again], offset[again], key[again]
    start = at[row] - reach + offset
    order = np.lexsort((start, rank[row], key))
    row, start, key = row[order], start[order], key[order]
    new = np.r_[True, key[1:] != key[:-1]][: len(key)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    earlier = (rank[row] == rank[row[first]]) & (start == start[first])
    row, start = row[~earlier], start[~earlier]
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    # neighbouring strings of an anchor make one span
    head = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: len(row)]
    tail = np.r_[head[1:], True][: len(row)]
    return pa.table(
        {"id": ids.take(pa.array(row[head])), "start": pa.array(start[head].astype(np.int32)),
         "stop": pa.array((start[tail] + length).astype(np.int32))}
    )


def compare_buckets(rows: DataFrame, kind: str, length: int) -> DataFrame:
    """``repeats_in_buckets`` over all buckets, several at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # begins the bucket that the next batch may go on with
        for batch in batches:
            for lo in range(0, batch.num_rows, 20_000):
                part = batch.slice(lo, 20_000)
                grams = part.column(0).to_numpy()
                cut = int(np.searchsorted(grams, grams[-1]))
                if cut or (rest and rest[-1].column(0)[-1].as_py() != grams[0]):
                    whole = pa.Table.from_batches([*rest, part.slice(0, cut)])
                    yield from repeats_in_buckets(whole, length).to_batches()
                    rest = []
                rest.append(part.slice(cut))
        if rest:
            yield from repeats_in_buckets(pa.Table.from_batches(rest), length).to_batches()

    ordered = rows.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(compare, f"id {kind}, start int, stop int")


def without_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without the given spans, and how many runs were removed."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with the struct ``passages``: ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the remaining bytes (a cut may fall inside a character).

    "Earlier" means a smaller key, or an earlier start in the same document.  Of rows
    that share a key none is earlier than the other.  Null texts are empty; rows with a
    null key are left as they are.  A column named ``passages`` is replaced.
    """
    kind = docs.schema[key].dataType.simpleString()
    settled = stored(settle(anchor_rows(docs, key, text, length)), "anchors")

    # both joins below read the same exchange of texts
    dealt = docs.drop("passages").repartition(F.col(key))
    opened = settled.where("gram is not null").groupBy("id").agg(F.collect_list(F.struct("at", "gram")).alias("open"))
    joined = dealt.join(opened, dealt[key] == opened["id"], "left").select(dealt[key], dealt[text], "open")
    more = compare_buckets(surroundings(joined, kind, length), kind, length)
    start = F.greatest(F.col("at") - (length - GRAM), F.lit(0))
    whole = settled.where("gram is null").select("id", start.alias("start"), (F.col("at") + length).alias("stop"))
    spans = whole.union(more).groupBy("id").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops")
    )

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def remove(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for body, a, b in zip(texts, starts, stops):
            raw = (body.as_py() or "").encode()
            kept, runs = raw, 0
            if a.is_valid:
                ends = np.minimum(b.values.to_numpy(), len(raw))
                kept, runs = without_spans(raw, a.values.to_numpy(), ends)
            rows.append((len(raw), len(raw) - len(kept), runs, kept))
        columns = list(zip(*rows)) or [()] * 4
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_bytes", "n_removed", "n_spans", "kept"]
        )

    found = dealt.join(spans, dealt[key] == spans["id"], "left")
    passages = remove.asNondeterministic()(dealt[text], F.col("_starts"), F.col("_stops"))
    return found.select(*[dealt[c] for c in dealt.columns], passages.alias("passages"))


def whole_characters(kept: str):
    """Column with the text of some bytes, without characters that were cut into."""

    @F.arrow_udf("string")
    def decode(bodies: pa.Array) -> pa.Array:
        texts = [b if b is None else b.decode("utf-8", "ignore") for b in bodies.to_pylist()]
        return pa.array(texts, pa.string())

    return decode(F.col(kept))
