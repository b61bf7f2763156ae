"""Packing of token sequences by cutting-stock column generation.

A document is cut into pieces of the sequence length and a rest.  Lengths fall into at
most ``CLASSES`` classes, so the histogram of a corpus is a small cutting-stock problem:
fill as few sequences as possible, each by a pattern of classes.  A linear program over
patterns gives prices for the classes, a knapsack program finds the pattern that these
prices make most worthwhile, and it joins the linear program until none is left.
Rounded down, the patterns are repeated as often as the program says; the few pieces
left over go where they fit best.  Spark ranks the pieces of each class and gives the
k-th piece the k-th place for it.

Only the histogram and the patterns pass through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwindows.llm.encoding import text_encoder
from trendwindows.llm.storage import stored

CLASSES = 256


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` with items of the given sizes."""
    by_size = np.full(capacity + 1, -1.0)
    by_size[sizes] = prices
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1] + by_size[1 : room + 1]
        size = int(values.argmax()) + 1
        if values[size - 1] > best[room - 1]:
            best[room], taken[room] = values[size - 1], size
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(capacity + 1, int), capacity
    while room:
        if taken[room]:
            counts[taken[room]] += 1
            room -= taken[room]
        else:
            room -= 1
    return float(best[capacity]), counts[sizes]


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column for each) and how often each is used, in fractions.

    Simplex steps on the linear program; the start fills each sequence with one size.
    """
    m = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    wanted = demand * (1 + 1e-7 * np.arange(1, m + 1) / m)  # breaks ties between steps
    used = inverse @ wanted
    for _ in range(40 * m + 100):
        value, pattern = best_pattern(inverse.sum(0), sizes, capacity)
        if value <= 1 + 1e-9:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        used = used - step * ratio[out]
        used[out] = ratio[out]
    return columns.astype(int), np.maximum(used, 0)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (number of sequences, {size: pieces in each}) that place every piece."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes])
    columns, used = fill_patterns(sizes, left.astype(float), capacity)
    plan = []
    for j in range(len(sizes)):
        pattern = columns[:, j]
        times = int(used[j] + 1e-6)
        if pattern.any():
            times = min(times, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times:
            plan.append((times, {int(s): int(n) for s, n in zip(sizes, pattern) if n}))
            left = left - times * pattern
    while left.any():  # what rounding left over: largest first, each time as full as possible
        room, pattern = capacity, np.zeros(len(sizes), int)
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((times, {int(s): int(n) for s, n in zip(sizes, pattern) if n}))
        left = left - times * pattern
    return plan


class Place(NamedTuple):
    """Where the pieces of a class with ranks from ``first_rank`` go."""

    size_class: int
    first_rank: int
    next_rank: int
    each: int  # pieces of the class in a sequence
    first_sequence: int


def places(plan: list[tuple[int, dict[int, int]]]) -> list[Place]:
    found, ranks, sequence = [], {}, 0
    for times, pattern in plan:
        for size, each in pattern.items():
            rank = ranks.get(size, 0)
            ranks[size] = rank + times * each
            found.append(Place(size, rank, ranks[size], each, sequence))
        sequence += times
    return found


def pack(pieces: DataFrame, length: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``length``.

    ``pieces`` has a column ``length`` (1 to ``length``) and any others, which are kept;
    ``order`` names columns that tell pieces apart.  It is read several times, so it
    should be a stored table.  Every sequence is filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    width = -(-length // CLASSES)
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / width).cast("int"))
    # rank in two steps, since one length may hold a third of all pieces
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = sized.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = sized.groupBy("_class", "_part").count()
    before = Window.partitionBy("_class").orderBy("_part")
    starts = counts.select("_class", "_part", (F.sum("count").over(before) - F.col("count")).alias("_from"))
    inside = F.row_number().over(Window.partitionBy("_class", "_part").orderBy(*order)) - 1
    ranked = sized.withColumn("_in", inside).join(starts, ["_class", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_from") + F.col("_in"))

    histogram = {r["_class"]: r["n"] for r in counts.groupBy("_class").agg(F.sum("count").alias("n")).collect()}
    plan = places(plan_sequences(histogram, length // width))
    table = spark.createDataFrame(plan, "_class int, _first bigint, _next bigint, _each bigint, _sequence bigint")
    placed = ranked.join(  # a few places for each class
        F.broadcast(table), ["_class"]
    ).where("_rank >= _first and _rank < _next")
    at = F.col("_rank") - F.col("_first")
    placed = placed.withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return placed.select(*pieces.columns, "sequence_id", "offset")


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    length: int,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Documents as pieces of at most ``length`` ids, each document ending in ``end_id``.

    Columns: the key, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens`` and, if asked for, ``ids``.  A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        for batch in batches:
            done = 0
            for found in encoder(batch.column(1)):
                n = len(found.offsets) - 1
                ids = np.insert(found.values, found.offsets[1:], end_id)
                offsets = found.offsets + np.arange(n + 1)
                tokens = np.diff(offsets)
                each = -(-tokens // length)
                doc = np.repeat(np.arange(n), each)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)) * length
                size = np.minimum(tokens[doc] - start, length)
                at = offsets[doc] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())]
                columns = [batch.column(0).take(pa.array(doc + done)), *map(pa.array, (start, size))]
                columns += [pa.array(crc, pa.int64()), pa.array(tokens[doc])]
                if with_ids:
                    ends = pa.array(np.r_[at, len(ids)], pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)
                done += n

    names = [key, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select(key, text).mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """The pieces of ``token_pieces`` with their places in sequences of ``length`` ids."""
    pieces = token_pieces(docs, tokenizer_json, end_id, length, key, text, with_ids)
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    placed = pack(pieces.drop("ids"), length, [key, "start", "_piece"])
    if with_ids:  # the ids move once, when their places are known
        placed = placed.join(pieces.select("_piece", "ids"), "_piece")
    return placed.drop("_piece")
