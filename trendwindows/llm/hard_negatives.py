"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

A score is the exact inner product of two vectors of whole numbers.  Many are computed at once
(Kronecker substitution): components are made non-negative by a bias, those of several rows are
put into separate bit fields of one wide integer, and a field is wide enough for a whole sum.  One
multiplication for each component of an anchor then adds to the scores of all rows in the integer,
and shifts take them out.

Whole numbers up to 2**53 are exact in doubles, so matrix products do the work wherever a
field fits; larger components take Python's integers, which have no limit.

Every task compares its rows, in blocks, with all anchors, which it reads in blocks from a stored
table, and keeps the few best rows of a block for each anchor.  Only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwindows.llm.storage import filesystem, stored
from trendwindows.operators.ranking import top_n
from trendwindows.session import fresh_path

ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1 << 15, 64
FIELDS_OF_LARGE = 16  # scores in one of Python's integers


def whole_vectors(lists: pa.Array, width: int, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of all components; vectors shorter than ``width`` go on with zeros."""
    length = np.diff(lists.offsets.to_numpy())
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    found = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), length)
    found[row, np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    return found


def scores(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Inner product of every anchor with every row, and a bound that no score reaches.

    Both are matrices of whole numbers in doubles; the products are exact, as int64 or, where
    those with a row's place would not fit, as Python integers.
    """
    n, width = rows.shape
    low, lower = (int(np.abs(x).max(initial=0)) for x in (anchors, rows))
    bits = (4 * width * low * lower + 1).bit_length()
    large = bits > 46
    fields = FIELDS_OF_LARGE if large else 53 // bits
    padded = np.zeros((-(-n // fields) * fields, width))
    padded[:n] = rows
    if large:
        anchors, padded = (np.frompyfunc(int, 1, 1)(x) for x in (anchors, padded))
    packed = sum((padded[k::fields] + lower) * 2 ** (bits * k) for k in range(fields))
    sums = (anchors + low) @ packed.T
    sums = sums if large else sums.astype(np.int64)
    parts = [(sums >> bits * k) & ((1 << bits) - 1) for k in range(fields)]
    found = np.stack(parts, axis=-1).reshape(len(anchors), -1)[:, :n]
    bias = lower * anchors.sum(axis=1, keepdims=True) + low * padded[:n].sum(axis=1) + width * low * lower
    return found - (bias if large else bias.astype(np.int64)), 1 << bits


class Block:
    """Some rows in the order of their ids, ready to be ranked for anchors."""

    def __init__(self, rows: pa.Table, scale: float, width: int):
        rows = rows.sort_by("id").combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = whole_vectors(rows["vector"].combine_chunks(), width, scale)

    def ranked(self, anchors: np.ndarray, fits) -> np.ndarray:
        """For each anchor, sorted keys of the rows: higher scores, then smaller ids, come last.

        Rows that do not fit get the key ``self.lowest``, below all others.
        """
        found, bound = scores(anchors, self.vectors)
        n = len(self.ids)
        self.lowest = -bound * n
        keys = found * n + np.arange(n - 1, -1, -1)
        keys[~fits] = self.lowest
        keys.sort(axis=1)
        return keys

    def best(self, keys: np.ndarray, n: int, most: int | None = None) -> list[tuple[int, int]]:
        """The first ``n`` rows of one anchor's ``keys``, as id and score, of scores up to ``most``."""
        size = len(self.ids)
        end = size if most is None else int(np.searchsorted(keys, (most + 1) * size))
        taken = [int(k) for k in keys[max(0, end - n) : end][::-1] if k > self.lowest]
        return [(int(self.ids[size - 1 - k % size]), k // size) for k in taken]


def _compared(rows: DataFrame, anchors: DataFrame, scale: float, width: int, compare, schema: str) -> DataFrame:
    """``compare(block, anchors, vectors)`` for every block of rows with every block of anchors."""
    path = fresh_path(rows.sparkSession, "anchors")
    anchors.write.parquet(path)
    names = [field.split()[0] for field in schema.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        waiting, n = [], 0
        for batch in batches:
            waiting, n = [*waiting, batch], n + batch.num_rows
            if n >= ROWS_AT_ONCE:
                yield Block(pa.Table.from_batches(waiting), scale, width)
                waiting, n = [], 0
        if n:
            yield Block(pa.Table.from_batches(waiting), scale, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = filesystem(path)
        stored_anchors = ds.dataset(folder, filesystem=files, format="parquet")
        for block in blocks(batches):
            for some in stored_anchors.to_batches(batch_size=ANCHORS_AT_ONCE):
                if some.num_rows:
                    found = compare(block, some, whole_vectors(some.column("vector"), width, scale))
                    columns = list(zip(*found)) or [()] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return rows.select("id", "label", "vector").mapInArrow(search, schema)


def hard_negatives(
    rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: float = 256, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives.

    ``anchors`` is a condition on ``rows``.  Components become ``floor(scale * x)``.  An anchor's
    positives are the ``n_positives`` rows of its label with the highest scores, the anchor
    left out; a negative has a score of ``least_percent`` to 100 percent of the positive's.  Equal
    scores are in the order of the key.  Output: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without a key, a label or a vector, or with a component that is null or not finite,
    take no part.  Of rows with one key, the one with the smallest label, then vector, counts.
    A shorter vector goes on with zeros.  Scores must fit into 64 bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), anchors.alias("anchor"),
        F.struct(F.col(label).alias("label"), F.col(vector).alias("vector")).alias("row"))
    single = valid.repartition(parts, "id").groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
    rows = stored(single.select("id", "anchor", "row.*"), "vectors")
    chosen = rows.where("anchor").select("id", "label", "vector")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def positives(block: Block, some: pa.RecordBatch, vectors: np.ndarray) -> list[tuple]:
        ids, labels = (some.column(c).to_numpy()[:, None] for c in ("id", "label"))
        keys = block.ranked(vectors, (labels == block.labels) & (ids != block.ids))
        return [(a, *row) for a, ranked in zip(ids[:, 0].tolist(), keys) for row in block.best(ranked, n_positives)]

    def negatives(block: Block, some: pa.RecordBatch, vectors: np.ndarray) -> list[tuple]:
        keys = block.ranked(vectors, some.column("label").to_numpy()[:, None] != block.labels)
        return [
            (anchor["id"], p["id"], p["score"], *row)
            for anchor, ranked in zip(some.select(["id", "positives"]).to_pylist(), keys) for p in anchor["positives"]
            for row in block.best(ranked, n_negatives, p["score"]) if 100 * row[1] >= least_percent * p["score"]
        ]

    found = _compared(rows, chosen, scale, width, positives, "anchor_id long, id long, score long")
    best = top_n(found, ["anchor_id"], "score", "id", n_positives)
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _compared(
        rows, chosen.join(lists, "id"), scale, width, negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = top_n(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", n_negatives, rank="rank")
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
