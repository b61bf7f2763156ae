"""Lines that many documents share: menus, licences, footers.

1. Every task counts, for the lines of its texts, in how many documents they occur, and sends
   128-bit hashes with counts, so a line that stands in a third of all documents is one row for
   each task.  Spark adds them up.
2. The hashes of common lines are cut into shards of bounded size.  Each shard is stored as a
   minimal perfect hash with an array of fingerprints and one of counts, about 12 bytes a line.
3. Texts are read once more, and each line is looked up in the arrays.  Neither lines nor texts
   are joined or shuffled.

A line is compared by its key: without white space at both ends, A-Z in lower case.  Lines in
fewer documents than the index was built for are not stored; a fingerprint of 64 bits tells them
from those that are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwindows.llm.perfect_hash import PerfectHash
from trendwindows.llm.storage import filesystem, stored
from trendwindows.session import fresh_path

BLANKS = b" \t\n\v\f\r"
LINES_PER_SHARD = 1 << 17
COUNTED_LINES = 1 << 20  # distinct lines that a task gathers before it sends their counts
OPEN_SHARDS = 64  # that a worker process keeps in memory, about 1.5 MB each
SHARD = "shard int, words binary, level_words binary, fingerprints binary, counts binary"


def lines_of(text: bytes | None) -> list[bytes]:
    """The lines of a text; a null or empty one is one empty line."""
    return (text or b"").split(b"\n")


def line_hashes(lines: list[bytes], min_chars: int) -> list[bytes]:
    """Hash of each line's key; empty for keys of fewer than ``min_chars`` characters."""
    keys = [line.strip(BLANKS).lower() for line in lines]
    return [xxhash.xxh3_128_digest(k) if k and len(k.decode()) >= min_chars else b"" for k in keys]


def _numbers(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def line_counts(docs: DataFrame, text: str = "text", min_chars: int = 1) -> DataFrame:
    """In how many rows of ``docs`` each line occurs: ``low``, ``high`` (its hash), ``n_docs``.

    Repeated rows count as documents of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            hashes = _numbers(list(found)).view(np.int64)
            columns = [hashes[:, 0], hashes[:, 1], np.fromiter(found.values(), np.int64, len(found))]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["low", "high", "n_docs"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                found.update(set(line_hashes(lines_of(value.as_py()), min_chars)) - {b""})
                if len(found) >= COUNTED_LINES:
                    yield sent()
                    found.clear()
        yield sent()

    counted = docs.select(text).mapInArrow(count, "low long, high long, n_docs long")
    return counted.groupBy("low", "high").agg(F.sum("n_docs").alias("n_docs"))


def build_line_index(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1) -> LineIndex:
    """Index of the lines that stand in ``min_docs`` or more rows of ``docs``."""
    spark = docs.sparkSession
    common = stored(line_counts(docs, text, min_chars).where(F.col("n_docs") >= min_docs), "line-counts")
    shards = -(-common.count() // LINES_PER_SHARD)
    path = fresh_path(spark, "line-index")

    def build(group: pa.Table) -> pa.Table:
        keys = np.stack([group[c].to_numpy().view(np.uint64) for c in ("low", "high")], axis=1)
        numbers = PerfectHash.of(keys)
        order = np.argsort(numbers(keys))
        counts = np.minimum(group["n_docs"].to_numpy(), 2**32 - 1).astype(np.uint32)
        arrays = numbers.words, numbers.level_words, keys[order, 1], counts[order]
        row = [group["shard"][0].as_py(), *[a.tobytes() for a in arrays]]
        names = ["shard", "words", "level_words", "fingerprints", "counts"]
        return pa.table([pa.array([v], pa.int32() if n == "shard" else pa.binary()) for n, v in zip(names, row)], names=names)

    if shards:
        cut = common.withColumn("shard", F.pmod("low", F.lit(shards)).cast("int"))
        cut.groupBy("shard").applyInArrow(build, SHARD).write.partitionBy("shard").parquet(path)
    return LineIndex(path, shards, min_chars)


@lru_cache(maxsize=OPEN_SHARDS)
def _shard(path: str, number: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    files, folder = filesystem(f"{path}/shard={number}")
    row = pq.read_table(folder, filesystem=files, partitioning=None).to_pylist()[0]
    bits = PerfectHash(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["level_words"], np.int64))
    return bits, np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["counts"], np.uint32)


class LineIndex:
    """Document counts of common lines, in a folder that all machines share.

    Counts stop at 2**32 - 1.
    """

    def __init__(self, path: str, shards: int, min_chars: int):
        self.path, self.shards, self.min_chars = path, shards, min_chars

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents the lines of some hashes stand; 0 if they are not stored."""
        found = np.zeros(len(hashes), np.int64)
        if not self.shards or not len(hashes):
            return found
        shard = hashes[:, 0].view(np.int64) % self.shards
        order = np.argsort(shard, kind="stable")
        numbers, starts = np.unique(shard[order], return_index=True)
        for number, rows in zip(numbers.tolist(), np.split(order, starts[1:])):
            try:
                places, fingerprints, counts = _shard(self.path, number)
            except FileNotFoundError:  # no common line has such a hash
                continue
            at = places(hashes[rows])
            same = (at >= 0) & (fingerprints[at] == hashes[rows, 1])
            found[rows[same]] = counts[at[same]]
        return found


def without_common_lines(index: LineIndex, min_docs: int = 10):
    """Function of a text column: drops the lines that stand in ``min_docs`` or more documents.

    ``min_docs`` is at least that of the index.  Gives ``n_lines`` (before), ``n_dropped`` and
    ``kept``, the other lines joined by line feeds.  A null text is empty.
    """

    @F.arrow_udf("n_lines bigint, n_dropped bigint, kept string")
    def drop(texts: pa.Array) -> pa.Array:
        lines = [lines_of(t.as_py()) for t in texts.cast(pa.large_binary())]
        hashes = [h for each in lines for h in line_hashes(each, index.min_chars)]
        hashed = np.fromiter(map(bool, hashes), bool, len(hashes))
        dropped = np.zeros(len(hashes), bool)
        dropped[hashed] = index.counts(_numbers(hashes)) >= min_docs
        n_dropped, kept, first = [], [], 0
        for each in lines:
            gone = dropped[first : first + len(each)]
            first += len(each)
            n_dropped.append(int(gone.sum()))
            kept.append(b"\n".join(x for x, g in zip(each, gone) if not g) if n_dropped[-1] else b"\n".join(each))
        columns = [pa.array([len(x) for x in lines], pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(
            [*columns, pa.array(kept, pa.binary()).cast(pa.string())], names=["n_lines", "n_dropped", "kept"])

    return drop.asNondeterministic()  # so that Spark computes it once, not for every field
