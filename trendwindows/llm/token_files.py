"""Token ids of a corpus as sorted ORC files.

Documents are range-sorted by id, encoded where they land and written in that order.
ORC keeps the ids as run-length-encoded integers in stripes that are read in parallel;
its row indexes and a Bloom filter on the document ids let a reader skip stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwindows.llm.encoding import text_encoder


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of every document of ``docs``, each followed by ``end_id``.

    Columns: the key, ``shard`` and ``shard_start`` (where the document begins in its
    shard; shards are numbered in key order) and ``ids``.  A null text is empty and
    so has the end id only.  Null keys come first; repeated rows are all written.
    Other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, total = text_encoder(tokenizer_json, slice_bytes=4 << 20), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for found in encoder(batch.column(1)):
                n = len(found.offsets) - 1
                ends = found.offsets[1:]
                ids = np.insert(found.values, ends, end_id).view(np.int32)
                offsets = found.offsets + np.arange(n + 1)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                keys = batch.column(0).slice(done, n)
                starts = pa.array(total + offsets[:-1])
                shards = pa.array(np.full(n, shard, np.int32))
                yield pa.RecordBatch.from_arrays([keys, shards, starts, lists], names=names)
                done, total = done + n, total + len(ids)

    names = [key, "shard", "shard_start", "ids"]
    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    encoded = ordered.mapInArrow(encode, f"`{key}` {kind}, shard int, shard_start bigint, ids array<int>")
    (
        encoded.write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", key)
        .option("orc.create.index", "true")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with ``start``: how many ids the whole corpus has before a document."""
    rows = spark.read.orc(path)
    shards = rows.groupBy("shard").agg(F.max(F.col("shard_start") + F.size("ids")).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_offset"))
    joined = rows.join(F.broadcast(offsets), "shard")  # as many rows as written partitions
    return joined.withColumn("start", F.col("shard_offset") + F.col("shard_start")).drop("shard_offset")


def with_checksums(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_tokens`` and ``ids_crc32``, of the ids as little-endian 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(lists: pa.Array) -> pa.Array:
        ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return rows.withColumn("n_tokens", F.size("ids").cast("bigint")).withColumn("ids_crc32", checksum("ids"))
