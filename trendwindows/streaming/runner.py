"""Running continuous jobs over stored tables to completion, exactly once.

A job reads its source as a stream, keeps progress and state in a checkpoint
folder, and writes to a sink that tolerates replays:

* append jobs use the parquet file sink, whose commit log makes each batch's
  files visible exactly once;
* update jobs append each micro-batch's changed rows to its own
  ``batch_id=N`` folder; a batch replayed after a restart carries the same
  rows again, and the current value of a key is its row from the highest
  batch, so repeats change nothing and nothing stored is ever deleted.

``trigger(availableNow=True)`` processes everything available, then stops; the
same job restarted on the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.session import fresh_path


def job_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh (output, checkpoint) folders for one run of job ``name``."""
    base = fresh_path(spark, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint"


def run_append(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run an append-mode job until the available input is consumed.

    Returns all rows written to ``out`` so far, by earlier runs on the checkpoint too.
    """
    query = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(out)


def run_batches(stream: DataFrame, write_batch, checkpoint: str, mode: str = "update"):
    """Run a job whose micro-batches go to ``write_batch(df, batch_id)``."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def batch_log_writer(out: str):
    """A ``foreachBatch`` function appending each batch to its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(f"{out}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current row per key of a batch log: the one from the highest batch."""
    log = spark.read.parquet(out)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v")
    )
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values]).select(*columns)
