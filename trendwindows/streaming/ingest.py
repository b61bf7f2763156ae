"""Continuous ingest of arriving behaviour CSV files into the typed table.

The file source records in its checkpoint which files each micro-batch took,
so every file is processed in exactly one batch, also across restarts.  Each
batch parses its files' lines, appends valid rows to the table partitioned by
``event_date`` and invalid lines to the quarantine table, skipping
(file_name, line_no) keys stored before the job was started: a batch replayed after a
crash adds nothing twice.  Batches of one run have no file in common, so they are not compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendwindows.plans.ingest import ingested_rows, line_loader
from trendwindows.sources.csvfiles import number_lines, raw_lines, root_path
from trendwindows.streaming.runner import run_batches


def ingest_files_stream(spark: SparkSession, source_dir: str, table_path: str,
                        quarantine_path: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Ingest all files under ``source_dir`` that are not yet ingested; returns the table."""
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    lines = raw_lines(spark, source_dir, stream=True, **options)
    root = root_path(spark, source_dir)
    load = line_loader(spark, table_path, quarantine_path)
    run_batches(lines, lambda batch, _: load(number_lines(batch, root)), checkpoint, mode="append")
    return ingested_rows(spark, table_path)
