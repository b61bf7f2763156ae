"""Readers for the stored feeds, always with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendwindows import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet table at ``path`` with an explicit schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def behavior_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour records: user_id, item_id, category_id, behavior, ts_s."""
    return read_table(spark, table_path(tables_dir, "user_behavior"), schemas.BEHAVIOR)


def behavior_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw behaviour CSV lines with file_name and 1-based line_no."""
    return read_table(spark, table_path(tables_dir, "behavior_lines"), schemas.BEHAVIOR_LINE)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received text lines: line_id, conn_id, arrival_time, line."""
    return read_table(spark, table_path(tables_dir, "text_lines"), schemas.TEXT_LINE)


def text_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text chunks per connection: chunk_id, conn_id, arrival_time, payload."""
    return read_table(spark, table_path(tables_dir, "text_chunks"), schemas.TEXT_CHUNK)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """A parquet table read as a stream.

    A table stored as a folder of part files is watched directly; a table
    stored as a single file is streamed through its folder with a glob on its
    name, since the file source only watches folders.
    """
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
