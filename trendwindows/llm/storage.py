"""Files and tables in the folder that all machines of a cluster share.

Intermediate tables go under ``spark.checkpoint.dir`` (see ``session``), so a
lost executor costs at most the work since the last written table.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from trendwindows.session import fresh_path
from trendwindows.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "pages"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the files instead of repeating the work before.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``uri`` and the path in it.

    For binary files that Spark has no writer for.  Local and mounted folders,
    HDFS and object stores are told apart by the URI's scheme.
    """
    return pafs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")
