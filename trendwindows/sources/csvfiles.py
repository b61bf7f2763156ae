"""Raw headerless behaviour CSV files as numbered lines.

Files are read in splits by many tasks, so a file may have any size.  Lines are cut
at LF only and keep a CR.  The text reader drops a byte-order mark; it is put back into
the first line, which is not valid with it: a file that had one is longer than its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def root_path(spark: SparkSession, path: str) -> str:
    """The path part (no scheme or authority) of ``path``, fully qualified."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def raw_lines(spark: SparkSession, path: str, stream: bool = False, **options) -> DataFrame:
    """Lines of the text files under ``path`` with their file's path and size, and the start of
    the block that they were read in."""
    reader = spark.readStream if stream else spark.read
    reader = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").options(**options)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, root: str) -> DataFrame:
    """``file_name, line_no, line`` from :func:`raw_lines` (or a micro-batch of them).

    ``file_name`` is the file's path relative to the folder ``root``.
    """
    lines = lines.withColumn("pos", F.monotonically_increasing_id())  # consecutive within a block
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("pos").alias("first"), F.count("*").alias("n"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"), F.first("file_size").alias("file_size"),
    )
    of_file = Window.partitionBy("file_path")
    before = F.sum("n").over(of_file.orderBy("block")) - F.col("n")
    marked = F.col("file_size") - F.sum("n_bytes").over(of_file) >= 2
    blocks = blocks.select("file_path", "block", (F.col("first") - before).alias("shift"), marked.alias("marked"))
    numbered = lines.drop("file_size").join(blocks, ["file_path", "block"])
    line_no = F.col("pos") - F.col("shift") + 1
    inside = F.instr(F.col("file_path"), root + "/")
    name = F.when(inside > 0, F.expr("substring(file_path, _start)")).otherwise(
        F.substring_index("file_path", "/", -1))  # ``root`` is the file itself
    mark = F.when(F.col("marked") & (line_no == 1), F.lit("\ufeff")).otherwise(F.lit(""))
    return numbered.withColumn("_start", inside + F.lit(len(root) + 1)).select(
        name.alias("file_name"), line_no.alias("line_no"), F.concat(mark, "line").alias("line"),
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files under ``path``.

    ``file_name`` is the file's path relative to ``path``; ``line_no`` is
    1-based within the file.
    """
    return number_lines(raw_lines(spark, path), root_path(spark, path))
