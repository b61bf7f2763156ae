"""Text files as a newline-delimited line feed.

A live line feed delivers one record per LF-terminated line; stored or
arriving text files are its scalable stand-in, read by many tasks at once.
Lines are cut at LF only (a lone CR stays inside its line) and lose one
trailing CR.  A line's arrival time is its file's modification time - the
moment the collector finished writing the lines - so windows over arrival
are reproducible, unlike the wall clock of the reading job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.functions.csvfields import strip_one_cr


def text_file_lines(spark: SparkSession, path: str, stream: bool = False, **options) -> DataFrame:
    """``file_path, line, arrival_time`` for every line of the text files under ``path``.

    With ``stream`` the folder is watched and each new file is read once; the
    options go to the reader (e.g. ``maxFilesPerTrigger``).
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        strip_one_cr(F.col("value")).alias("line"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
    )
