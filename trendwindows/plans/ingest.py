"""Raw behaviour CSV lines: validation, typed scans, quarantined loads, lateness.

Lines come as ``file_name, line_no, line`` - from the stored ``behavior_lines``
table or from files via :func:`trendwindows.sources.csvfiles.numbered_lines`.
Parsing is all built-in column expressions (:mod:`trendwindows.functions.csvfields`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.functions.csvfields import BLANK, INVALID, VALID, parse_lines
from trendwindows.functions.timecols import utc_day
from trendwindows.operators.scan import running_aggregate
from trendwindows.plans.hot_items import hot_items_of, reports_of
from trendwindows.session import fresh_path
from trendwindows.sources.csvfiles import numbered_lines
from trendwindows.sources.tables import behavior_lines

RECORD_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]


def classify(lines: DataFrame) -> DataFrame:
    """Lines with ``status`` ('blank', 'valid', 'invalid') and the parsed fields."""
    return parse_lines(lines.select("file_name", "line_no", "line"))


def valid_records(classified: DataFrame) -> DataFrame:
    """Typed records of the valid lines, with file_name and line_no."""
    return classified.where(F.col("status") == VALID).select("file_name", "line_no", *RECORD_COLUMNS)


def invalid_lines(classified: DataFrame) -> DataFrame:
    """The lines that are neither blank nor valid, as received."""
    return classified.where(F.col("status") == INVALID).select("file_name", "line_no", "line")


def strict_records(lines: DataFrame) -> DataFrame:
    """Typed records of all non-blank lines; the job fails on the first invalid one.

    The failure is raised inside the scan (``raise_error``), naming the file
    and line, so no separate validation pass is needed and a write of the
    result never commits.
    """
    classified = classify(lines).where(F.col("status") != BLANK)
    message = F.concat(
        F.lit("invalid behaviour CSV line: "), F.col("file_name"), F.lit(":"),
        F.col("line_no").cast("string"),
    )
    guard = F.when(F.col("status") == VALID, F.lit(True)).otherwise(F.raise_error(message))
    return classified.where(guard).select(*RECORD_COLUMNS)


def status_counts(classified: DataFrame) -> DataFrame:
    """Number of blank, valid and invalid lines (one row)."""
    return classified.agg(*[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in (BLANK, VALID, INVALID)])


INGESTED_SCHEMA = (
    "file_name string, line_no long, user_id long, item_id long, category_id int, behavior string, "
    "ts_s long, event_date date"
)
QUARANTINE_SCHEMA = "file_name string, line_no long, line string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def rows_at(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The rows now stored at ``path``, without those added later; None if there is no table."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def append_new_rows(rows: DataFrame, stored: DataFrame | None, path: str, keys: list[str],
                    partition: str | None = None) -> None:
    """Append the rows whose key is not in ``stored`` to the table at ``path``.

    With a partition column the stored keys are first narrowed to the partitions the new
    rows touch (a semi-join on the partition column, which dynamic partition pruning turns
    into a pruned scan), so a load reads only those partitions however large
    the table has grown.
    """
    match = ([partition] if partition else []) + keys
    if stored is not None:
        stored = stored.select(*match)
        if partition:
            stored = stored.join(rows.select(partition).distinct(), partition, "left_semi")
        rows = rows.join(stored, match, "left_anti")
    writer = rows.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def set_aside(invalid: DataFrame, path: str) -> None:
    """Add those of the ``invalid`` lines to the quarantine table at ``path`` that it lacks."""
    append_new_rows(invalid, rows_at(invalid.sparkSession, path, QUARANTINE_SCHEMA), path, ["file_name", "line_no"])


def line_loader(spark: SparkSession, table_path: str, quarantine_path: str) -> Callable[[DataFrame], None]:
    """Function that loads raw lines as :func:`ingest_lines` does, for callers that load many times.

    Lines are compared with what is stored now, not with what the function itself adds.  So the
    loads of one function must have no line in common, and none gets slower as the table grows.
    """
    typed_before = rows_at(spark, table_path, INGESTED_SCHEMA)
    invalid_before = rows_at(spark, quarantine_path, QUARANTINE_SCHEMA)

    def load(lines: DataFrame) -> None:
        classified = classify(lines)
        typed = valid_records(classified).withColumn("event_date", utc_day(F.col("ts_s")))
        append_new_rows(typed, typed_before, table_path, ["file_name", "line_no"], "event_date")
        append_new_rows(invalid_lines(classified), invalid_before, quarantine_path, ["file_name", "line_no"])

    return load


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw lines into a typed table partitioned by ``event_date``.

    Valid lines go to ``table_path`` (keyed by file_name, line_no), invalid ones
    to ``quarantine_path``; blank lines are skipped.  Idempotent.  Returns the
    table as stored after the load.
    """
    line_loader(lines.sparkSession, table_path, quarantine_path)(lines)
    return ingested_rows(lines.sparkSession, table_path)


def ingested_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The table written by :func:`ingest_lines`, which may have no rows."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table_path)


# ---------------------------------------------------------------- queries


def behavior_csv_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line classified as blank, valid or invalid."""
    return classify(behavior_lines(spark, tables_dir)).select("file_name", "line_no", "status")


def scan_job(lines: DataFrame, out: str) -> DataFrame:
    """Typed records of the valid lines.

    Invalid lines are added to the table ``out``/quarantine, and the numbers of blank, valid and
    invalid lines of each run to ``out``/line_counts.
    """
    classified = classify(lines)
    set_aside(invalid_lines(classified), f"{out}/quarantine")
    status_counts(classified).write.mode("append").parquet(f"{out}/line_counts")
    return valid_records(classified)


def behavior_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the valid lines; invalid ones are set aside and all are counted."""
    return scan_job(behavior_lines(spark, tables_dir), fresh_path(spark, "scan"))


def behavior_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank and invalid lines, the first invalid line, clean or not."""
    classified = classify(behavior_lines(spark, tables_dir))
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == BLANK).alias("n_blank"),
        F.count_if(F.col("status") == INVALID).alias("n_invalid"),
        F.min(F.when(F.col("status") == INVALID, F.col("line_no"))).alias("first_invalid"),
    )
    return per_file.withColumn("clean", F.col("n_invalid") == 0)


def behavior_ingest_table(spark: SparkSession, tables_dir: str,
                          table_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Load the raw lines into the typed, date-partitioned table."""
    base = fresh_path(spark, "ingest")
    return ingest_lines(
        behavior_lines(spark, tables_dir),
        table_path or f"{base}/behavior", quarantine_path or f"{base}/quarantine",
    )


def late_rows_of(lines: DataFrame) -> DataFrame:
    """Valid lines whose time is below the largest time of all earlier valid lines.

    Arrival order is file_name, then line_no.  The running maximum is the
    range-partitioned scan, so no task holds more than its range of lines.
    """
    valid = valid_records(classify(lines)).select("file_name", "line_no", "ts_s")
    seen = running_aggregate(
        valid, [], ["file_name", "line_no"], "ts_s", "max", inclusive=False, out="max_seen_s"
    )
    late = seen.where(F.col("ts_s") < F.col("max_seen_s"))
    return late.select(
        "file_name", "line_no", "ts_s", "max_seen_s",
        (F.col("max_seen_s") - F.col("ts_s")).alias("lateness_s"),
    )


def late_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived after a later event had been seen, and by how much."""
    return late_rows_of(behavior_lines(spark, tables_dir))


def hot_items_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot items from raw lines, failing on the first invalid line."""
    return hot_items_of(strict_records(behavior_lines(spark, tables_dir)))


def behavior_csv_records(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed behaviour records from the headerless CSV files under ``path``.

    Blank lines are skipped.  ``strict`` fails on the first invalid line,
    naming its file and line number; otherwise invalid lines are left out
    (see :func:`invalid_lines` to keep them).  Output: user_id, item_id,
    category_id, behavior, ts_s.
    """
    lines = numbered_lines(spark, path)
    if strict:
        return strict_records(lines)
    return valid_records(classify(lines)).select(*RECORD_COLUMNS)


def hot_items_from_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Hot items from the headerless CSV files under ``path``, failing on the
    first invalid line (named by its file, relative to ``path``, and number)."""
    return hot_items_of(behavior_csv_records(spark, path))


def write_leaderboards(top: DataFrame, out: str) -> DataFrame:
    """Write ranked rows to ``out``/ranked (parquet) and a report for each window to ``out``/reports (text).

    The reports are rendered from the stored rows, so the input is worked through once.
    Returns the stored ranked rows.
    """
    top.write.parquet(f"{out}/ranked")
    ranked = top.sparkSession.read.schema(top.schema).parquet(f"{out}/ranked")
    reports_of(ranked).orderBy("window_end_ms").select("report").write.text(f"{out}/reports")
    return ranked


def hot_items_files_job(spark: SparkSession, path: str, out: str, size_s: int = 3600,
                        slide_s: int = 300, n: int = 3) -> DataFrame:
    """The strict hot-items job over CSV files: ranked rows and text reports.

    ``path`` is a file or a folder; windows of ``size_s`` seconds slide by
    ``slide_s`` and list ``n`` items.  The output is that of :func:`write_leaderboards`.
    An invalid line fails the first write, whose commit never happens, so nothing is
    written.  ``out`` must not exist yet.  Returns the stored ranked rows.
    """
    return write_leaderboards(hot_items_of(behavior_csv_records(spark, path), size_s, slide_s, n), out)


def tolerant_hot_items_job(lines: DataFrame, out: str, size_s: int = 3600, slide_s: int = 300,
                           n: int = 3) -> DataFrame:
    """The hot-items job over raw lines that sets invalid ones aside in ``out``/quarantine.

    Otherwise as :func:`hot_items_files_job`.
    """
    classified = classify(lines)
    set_aside(invalid_lines(classified), f"{out}/quarantine")
    return write_leaderboards(hot_items_of(valid_records(classified), size_s, slide_s, n), out)


def hot_items_tolerant_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot items from raw lines, setting invalid lines aside instead of failing."""
    return tolerant_hot_items_job(behavior_lines(spark, tables_dir), fresh_path(spark, "tolerant-hot-items"))


# ---------------------------------------------------------------- reference SQL

CLASSIFIED_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM behavior_lines),
p AS (SELECT *, string_split(t, ',') AS f FROM s),
q AS (
  SELECT *,
    len(f) = 5
    AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
    AND (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
    AND (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
    AND (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL) AS ok
  FROM p)
SELECT file_name, line_no, line,
       CASE WHEN t = '' THEN 'blank' WHEN ok THEN 'valid' ELSE 'invalid' END AS status,
       CASE WHEN ok THEN TRY_CAST(NULLIF(f[1], '') AS BIGINT) END AS user_id,
       CASE WHEN ok THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN ok THEN TRY_CAST(NULLIF(f[3], '') AS INTEGER) END AS category_id,
       CASE WHEN ok THEN NULLIF(f[4], '') END AS behavior,
       CASE WHEN ok THEN TRY_CAST(f[5] AS BIGINT) END AS ts_s
FROM q
"""

BEHAVIOR_CSV_VALIDATE_SQL = f"SELECT file_name, line_no, status FROM ({CLASSIFIED_SQL})"

BEHAVIOR_CSV_SCAN_SQL = f"""
SELECT file_name, line_no, user_id, item_id, category_id, behavior, ts_s
FROM ({CLASSIFIED_SQL}) WHERE status = 'valid'
"""

BEHAVIOR_FILE_CHECK_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'invalid') AS n_invalid,
       min(line_no) FILTER (WHERE status = 'invalid') AS first_invalid,
       count(*) FILTER (WHERE status = 'invalid') = 0 AS clean
FROM ({CLASSIFIED_SQL}) GROUP BY file_name
"""

BEHAVIOR_INGEST_TABLE_SQL = f"""
SELECT file_name, line_no, user_id, item_id, category_id, behavior, ts_s,
       CAST(make_timestamp((ts_s - (((ts_s % 86400) + 86400) % 86400)) * 1000000) AS DATE) AS event_date
FROM ({CLASSIFIED_SQL}) WHERE status = 'valid'
"""

LATE_ROWS_AUDIT_SQL = f"""
WITH v AS (
  SELECT file_name, line_no, ts_s,
         max(ts_s) OVER (ORDER BY file_name COLLATE "binary", line_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_s
  FROM ({CLASSIFIED_SQL}) WHERE status = 'valid')
SELECT file_name, line_no, ts_s, max_seen_s, max_seen_s - ts_s AS lateness_s
FROM v WHERE ts_s < max_seen_s
"""

_VALID_RECORDS = f"SELECT * FROM ({CLASSIFIED_SQL}) WHERE status = 'valid'"

HOT_ITEMS_TOLERANT_FILES_SQL = f"""
WITH ub AS ({_VALID_RECORDS}),
c AS (
  SELECT ((ts_s - (((ts_s % 300) + 300) % 300)) + 300 * r.i) * 1000 AS window_end_ms,
         item_id, count(*) AS view_count
  FROM ub, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT window_end_ms, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""
