"""Word-count queries over received text: tokens, windowed counts, rankings.

Windows are epoch-aligned and computed on integer microseconds of
``arrival_time``.  Tokens follow :func:`trendwindows.functions.tokens.tokenize`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.functions.report import printed_pair
from trendwindows.functions.timecols import floor_to
from trendwindows.functions.tokens import tokenize
from trendwindows.operators.lines import lines_from_chunks, tokens_of
from trendwindows.operators.ranking import top_n
from trendwindows.operators.windows import sliding_counts
from trendwindows.session import fresh_path
from trendwindows.sources.tables import text_chunks, text_lines

US = 1_000_000
WORD_WINDOW_S = 5
HOUR_S = 3600


def window_start(ts_col: str, size_s: int):
    """Start of the epoch-aligned ``size_s``-second window holding ``ts_col``."""
    us = F.unix_micros(F.col(ts_col))
    return F.timestamp_micros(floor_to(us, size_s * US))


def windowed_word_counts(lines: DataFrame, size_s: int = WORD_WINDOW_S,
                         keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per (tumbling window of ``arrival_time``, [keys,] word).

    Output: window_start, window_end, [keys,] word, cnt.
    """
    toks = tokens_of(lines.select("arrival_time", *keys, "line"), ["arrival_time", *keys])
    counted = toks.groupBy(
        window_start("arrival_time", size_s).alias("window_start"), *keys,
        F.col("token").alias("word"),
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
        *keys, "word", "cnt",
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def word_count_text_files(spark: SparkSession, path: str, size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Occurrences of each word per window of arrival, over the text files under ``path``.

    The batch form of the live word count on a file feed; a line arrives
    when its file was written.
    """
    from trendwindows.sources.textfiles import text_file_lines

    return windowed_word_counts(text_file_lines(spark, path), size_s)


def word_count_files_job(spark: SparkSession, path: str, out: str, size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Write the word counts of :func:`word_count_text_files` to the new folder ``out``; returns them as stored."""
    return _stored(word_count_text_files(spark, path, size_s), out)


def word_count_chunks_job(chunks: DataFrame, out: str, size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Write the word counts of raw connection chunks to the new folder ``out``; returns them as stored."""
    return _stored(windowed_word_counts(lines_from_chunks(chunks), size_s), out)


def text_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lines whose arrival time is earlier than that of a line received before them.

    Receipt order is ``line_id``.  For each such line: the latest arrival time
    seen before it and the lag in microseconds - the delay a watermark on
    arrival time would need so that no line is dropped.  The running maximum
    is the range-partitioned scan, so no task holds more than its range of
    lines, whatever the table's size.
    """
    from trendwindows.operators.scan import running_aggregate

    lines = text_lines(spark, tables_dir).select(
        "line_id", "conn_id", "arrival_time", F.unix_micros("arrival_time").alias("t_us")
    )
    seen = running_aggregate(lines, [], ["line_id"], "t_us", "max", inclusive=False, out="max_us")
    late = seen.where(F.col("t_us") < F.col("max_us"))
    return late.select(
        "line_id", "conn_id", "arrival_time",
        F.timestamp_micros("max_us").alias("max_seen_time"),
        (F.col("max_us") - F.col("t_us")).alias("lag_us"),
    )


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's tokens in order: line_id, pos (0-based), token."""
    lines = text_lines(spark, tables_dir)
    return tokens_of(lines, ["line_id"], with_pos=True).select(
        "line_id", F.col("pos").cast("int"), "token"
    )


def window_word_count(spark: SparkSession, tables_dir: str,
                      size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Occurrences of each word per 5-second window of arrival time."""
    return windowed_word_counts(text_lines(spark, tables_dir), size_s)


def printed_word_counts_job(lines: DataFrame, out: str, size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Write windowed word counts as ``(word,cnt)`` lines to ``out``/text.

    The table ``out``/table, which is returned, says to which window and word each line belongs.
    """
    pair = printed_pair(F.col("word"), F.col("cnt")).alias("printed")
    printed = _stored(windowed_word_counts(lines, size_s).select("window_start", "word", pair), f"{out}/table")
    printed.select("printed").write.text(f"{out}/text")
    return printed


def word_count_printed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word counts printed as ``(word,cnt)`` lines."""
    return printed_word_counts_job(text_lines(spark, tables_dir), fresh_path(spark, "printed-words"))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of each word, without windows."""
    toks = tokens_of(text_lines(spark, tables_dir).select("line"), [])
    return toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def top_words_of(lines: DataFrame, size_s: int = HOUR_S, n: int = 10) -> DataFrame:
    counts = windowed_word_counts(lines, size_s)
    ranked = top_n(counts, ["window_start"], "cnt", "word", n)
    return ranked.select("window_start", "rnk", "word", "cnt")


def top_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words per hour of arrival."""
    return top_words_of(text_lines(spark, tables_dir))


def sliding_word_count(spark: SparkSession, tables_dir: str, size_s: int = 60,
                       slide_s: int = 5) -> DataFrame:
    """Occurrences per word in 60-second windows sliding every 5 seconds.

    Counted per 5-second pane first, so a frequent word is one row per pane
    and task before the shuffle; panes then fan out to their windows.
    """
    toks = tokens_of(text_lines(spark, tables_dir).select("arrival_time", "line"), ["arrival_time"])
    rows = toks.select(F.unix_micros("arrival_time").alias("t_us"), F.col("token").alias("word"))
    counts = sliding_counts(rows, ["word"], size_s * US, slide_s * US, ts_col="t_us", out="cnt",
                            end_name="end_us", end_scale=1)
    return counts.select(
        F.timestamp_micros(F.col("end_us") - size_s * US).alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"), "word", "cnt",
    )


def word_count_per_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per connection per hour of arrival."""
    counts = windowed_word_counts(text_lines(spark, tables_dir), HOUR_S, keys=("conn_id",))
    return counts.select("conn_id", "window_start", "word", "cnt")


def new_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's first hour of arrival and its count in that hour."""
    hourly = windowed_word_counts(text_lines(spark, tables_dir), HOUR_S)
    return hourly.groupBy("word").agg(
        F.min("window_start").alias("first_hour"), F.min_by("cnt", "window_start").alias("cnt")
    )


def window_text_stats(spark: SparkSession, tables_dir: str,
                      size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Per 5-second window: lines, tokens, empty tokens and distinct words."""
    lines = text_lines(spark, tables_dir).select(
        window_start("arrival_time", size_s).alias("window_start"), tokenize(F.col("line")).alias("toks")
    )
    per_line = lines.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("toks")).alias("n_tokens"),
        F.sum(F.size(F.filter("toks", lambda t: t == ""))).alias("n_empty"),
    )
    words = lines.select("window_start", F.explode("toks").alias("word")).distinct()
    per_word = words.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_words"))
    joined = per_line.join(per_word, "window_start", "left")
    return joined.select(
        "window_start", "n_lines", F.col("n_tokens").cast("long"), F.col("n_empty").cast("long"),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
    )


def line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw connection chunks turned into lines: conn_id, line_no, line, arrival_time."""
    return lines_from_chunks(text_chunks(spark, tables_dir)).select(
        "conn_id", "line_no", "line", "arrival_time"
    )


def word_count_from_chunks(spark: SparkSession, tables_dir: str,
                           size_s: int = WORD_WINDOW_S) -> DataFrame:
    """The word-count job from raw connection bytes: lines, tokens, 5-second counts."""
    return word_count_chunks_job(text_chunks(spark, tables_dir), fresh_path(spark, "chunk-words"), size_s)


# ---------------------------------------------------------------- reference SQL

TOKENS_SQL = r"""
SELECT line_id, conn_id, arrival_time,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                    '[ \t\n\x0B\f\r]') END AS toks
FROM text_lines
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM ({TOKENS_SQL})
"""

_TOKEN_ROWS = f"""
SELECT line_id, conn_id, epoch_us(arrival_time) AS us, unnest(toks) AS word FROM ({TOKENS_SQL})
"""


def _bucket(size_s: int) -> str:
    step = size_s * US
    return f"make_timestamp(us - (((us % {step}) + {step}) % {step}))"


WINDOW_WORD_COUNT_SQL = f"""
SELECT {_bucket(5)} AS window_start, {_bucket(5)} + INTERVAL 5 SECOND AS window_end,
       word, count(*) AS cnt
FROM ({_TOKEN_ROWS}) GROUP BY 1, 2, 3
"""

WORD_COUNT_PRINTED_SQL = f"""
SELECT window_start, word, '(' || word || ',' || cnt || ')' AS printed
FROM ({WINDOW_WORD_COUNT_SQL})
"""

WORD_TOTALS_SQL = f"SELECT word, count(*) AS cnt FROM ({_TOKEN_ROWS}) GROUP BY 1"

TOP_WORDS_HOURLY_SQL = f"""
WITH c AS (SELECT {_bucket(3600)} AS window_start, word, count(*) AS cnt
           FROM ({_TOKEN_ROWS}) GROUP BY 1, 2)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS INTEGER) AS rnk,
       word, cnt
FROM c QUALIFY rnk <= 10
"""

SLIDING_WORD_COUNT_SQL = f"""
WITH p AS (SELECT us - (((us % 5000000) + 5000000) % 5000000) AS pane, word
           FROM ({_TOKEN_ROWS}))
SELECT make_timestamp(pane - 5000000 * (r.i - 1)) AS window_start,
       make_timestamp(pane - 5000000 * (r.i - 1)) + INTERVAL 60 SECOND AS window_end,
       word, count(*) AS cnt
FROM p, range(1, 13) AS r(i) GROUP BY 1, 2, 3
"""

WORD_COUNT_PER_CONNECTION_SQL = f"""
SELECT conn_id, {_bucket(3600)} AS window_start, word, count(*) AS cnt
FROM ({_TOKEN_ROWS}) GROUP BY 1, 2, 3
"""

NEW_WORDS_HOURLY_SQL = f"""
WITH c AS (SELECT {_bucket(3600)} AS window_start, word, count(*) AS cnt
           FROM ({_TOKEN_ROWS}) GROUP BY 1, 2)
SELECT word, min(window_start) AS first_hour, arg_min(cnt, window_start) AS cnt
FROM c GROUP BY word
"""

WINDOW_TEXT_STATS_SQL = f"""
WITH t AS (SELECT epoch_us(arrival_time) AS us, toks FROM ({TOKENS_SQL})),
l AS (SELECT {_bucket(5)} AS window_start, count(*) AS n_lines,
             CAST(sum(len(toks)) AS BIGINT) AS n_tokens,
             CAST(sum(len(list_filter(toks, lambda x: x = ''))) AS BIGINT) AS n_empty
      FROM t GROUP BY 1),
w AS (SELECT window_start, count(DISTINCT word) AS n_words
      FROM (SELECT {_bucket(5)} AS window_start, unnest(toks) AS word FROM t) GROUP BY 1)
SELECT l.window_start, n_lines, n_tokens, n_empty, coalesce(n_words, 0) AS n_words
FROM l LEFT JOIN w USING (window_start)
"""

LINE_SOURCE_SQL = r"""
WITH c AS (
  SELECT conn_id, string_agg(payload, '' ORDER BY chunk_id) AS txt
  FROM text_chunks GROUP BY conn_id),
ends AS (
  SELECT conn_id, chunk_id, arrival_time,
         sum(length(payload)) OVER (PARTITION BY conn_id ORDER BY chunk_id) AS end_pos,
         max(chunk_id) OVER (PARTITION BY conn_id) AS last_chunk
  FROM text_chunks),
parts AS (
  SELECT conn_id, unnest(string_split(txt, chr(10))) AS piece,
         generate_subscripts(string_split(txt, chr(10)), 1) AS line_no,
         len(string_split(txt, chr(10))) AS n_parts
  FROM c),
pos AS (
  SELECT conn_id, line_no, piece, n_parts,
         sum(length(piece) + 1) OVER (PARTITION BY conn_id ORDER BY line_no) AS lf_pos
  FROM parts)
SELECT p.conn_id, CAST(p.line_no AS BIGINT) AS line_no,
       regexp_replace(p.piece, '\r$', '') AS line,
       (SELECT arrival_time FROM ends e WHERE e.conn_id = p.conn_id
          AND (CASE WHEN p.line_no < p.n_parts THEN e.end_pos >= p.lf_pos
                    ELSE e.chunk_id = e.last_chunk END)
        ORDER BY e.chunk_id LIMIT 1) AS arrival_time
FROM pos p
WHERE p.line_no < p.n_parts OR p.piece <> ''
"""

WORD_COUNT_FROM_CHUNKS_SQL = WINDOW_WORD_COUNT_SQL.replace(
    f"FROM ({_TOKEN_ROWS})",
    "FROM (SELECT epoch_us(arrival_time) AS us, unnest(toks) AS word FROM ("
    + TOKENS_SQL.replace("line_id, conn_id, arrival_time", "arrival_time").replace(
        "FROM text_lines", f"FROM ({LINE_SOURCE_SQL})")
    + "))",
)

TEXT_LATE_LINES_SQL = """
WITH v AS (
  SELECT line_id, conn_id, arrival_time, epoch_us(arrival_time) AS t_us,
         max(epoch_us(arrival_time)) OVER (ORDER BY line_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_us
  FROM text_lines)
SELECT line_id, conn_id, arrival_time, make_timestamp(max_us) AS max_seen_time, max_us - t_us AS lag_us
FROM v WHERE t_us < max_us
"""
