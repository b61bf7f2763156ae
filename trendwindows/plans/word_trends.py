"""Words that stand out in raw connection text: on the rise, or typical of a connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows import schemas
from trendwindows.operators.lines import lines_from_chunks, tokens_of
from trendwindows.operators.ranking import top_n
from trendwindows.plans.words import HOUR_S, LINE_SOURCE_SQL, TOKENS_SQL, windowed_word_counts
from trendwindows.session import fresh_path
from trendwindows.sources.tables import read_table, table_path, text_chunks


def trending_words_of(lines: DataFrame, size_s: int = HOUR_S, n: int = 10) -> DataFrame:
    """Per window of arrival, the ``n`` words whose count rose most over the window before.

    Output: window_start, rnk, word, cnt, prev_cnt.
    """
    none = F.lit(0).cast("long")
    after = F.col("window_end").alias("window_start")
    uses = F.array(F.struct("window_start", "cnt", none.alias("prev_cnt")),
                   F.struct(after, none.alias("cnt"), F.col("cnt").alias("prev_cnt")))
    compared = windowed_word_counts(lines, size_s).select("word", F.inline(uses)).groupBy("window_start", "word").agg(
        F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    risen = compared.withColumn("rise", F.col("cnt") - F.col("prev_cnt")).where("rise > 0")
    return top_n(risen, ["window_start"], "rise", "word", n).select("window_start", "rnk", "word", "cnt", "prev_cnt")


def trending_words_job(spark: SparkSession, chunks_path: str, out: str, size_s: int = HOUR_S, n: int = 10) -> DataFrame:
    """Write the trending words of the raw text chunks at ``chunks_path`` to the new folder ``out``.

    The chunks are a parquet table: chunk_id, conn_id, arrival_time, payload.  Returns the words as stored.
    """
    lines = lines_from_chunks(read_table(spark, chunks_path, schemas.TEXT_CHUNK))
    found = trending_words_of(lines, size_s, n)
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the 10 words whose count rose most over the hour before."""
    return trending_words_job(spark, table_path(tables_dir, "text_chunks"), fresh_path(spark, "trending-words"))


def connection_keywords_of(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per connection, the ``n`` words that it uses most beyond what all text would suggest.

    A word is expected as often as its share of all words; ``score`` is ``cnt * ln(cnt / expected)``.
    Output: conn_id, rnk, word, cnt, score.
    """
    counts = tokens_of(lines.select("conn_id", "line"), ["conn_id"]).where("token != ''").groupBy(
        "conn_id", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))
    in_conn = counts.groupBy("conn_id").agg(F.sum("cnt").alias("n"))
    in_all = counts.groupBy("word").agg(F.sum("cnt").alias("w"))
    total = in_conn.agg(F.sum("n").alias("t"))  # one row
    known = counts.join(in_all, "word").join(in_conn, "conn_id").join(F.broadcast(total))
    expected = F.col("n") / F.col("t") * F.col("w")
    scored = known.where(F.col("cnt") > expected).withColumn("score", F.col("cnt") * F.log(F.col("cnt") / expected))
    return top_n(scored, ["conn_id"], "score", "word", n).select("conn_id", "rnk", "word", "cnt", "score")


def connection_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 words that set each connection apart from all others."""
    return connection_keywords_of(lines_from_chunks(text_chunks(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL

_CHUNK_TOKENS = TOKENS_SQL.replace("line_id, conn_id", "conn_id").replace("FROM text_lines", f"FROM ({LINE_SOURCE_SQL})")

TRENDING_WORDS_SQL = f"""
WITH t AS (SELECT date_trunc('hour', arrival_time) AS window_start, unnest(toks) AS word FROM ({_CHUNK_TOKENS})),
c AS (SELECT window_start, word, count(*) AS cnt FROM t GROUP BY ALL),
r AS (SELECT c.*, coalesce(p.cnt, 0) AS prev_cnt
      FROM c LEFT JOIN c p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 1 HOUR)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY cnt - prev_cnt DESC, word)::INT AS rnk,
       word, cnt, prev_cnt
FROM r WHERE cnt > prev_cnt QUALIFY rnk <= 10
"""

CONNECTION_KEYWORDS_SQL = f"""
WITH t AS (SELECT conn_id, unnest(toks) AS word FROM ({_CHUNK_TOKENS})),
c AS (SELECT conn_id, word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY ALL),
s AS (SELECT *, sum(cnt) OVER (PARTITION BY conn_id) / sum(cnt) OVER () * sum(cnt) OVER (PARTITION BY word) AS expected
      FROM c),
r AS (SELECT conn_id, word, cnt, cnt * ln(cnt / expected) AS score FROM s WHERE cnt > expected)
SELECT conn_id, row_number() OVER (PARTITION BY conn_id ORDER BY score DESC, word)::INT AS rnk, word, cnt, score
FROM r QUALIFY rnk <= 10
"""
