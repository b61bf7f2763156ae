"""Lines and tokens: raw connection chunks to lines, lines to tokens.

A connection's text is its chunk payloads joined in ``chunk_id`` order; each LF
ends a line.  The join is never materialised.  Each payload is cut at its LFs
into pieces, and a piece's line number is the count of LFs before it in the
connection plus one.  That count is a running sum over chunks, computed with
the hot-key-safe scan, so a connection carrying a large share of all chunks is
spread over many tasks.

Pieces strictly between two LFs of the same chunk are whole lines and pass
straight through.  Only the first and last piece of each chunk may belong to
a line that spans chunks; those are grouped by (connection, line number), a
group no larger than one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwindows.functions.tokens import tokenize
from trendwindows.operators.scan import running_aggregate


def _drop_one_trailing_cr(text):
    return F.regexp_replace(text, "\\r\\z", "")


def chunk_pieces(chunks: DataFrame) -> DataFrame:
    """One row per LF-separated piece of each chunk, with its line number.

    The payload goes through the running count with its chunk, so it is shuffled once.
    Output: conn_id, chunk_id, arrival_time, pos, n_lf, line_no, piece.
    """
    n_lf = F.length("payload") - F.length(F.replace("payload", F.lit("\n"), F.lit("")))
    counted = running_aggregate(
        chunks.select("conn_id", "chunk_id", "arrival_time", "payload", n_lf.alias("n_lf")),
        ["conn_id"], ["chunk_id"], "n_lf", "sum", inclusive=False, out="lf_before",
    )
    return counted.select(
        "conn_id", "chunk_id", "arrival_time", "n_lf", F.coalesce("lf_before", F.lit(0)).alias("lf_before"),
        F.posexplode(F.split("payload", "\n", -1)).alias("pos", "piece"),
    ).select(
        "conn_id", "chunk_id", "arrival_time", "pos", "n_lf",
        (F.col("lf_before") + F.col("pos") + 1).cast("long").alias("line_no"),
        "piece",
    )


def line_parts(chunks: DataFrame) -> DataFrame:
    """Every line of each connection as raw text: conn_id, line_no, text, ended, arrival_time.

    ``text`` keeps its CRs; ``ended`` tells whether its LF has arrived.  Each
    connection has exactly one line without LF, the text after its last LF
    (possibly empty), timed by the connection's last chunk; other lines are
    timed by the chunk holding their LF.
    """
    pieces = chunk_pieces(chunks)
    inner = (F.col("pos") > 0) & (F.col("pos") < F.col("n_lf"))
    whole = pieces.where(inner).select(
        "conn_id", "line_no", F.col("piece").alias("text"), F.lit(True).alias("ended"), "arrival_time"
    )
    edges = pieces.where(~inner).groupBy("conn_id", "line_no").agg(
        F.sort_array(F.collect_list(F.struct("chunk_id", "piece"))).alias("parts"),
        F.max(F.col("pos") < F.col("n_lf")).alias("ended"),
        F.max_by("arrival_time", "chunk_id").alias("arrival_time"),
    )
    text = F.array_join(F.transform("parts", lambda p: p["piece"]), "")
    spanning = edges.select("conn_id", "line_no", text.alias("text"), "ended", "arrival_time")
    return whole.unionByName(spanning)


def lines_from_chunks(chunks: DataFrame) -> DataFrame:
    """Lines of each connection: conn_id, line_no, line, arrival_time.

    A line is the text before an LF minus one CR right before it; non-empty
    text after the last LF is a final line minus one trailing CR.  A line
    arrives with the chunk holding its LF, a final line with the
    connection's last chunk.
    """
    parts = line_parts(chunks).where(F.col("ended") | (F.col("text") != ""))
    return parts.select(
        "conn_id", "line_no", _drop_one_trailing_cr(F.col("text")).alias("line"), "arrival_time"
    )


def tokens_of(lines: DataFrame, keep: list[str], with_pos: bool = False) -> DataFrame:
    """One row per token of each line, keeping columns ``keep``.

    Output: ``keep``, [``pos``,] ``token``.  Lines giving no token vanish.
    """
    if with_pos:
        return lines.select(*keep, F.posexplode(tokenize(F.col("line"))).alias("pos", "token"))
    return lines.select(*keep, F.explode(tokenize(F.col("line"))).alias("token"))
