"""Strict parsing of headerless behaviour CSV lines, as column expressions.

A line is *blank* if it is empty after removing one trailing CR.  Otherwise,
after that removal, it is *valid* when it splits on ',' (no quote handling)
into exactly five fields ``user_id,item_id,category_id,behavior,ts_s`` where

* ``item_id`` and ``ts_s`` are 64-bit integers,
* ``user_id`` is empty or a 64-bit integer,
* ``category_id`` is empty or a 32-bit integer,
* ``behavior`` is any text (quotes are kept as text),

an integer being an optional '-' then ASCII digits, in range.  Empty fields read
as null.  Everything else is *invalid*: headers, byte-order marks, wrong field
counts, blanks around numbers, decimals, exponents, hex, overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "blank"
VALID = "valid"
INVALID = "invalid"

_INTEGER = "^-?[0-9]+\\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def _strict_int(text: Column, sql_type: str) -> Column:
    """``text`` as an integer of ``sql_type`` when well-formed and in range, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))


def parse_fields(line: Column) -> dict[str, Column]:
    """Status and typed fields of a raw line; fields are null unless valid."""
    text = strip_one_cr(line)
    parts = F.split(text, ",", -1)
    raw = [F.get(parts, i) for i in range(5)]
    user = _strict_int(raw[0], "bigint")
    item = _strict_int(raw[1], "bigint")
    cat = _strict_int(raw[2], "int")
    ts = _strict_int(raw[4], "bigint")
    ok = (
        (F.size(parts) == 5)
        & ((raw[0] == "") | user.isNotNull())
        & item.isNotNull()
        & ((raw[2] == "") | cat.isNotNull())
        & ts.isNotNull()
    )
    status = F.when(text == "", F.lit(BLANK)).when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))
    valid = status == VALID
    return {
        "status": status,
        "user_id": F.when(valid, user),
        "item_id": F.when(valid, item),
        "category_id": F.when(valid, cat),
        "behavior": F.when(valid & (raw[3] != ""), raw[3]),
        "ts_s": F.when(valid, ts),
    }


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """``df`` plus ``status`` and the typed fields of its raw ``line`` column.

    The same result as :func:`parse_fields`, computed in stages so that each
    line is cut once and each field is matched and cast once: an expression
    used by several later ones is computed in its own projection, which the
    optimizer keeps rather than copying the work into every use.
    """
    keep = [F.col(c) for c in df.columns]
    text = df.select(*keep, strip_one_cr(F.col(line)).alias("_csv_t"))
    cut = text.select(*keep, F.split("_csv_t", ",", -1).alias("_csv_p"),
                      (F.col("_csv_t") == "").alias("_csv_blank"))
    p = F.col("_csv_p")
    raw = cut.select(*keep, "_csv_blank", F.size(p).alias("_csv_n"),
                     *[F.get(p, i).alias(f"_csv_f{i}") for i in range(5)])
    f = [F.col(f"_csv_f{i}") for i in range(5)]
    typed = raw.select(
        *keep, "_csv_blank", "_csv_n", f[0], f[2], f[3],
        _strict_int(f[0], "bigint").alias("_csv_u"), _strict_int(f[1], "bigint").alias("_csv_i"),
        _strict_int(f[2], "int").alias("_csv_c"), _strict_int(f[4], "bigint").alias("_csv_ts"),
    )
    ok = (
        (F.col("_csv_n") == 5)
        & ((F.col("_csv_f0") == "") | F.col("_csv_u").isNotNull())
        & F.col("_csv_i").isNotNull()
        & ((F.col("_csv_f2") == "") | F.col("_csv_c").isNotNull())
        & F.col("_csv_ts").isNotNull()
    )
    status = F.when(F.col("_csv_blank"), F.lit(BLANK)).when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))
    valid = status == VALID
    record = F.struct(
        status.alias("status"),
        F.when(valid, F.col("_csv_u")).alias("user_id"),
        F.when(valid, F.col("_csv_i")).alias("item_id"),
        F.when(valid, F.col("_csv_c")).alias("category_id"),
        F.when(valid & (F.col("_csv_f3") != ""), F.col("_csv_f3")).alias("behavior"),
        F.when(valid, F.col("_csv_ts")).alias("ts_s"),
    )
    # The parsed record comes out of a generator: a later filter on its status
    # stays above it instead of being pushed down and re-parsing the line.
    return typed.select(*keep, F.inline(F.array(record)))
