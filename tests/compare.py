"""Compare a Spark result with reference SQL evaluated by DuckDB.

The Spark result is written to parquet and both sides are compared inside
DuckDB as multisets (EXCEPT ALL in both directions), so types such as far
future dates never pass through Python objects.
"""

from __future__ import annotations

import os
import uuid

import duckdb
from pyspark.sql import DataFrame

TABLES = ["user_behavior", "behavior_lines", "text_lines", "text_chunks"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def differences(df: DataFrame, sql: str, tables_dir: str, scratch: str) -> dict:
    """Row counts and the number of rows only on each side."""
    out = os.path.join(scratch, "results", uuid.uuid4().hex)
    df.write.parquet(out)
    con = duck(tables_dir)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE VIEW got AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS SELECT {cols} FROM ({sql})")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    only_got = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    only_want = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    sample = []
    if only_got or only_want:
        sample = con.execute(
            "SELECT 'got' AS side, * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) "
            "UNION ALL SELECT 'want', * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 6"
        ).fetchall()
    return {"got": n_got, "want": n_want, "only_got": only_got, "only_want": only_want,
            "sample": sample}
