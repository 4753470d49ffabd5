"""Compare a Spark result with DuckDB running equivalent SQL over the same Parquet tables.

The Spark result is written to Parquet and the two multisets are compared
inside DuckDB with EXCEPT ALL in both directions, so large results never pass
through Python. Doubles are rounded to 6 decimals on both sides.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = ["flight_records", "flight_lines", "release_lines", "airport_geo"]


def connect(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    con = connect(folder)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _columns(con, relation: str):
    return [(c[0], c[1]) for c in con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()]


def _is_float(kind: str) -> bool:
    return kind in ("DOUBLE", "FLOAT") or kind.startswith("DECIMAL")


def _mismatches(con, a: str, b: str, cols):
    """Rows of a and b that find no partner: exact on non-float columns, within 1e-6 on floats."""
    exact = [n for n, k in cols if not _is_float(k)]
    floats = [n for n, k in cols if _is_float(k)]

    def q(n):
        return f'"{n}"'

    if not floats:
        sel = ", ".join(q(n) for n in exact)
        x = con.execute(f"(SELECT {sel} FROM {a}) EXCEPT ALL (SELECT {sel} FROM {b}) LIMIT 5").fetchall()
        y = con.execute(f"(SELECT {sel} FROM {b}) EXCEPT ALL (SELECT {sel} FROM {a}) LIMIT 5").fetchall()
        return x, y
    part = ", ".join(q(n) for n in exact) or "1"
    order = ", ".join(q(n) for n in floats)
    on = " AND ".join([f"x.{q(n)} IS NOT DISTINCT FROM y.{q(n)}" for n in exact] + ["x.rn = y.rn"])
    close = " AND ".join(
        f"((x.{q(n)} IS NULL AND y.{q(n)} IS NULL) OR abs(CAST(x.{q(n)} AS DOUBLE) - CAST(y.{q(n)} AS DOUBLE))"
        f" <= 1e-6 * greatest(1.0, abs(CAST(y.{q(n)} AS DOUBLE))))" for n in floats)
    sql = (f"WITH x AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn FROM {a}), "
           f"y AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn FROM {b}) "
           f"SELECT x.*, y.* FROM x FULL OUTER JOIN y ON {on} "
           f"WHERE x.rn IS NULL OR y.rn IS NULL OR NOT ({close}) LIMIT 5")
    bad = con.execute(sql).fetchall()
    return bad, []


def assert_same(spark_df, folder: str, sql: str):
    """Assert the Spark frame and the SQL give the same columns and the same multiset of rows."""
    out = tempfile.mkdtemp(prefix="tarmac-cmp-")
    path = os.path.join(out, "result")
    spark_df.write.mode("overwrite").parquet(path)
    con = connect(folder)
    con.execute(f"CREATE VIEW spark_out AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW ref_out AS {sql}")
    s_cols = _columns(con, "spark_out")
    d_cols = _columns(con, "ref_out")
    assert [c[0].lower() for c in s_cols] == [c[0].lower() for c in d_cols], (s_cols, d_cols)
    n_s = con.execute("SELECT count(*) FROM spark_out").fetchall()[0][0]
    n_d = con.execute("SELECT count(*) FROM ref_out").fetchall()[0][0]
    only_spark, only_ref = _mismatches(con, "spark_out", "ref_out", d_cols)
    assert not only_spark and not only_ref and n_s == n_d, (
        f"rows differ: spark {n_s} reference {n_d}\nonly spark: {only_spark}\nonly reference: {only_ref}")
