"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["cafes", "menu_items", "cafe_orders", "cafe_order_lines", "api_responses"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, max_show: int = 5):
    """Return None when equal, else a short description of the difference."""
    names, drows = duckdb_rows(tables_dir, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    a, b = normalise(spark_rows(spark_df)), normalise(drows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:max_show]
    only_b = list((cb - ca).elements())[:max_show]
    return f"rows spark={len(a)} sql={len(b)}; only in spark: {only_a}; only in sql: {only_b}"


def same_rows(a_rows, b_rows) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    a, b = normalise(a_rows), normalise(b_rows)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
