"""Compare a Spark DataFrame with rows from reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDING_TABLES = ("price_files", "price_lines", "statement_files", "profile_files", "transcript_docs",
                  "queue_messages", "ticker_list_rows", "sentiment_lexicon")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Return a list of differences (empty when equal)."""
    cols = spark_df.columns
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    ref_rows = res.fetchall()
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} vs sql {ref_cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs sql {len(want)}")
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row {i}: spark {g} vs sql {w}")
            if len(problems) >= limit:
                break
    return problems
