"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("review_lines", "review_update_lines", "sentiment_lexicon", "spelling_dictionary")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, str(v))
        return (3, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (3, float(v)) if abs(v) < 2**53 else (4, str(v))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (6, v.isoformat()[:10])
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return (7, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()


def diff(a: list, b: list, limit: int = 5) -> str:
    """Human-readable description of the multiset difference, '' when equal."""
    na, nb = normalise(a), normalise(b)
    if na == nb:
        return ""
    from collections import Counter

    ca, cb = Counter(na), Counter(nb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"rows {len(a)} vs {len(b)}; only in first: {only_a}; only in second: {only_b}")
