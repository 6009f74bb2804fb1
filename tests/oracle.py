"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("match_log", "log_lines", "operator_catalogue", "operator_board_history",
          "match_board_history")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def sql_rows(root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, root: str, sql: str):
    """Return None when equal, else a short description of the difference."""
    cols, expected = sql_rows(root, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = normalise([tuple(r) for r in df.collect()])
    exp = normalise(expected)
    if got == exp:
        return None
    diff_missing = Counter(exp) - Counter(got)
    diff_extra = Counter(got) - Counter(exp)
    missing = list(diff_missing.elements())[:3]
    extra = list(diff_extra.elements())[:3]
    return (f"rows differ: {len(got)} vs {len(exp)}; {sum(diff_missing.values())} missing, "
            f"e.g. {missing}; {sum(diff_extra.values())} extra, e.g. {extra}")
