"""Comparison helpers: rows normalised so equal results compare equal regardless of order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["base_stations", "zones", "gprs_data", "connections", "positions", "station_hourly", "cdr_lines"]


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.{places + 6}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x))
                 for x in row)


def normalise(rows, places: int = 6):
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=sort_key)


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def rows_made(df) -> int:
    """Run a query; the most rows that one step of its plan put out."""
    df.collect()

    def walk(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            below = [node.executedPlan()]
        elif "QueryStage" in name:
            below = [node.plan()]
        else:
            below = [node.children().apply(i) for i in range(node.children().size())]
        rows = node.metrics().get("numOutputRows")
        return max([rows.get().value() if rows.isDefined() else 0, *map(walk, below)])

    return walk(df._jdf.queryExecution().executedPlan())
