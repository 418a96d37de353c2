"""Comparison of Spark rows with DuckDB rows, tolerant to float rounding and container types."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ["houses", "stops", "osm_nodes", "osm_ways", "osm_relations", "router_responses", "areas"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((norm(k), norm(x)) for k, x in zip(v["key"], v["value"])))
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 + 1e-9 * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, x if isinstance(x, (int, float)) else str(x)) for x in row)


def diff(spark_rows, duck_rows, cols) -> str | None:
    s = sorted((tuple(norm(r[c]) for c in cols) for r in spark_rows), key=_key)
    d = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        return f"row count {len(s)} vs {len(d)}"
    for a, b in zip(s, d):
        if not close(a, b):
            return f"spark={a!r:.300} duckdb={b!r:.300}"
    return None


def duck_over(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
