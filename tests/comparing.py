"""Where the test tables are, and rows in a form that Spark, DuckDB and Python share."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = [
    "tweet_records", "tweet_messages", "places", "access_lines", "flow_records", "ip_blocks",
    "agent_patterns", "service_ports", "protocol_codes", "cell_writes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def norm(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
