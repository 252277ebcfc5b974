"""Row comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb


def normal(value, digits: int = 6):
    """A comparable form of one value: NaN as None, floats rounded, vectors as tuples."""
    if value is None:
        return None
    if hasattr(value, "toArray"):
        return tuple(round(float(x), digits) for x in value.toArray())
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normal(x, digits) for x in value)
    return value


def sorted_rows(rows, columns):
    return sorted((tuple(normal(r[c]) for c in columns) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the flight tables of ``folder``; rows and column names."""
    con = duckdb.connect()
    for table in ("flights", "departures", "flight_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    records = [dict(zip(columns, rec)) for rec in cur.fetchall()]
    con.close()
    return records, columns
