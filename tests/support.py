"""Helpers for comparing Spark results with DuckDB statements of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "circuits", "constructors", "status", "drivers", "races", "results", "lap_times", "pit_stops",
    "qualifying", "delivery_lines",
)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ordered: bool = False):
    names, expected = duck(root, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)


def parquet_rows(root: str, table: str, columns: str = "*"):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT {columns} FROM read_parquet('{os.path.join(root, table + '.parquet')}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def split_csv(line: str):
    """Fields of one CSV line: commas split outside double quotes, backslash escapes inside them.

    Empty fields (quoted or not) are None.
    """
    fields, cur, quoted, i, was_quoted = [], [], False, 0, False
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == "\\" and i + 1 < len(line):
                cur.append(line[i + 1])
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            quoted, was_quoted = True, True
        elif ch == ",":
            fields.append("".join(cur) or None)
            cur, was_quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) or None)
    return fields


def fit(fields, width):
    return (fields + [None] * width)[:width]
