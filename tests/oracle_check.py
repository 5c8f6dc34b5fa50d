"""Compare a Spark DataFrame with the rows DuckDB returns for reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "rooms",
    "students",
    "rooms_clean",
    "students_clean",
    "category",
    "film",
    "actor",
    "film_actor",
    "film_category",
    "inventory",
    "renter",
    "rental",
    "payment",
    "rental_change",
    "signup",
    "census",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("num", f)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("str", str(v))


def _key(row):
    return tuple(repr(x) if not (isinstance(x, tuple) and x and x[0] == "num") else repr(("num", round(x[1], 6))) for x in row)


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_match(spark_rows, duck_rows, rel=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} vs duckdb {b}"
    return True, ""


def assert_matches(df, sql: str, base_dir: str, rel: float = 1e-9):
    expected = duck(base_dir).execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    ok, why = rows_match(got, expected, rel)
    assert ok, why
