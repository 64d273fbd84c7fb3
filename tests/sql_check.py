"""Compare a Spark result with DuckDB SQL over the same tables, as bags of rows.

Values are normalised before comparing: JSON text is parsed and re-written
with sorted keys, floats are rounded, timestamps are made naive UTC, arrays
become tuples.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "changeloom" / "plans"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon_json(x):
    if isinstance(x, dict):
        return {k: _canon_json(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_canon_json(v) for v in x]
    if isinstance(x, float) and x.is_integer():
        return int(x)
    return x


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(_canon_json(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same(df, sql: str, folder: str, digits: int = 6, show: int = 5) -> None:
    """The Spark DataFrame and the SQL give the same bag of rows (same column names)."""
    cols, drows = duck_rows(sql, folder)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    srows = [tuple(r) for r in df.collect()]
    a, b = bag(srows, digits), bag(drows, digits)
    if a != b:
        only_s = list((a - b).elements())[:show]
        only_d = list((b - a).elements())[:show]
        raise AssertionError(f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in SQL\n"
                             f"spark: {only_s}\nsql: {only_d}")
