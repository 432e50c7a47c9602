"""Run reference SQL in DuckDB and compare result sets with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(f"{root}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, int) and not isinstance(v, bool):
        return format(decimal.Decimal(v), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, str) and v.startswith("{"):
        return _canon_json(v)
    return v


def _canon_json(text: str):
    """JSON objects compare as objects: key order, white space and number spelling
    do not matter."""
    try:
        obj = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except ValueError:
        return text

    def norm(x):
        if isinstance(x, dict):
            return {k: norm(y) for k, y in x.items()}
        if isinstance(x, list):
            return [norm(y) for y in x]
        if isinstance(x, decimal.Decimal):
            return {"#num": format(x.normalize(), "f") if x != 0 else "0"}
        return x

    return "json:" + json.dumps(norm(obj), sort_keys=True)


def canon_rows(rows) -> list[tuple]:
    out = [tuple(_canon(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return canon_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return canon_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, ordered: bool = False):
    got = [tuple(_canon(x) for x in r) for r in df.collect()]
    want = [tuple(_canon(x) for x in r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want, strict=True)):
        assert a == b, f"row {i}: spark {a} != oracle {b}"
