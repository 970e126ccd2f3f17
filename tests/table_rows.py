"""Rows of Spark and DuckDB in comparable form."""

from __future__ import annotations

import datetime
from decimal import Decimal
from pathlib import Path

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return ("v", v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, float_cols: tuple[int, ...] = ()):
    got = rows_of(spark_df.collect())
    want = rows_of(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: {g} != {w}"
