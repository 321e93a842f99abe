"""Run a DuckDB statement over the raw Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from cohortlake.sources.schemas import RAW_TABLES


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str, int)):
        return v
    return v


def as_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, sql: str, source_dir: str, places: int = 6) -> None:
    cols, expected = duck_rows(sql, source_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = as_multiset([tuple(r) for r in df.collect()], places)
    want = as_multiset(expected, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
