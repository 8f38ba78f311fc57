"""Helpers comparing Spark results with DuckDB SQL over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

FEED_TABLES = ("company_lines", "review_feed", "policy_feed")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def same_rows(expected, got, ordered: bool = False) -> tuple[bool, str]:
    e, g = rows_of(expected), rows_of(got)
    if not ordered:
        e, g = sorted(map(repr, e)), sorted(map(repr, g))
    else:
        e, g = list(map(repr, e)), list(map(repr, g))
    if e == g:
        return True, ""
    se, sg = set(e), set(g)
    return False, f"{len(e)} expected vs {len(g)} got; only expected {sorted(se - sg)[:3]}; only got {sorted(sg - se)[:3]}"
