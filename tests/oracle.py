"""Compare a Spark result with DuckDB's result of a reference SQL statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RIDE_TABLES = (
    "ride_details", "ride_upfront", "ride_receipts", "price_checks", "service_areas", "ride_events", "ride_payments",
    "payment_transactions",
)


def duck_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RIDE_TABLES:
        path = os.path.join(location, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, location: str, sql: str) -> int:
    """Same columns in the same order and the same multiset of rows; returns the row count."""
    cols, expected = duck_rows(location, sql)
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n duck  {cols}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ; only in spark: {extra}\n only in duckdb: {missing}")
    return sum(want.values())


def at_day(sql: str, day: str) -> str:
    """The reference SQL with its report date fixed to ``day`` instead of the last date in the data."""
    marker = "max(createddate) AS report_d"
    assert marker in sql
    return sql.replace(marker, f"DATE '{day}' AS report_d")
