"""History comparisons against reference SQL, and the window rules on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.operators.history import long_series, with_history
from farewise.plans import monitoring as M

from oracle import assert_matches, at_day

CASES = [
    (M.period_deltas, M.PERIOD_DELTAS_SQL),
    (M.major_shift, M.MAJOR_SHIFT_SQL),
    (M.sigma_exception, M.SIGMA_EXCEPTION_SQL),
    (M.trend_strip, M.TREND_STRIP_SQL),
    (M.spillover_watch, M.SPILLOVER_WATCH_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("day", [None, "2026-06-06"])
def test_matches_reference_sql(spark, sf001, day, func, sql):
    q = sql if day is None else at_day(sql, day)
    assert assert_matches(func(spark, sf001, day), sf001, q) > 0


def test_odd_tables(spark, odd_dir):
    assert_matches(M.sigma_exception(spark, odd_dir), odd_dir, M.SIGMA_EXCEPTION_SQL)


def _series(spark, values):
    base = dt.date(2026, 6, 1)
    rows = [("SA", base + dt.timedelta(days=i), D(v) if v is not None else None) for i, v in values]
    return spark.createDataFrame(rows, "country string, createddate date, pct_x decimal(12,2)")


def test_sigma_example(spark):
    # History 10, 12, 14 gives a threshold of 16: 16.00 is no exception, 16.01 is.
    for today, expected in [("16.00", False), ("16.01", True)]:
        s = _series(spark, [(0, "10"), (1, "12"), (2, "14"), (3, today)])
        h = with_history(long_series(s, ["country"], ["pct_x"]), ["country"]).filter(F.col("createddate") == dt.date(2026, 6, 4))
        row = h.first()
        assert row.threshold == D("16.0000") and row.exception is expected


def test_missing_day_is_null_not_older_day(spark):
    s = _series(spark, [(0, "5"), (2, "7")])
    row = with_history(long_series(s, ["country"], ["pct_x"]), ["country"]).filter(F.col("createddate") == dt.date(2026, 6, 3)).first()
    assert row.dod is None and row.v2 == D("5.00") and row.avg7 == D("5.00") and row.sd28 is None
    assert row.major_shift is True and row.exception is False
