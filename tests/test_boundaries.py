"""Boundary rules: the minimum lookback, money withheld on the all-market row, quote fan-out in the digest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farewise.config import FareConfig
from farewise.operators import rides
from farewise.plans import daily, per_ride, shocks
from farewise.plans.context import FareData


def test_lookback_shorter_than_thirty_days_is_rejected():
    with pytest.raises(ValueError):
        FareConfig(alert_lookback_days=29)
    with pytest.raises(ValueError):
        FareConfig(summary_lookback_days=10)
    assert FareConfig(alert_lookback_days=30, summary_lookback_days=58).alert_lookback_days == 30


def test_all_market_rollup_row_adds_counts_but_withholds_money(spark, sf001):
    rows = shocks.shock_quantum_rollup(spark, sf001).collect()
    markets = [r for r in rows if r.country is not None]
    total = [r for r in rows if r.country is None]
    assert len(total) == 1 and len(markets) >= 2
    t = total[0]
    assert t.completed_rides == sum(r.completed_rides for r in markets)
    assert t.shock_rides == sum(r.shock_rides for r in markets)
    assert (t.total_excess_fare, t.avg_overcharge, t.p90_overcharge) == (None, None, None)
    assert all(r.total_excess_fare is not None for r in markets)
    # The all-market row sorts last.
    assert rows[-1].country is None


def test_digest_counts_a_ride_once_per_matching_quote(spark, sf001):
    data = FareData(spark, sf001)
    day = data.report_date()
    start = day - dt.timedelta(days=28)
    digest_rides = daily.daily_digest(spark, sf001, day).agg(F.sum("ride_count")).first()[0]
    keys = rides.market_rides(data.tables, start, day, data.cfg)
    spine = rides.ride_spine(data.tables, start, day, data.cfg).select("rideid")
    quote_rows = rides.matching_quotes(keys, data.tables.quotes).join(spine, "rideid").count()
    scored = per_ride.scored_rides(spark, sf001, start, day).count()
    assert digest_rides == quote_rows
    assert digest_rides > scored
