"""Assembled reports agree with the standalone history queries they are built from."""

from __future__ import annotations

from decimal import ROUND_HALF_UP
from decimal import Decimal as D

from pyspark.sql import functions as F

from farewise.plans import monitoring as M
from farewise.plans import reports as R

DAY = "2026-06-06"


def test_channel_summary_shape_and_country_rows(spark, sf001):
    summary = R.daily_channel_summary(spark, sf001, DAY)
    assert len(summary.columns) == 79
    rows = summary.collect()
    assert {r.grain for r in rows} == {"country", "city"}
    sigma = {(r.country, r.kpi): r for r in M.sigma_exception(spark, sf001, DAY).collect()}
    shift = {(r.country, r.kpi): r for r in M.major_shift(spark, sf001, DAY).collect()}
    for r in rows:
        if r.grain != "country":
            assert r.cum_trend_t1 is None and r.res_trend_t2 is None
            continue
        s = sigma[(r.country, "pct_rounding")]
        assert (r.pct_rounding, r.avg28_pct_rounding, r.sd28_pct_rounding, r.exception_28d_2sd_rounding) == (
            s.value, s.avg28, s.sd28, s.exception)
        m = shift[(r.country, "pct_increase_pricing")]
        assert (r.avg7_pct, r.major_shift_vs_7d_avg) == (m.avg7, m.major_shift)


def test_city_ride_counts_add_up(spark, sf001):
    rows = R.daily_channel_summary(spark, sf001, DAY).collect()
    for country in {r.country for r in rows}:
        total = [r.ride_count for r in rows if r.country == country and r.grain == "country"]
        cities = sum(r.ride_count for r in rows if r.country == country and r.grain == "city")
        assert total == [cities]


def one_place(x: D) -> D:
    return x.quantize(D("0.1"), rounding=ROUND_HALF_UP)


def test_kpi_grid_total_is_market_row(spark, sf001):
    grid = {(r.country, r.kpi, r.measure): r for r in R.kpi_grid(spark, sf001, DAY).collect()}
    deltas = M.period_deltas(spark, sf001, DAY).collect()
    assert deltas
    for d in deltas:
        row = grid[(d.country, d.kpi, "%inc")]
        assert row.Total == one_place(d.value)
        if d.dod is not None:
            assert grid[(d.country, d.kpi, "DoD")].Total == one_place(d.dod)
    # A city of the other market is blank, a city of this market without rides is 0.0; a change may have nothing to compare with.
    for (country, _, measure), row in grid.items():
        if country == "SA":
            assert row.AMM is None and (measure != "%inc" or row.RUH is not None)
        else:
            assert row.RUH is None and (measure != "%inc" or row.AMM is not None)


def test_watchlist_and_shift_list(spark, sf001):
    roll = R.watchlist_rollup(spark, sf001, DAY)
    assert roll.count() > 0
    assert roll.filter(~F.col("area_code").isin("RUH", "JED", "MAD", "DMM", "MEC", "AMM", "IRB", "ZRQ")).count() == 0
    shifts = R.major_shift_list(spark, sf001, DAY).collect()
    wide = {r.area_code: r for r in roll.collect()}
    for s in shifts:
        assert s.value > s.avg7
        assert getattr(wide[s.area_code], f"major_shift_{s.kpi[4:]}") is True
    assert D("0") <= min((r.pct_rounding for r in wide.values()), default=D("0"))
