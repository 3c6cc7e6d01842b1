"""Rate breaks and wider time bands against SQL, and on a series built here."""

from __future__ import annotations

import datetime as dt

import pytest

from farewise.plans import whatif
from oracle import assert_matches


@pytest.mark.parametrize("func,sql", [(whatif.find_rate_breaks, whatif.FIND_RATE_BREAKS_SQL), (whatif.widen_band_a, whatif.WIDEN_BAND_A_SQL)], ids=["breaks", "bands"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_equal_to_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_a_release_moves_all_cities_at_once(spark, sf001, monkeypatch):
    """Made-up days: two cities shift on the 15th or 16th, one the other way, one not at all."""
    rows = []
    for city, day, before, after in (("RUH", 15, 10, 30), ("JED", 16, 10, 40), ("MAD", 15, 40, 10), ("DMM", 99, 20, 20)):
        for d in range(1, 31):
            flagged = before if d < day else after
            rows.append((dt.date(2026, 6, d), "SA", city, 100, *[flagged if f == "rounding" else 0 for f in whatif.FLAGS[1:]]))
    columns = ", ".join(f"{f}_rides long" for f in whatif.FLAGS[1:])
    daily = spark.createDataFrame(rows, f"createddate date, country string, city_bucket string, ride_count long, {columns}")
    monkeypatch.setattr(whatif, "daily_city_kpis", lambda *args: daily)
    found = {r.city_bucket: (r.kpi, r.break_date.day, float(r.pct_before), float(r.pct_after), r.cities_alike) for r in whatif.find_rate_breaks(spark, sf001).collect()}
    assert found == {
        "RUH": ("rounding", 15, 10.0, 30.0, 1), "JED": ("rounding", 16, 10.0, 40.0, 1), "MAD": ("rounding", 15, 40.0, 10.0, 0), "DMM": ("rounding", 8, 20.0, 20.0, 0),
    }


def test_more_rides_move_into_a_wider_band(spark, sf001):
    found = whatif.widen_band_a(spark, sf001, percents=(50, 10, 10, 200)).orderBy("country", "percent").collect()
    for a, b in zip(found, found[1:]):
        assert a.country != b.country or (a.percent < b.percent and a.moved_rides <= b.moved_rides)
    assert len(found) == 3 * len({r.country for r in found})
