"""Stored ride facts: their rules, the reports that add them up, and reruns."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farewise.plans import daily, monitoring, reports, ride_facts
from farewise.plans.context import FareData
from oracle import assert_matches

RAW = ("ride_details", "ride_receipts", "ride_upfront", "price_checks", "ride_events", "service_areas")


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equal_to_sql(spark, folder, request, tmp_path):
    place = request.getfixturevalue(folder)
    assert assert_matches(ride_facts.ride_facts(spark, place, output=f"{tmp_path}/facts"), place, ride_facts.RIDE_FACTS_SQL) > 100


def test_daily_reports_add_up_the_stored_rows(spark, sf001, tmp_path):
    """Also for a part of the stored dates, where a report sees fewer previous rides and offers."""
    fresh, stored = FareData(spark, sf001), FareData(spark, sf001)
    ride_facts.ride_facts(spark, stored, output=f"{tmp_path}/facts")
    for report in (
        lambda d: daily.daily_country_kpis(spark, d),
        lambda d: daily.daily_city_kpis(spark, d),
        lambda d: daily.daily_country_kpis(spark, d, "2026-06-10", "2026-07-20"),
        lambda d: monitoring.sigma_exception(spark, d, "2026-07-15"),
        lambda d: reports.daily_channel_summary(spark, d, "2026-07-15"),
    ):
        found = report(stored)
        assert _rows(found) == _rows(report(fresh))
        assert found.inputFiles() and not any(name in f for f in found.inputFiles() for name in RAW)


def test_a_rerun_replaces_its_own_dates_only(spark, sf001, tmp_path):
    path = f"{tmp_path}/facts"
    data = FareData(spark, sf001)
    days = [dt.date(2026, 6, d) for d in range(1, 5)]
    schema = ride_facts.ride_facts(spark, data, days[0], days[3], output=path).schema
    before = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("createddate").count().collect()}
    assert sorted(before) == days
    # The rides of the second day are gone, and half of those of the third.
    left = data.tables.details.where((F.col("createddate") != days[1]) & ~((F.col("createddate") == days[2]) & (F.xxhash64("rideid") % 2 == 0)))
    again = FareData(spark, "fewer rides", tables=dataclasses.replace(data.tables, details=left))
    ride_facts.ride_facts(spark, again, days[1], days[2], output=path)
    after = {r[0]: r[1] for r in spark.read.schema(schema).parquet(path).groupBy("createddate").count().collect()}
    assert after.pop(days[2]) < before[days[2]] and after == {days[0]: before[days[0]], days[3]: before[days[3]]}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_each_report_date_has_its_own_history(spark, folder, request):
    data = FareData(spark, request.getfixturevalue(folder))
    first, last = dt.date(2026, 7, 8), dt.date(2026, 7, 20)
    series = ride_facts.series_by_report_date(data, first, last).persist()
    for day in (first, dt.date(2026, 7, 14), last):
        want = daily.country_and_city_series(data, day - dt.timedelta(days=28), day)
        assert _rows(series.where(F.col("report_date") == day).select(*want.columns)) == _rows(want)
    # One series for all dates would be wrong: what a report sees of a day changes with the report date.
    seen = series.where("grain = 'country'").groupBy("createddate", "country").agg(F.count_distinct("pickup_mismatch_rides", "spillover_recovery_rides").alias("n"))
    assert folder == "odd_dir" or seen.where("n > 1").count() > 0
    series.unpersist()


def test_leads_come_from_the_exceptions_of_their_date(spark, sf001):
    leads = monitoring.investigation_leads(spark, sf001, "2026-07-10", "2026-07-13").collect()
    for day in sorted({r.report_date for r in leads}):
        found = monitoring.exception_digest(spark, sf001, day).collect()
        best = sorted(found, key=lambda r: (r.threshold - r.rate, r.grain, r.country, r.city_bucket or "", r.kpi))[:2]
        own = sorted((r for r in leads if r.report_date == day), key=lambda r: r.lead_rank)
        assert [(r.grain, r.country, r.city_bucket, r.kpi, r.excess) for r in own] == [(r.grain, r.country, r.city_bucket, r.kpi, r.rate - r.threshold) for r in best]
    assert leads
