"""Rides left out of the reports, headlines before late receipts, and passengers who don't come back."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.operators.spillover import next_ride
from farewise.plans import churn, coverage, per_ride, spillover
from farewise.plans.context import FareData
from oracle import assert_matches

CASES = [
    (coverage.excluded_rides, coverage.EXCLUDED_RIDES_SQL),
    (churn.churn_after_shock, churn.CHURN_AFTER_SHOCK_SQL),
    (spillover.headline_restatement, spillover.HEADLINE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_equal_to_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_reasons_add_up_to_all_boarded_rides(spark, sf001):
    found = coverage.excluded_rides(spark, sf001, "2026-06-01", "2026-06-20").collect()
    boarded = FareData(spark, sf001).tables.details.where("boarded is not null and createddate between '2026-06-01' and '2026-06-20'").count()
    assert sum(r.rides for r in found) == boarded
    assert sum(r.rides for r in found if r.reason == "scored") == per_ride.scored_rides(spark, sf001, "2026-06-01", "2026-06-20").count()


def test_receipts_after_the_daily_run_count_in_the_final_headline_only(spark, sf001):
    data = FareData(spark, sf001)
    day = dt.date(2026, 6, 10)
    run = F.lit(dt.datetime(2026, 6, 11, 6)).cast("timestamp_ntz")
    receipts = data.tables.receipts.join(data.tables.details.select("rideid", "area_code"), "rideid", "left")
    # One market is first seen at the very time of the run, in the other some receipts have no time.
    late = F.when(F.col("area_code").isin("AMM", "IRB", "ZRQ"), run).when(F.col("rideid").substr(-1, 1) < "8", None).otherwise(run - F.expr("interval 1 second"))
    tables = dataclasses.replace(data.tables, receipts=receipts.withColumn("receipttime", late).drop("area_code"))
    found = {r.country: r for r in spillover.headline_restatement(spark, FareData(spark, "late", tables=tables), day, day).collect()}
    final = {r.country: r for r in spillover.net_shock_headline(spark, sf001, day).collect()}
    assert {c: (r.completed_rides_final, r.pct_shock_net_final, r.excess_fare_net_final) for c, r in found.items()} == {
        c: (r.completed_rides, r.pct_shock_net, r.excess_fare_net) for c, r in final.items()
    }
    assert 0 < found["SA"].completed_rides_published < found["SA"].completed_rides_final
    jo = found["JO"]
    assert (jo.completed_rides_published, jo.pct_shock_net_published, jo.delta_pp, jo.excess_fare_net_published) == (0, None, None, D("0.00"))


def test_next_rides_of_a_busy_passenger(spark):
    at = dt.datetime(2026, 6, 1, 10)
    rows = [(f"r{i:04d}", "busy", at + dt.timedelta(seconds=i // 3 * 20)) for i in range(900)] + [("a", "once", at), ("b", "same", at), ("c", "same", at)]
    rides = spark.createDataFrame(rows, "rideid string, passengerid string, created timestamp_ntz")
    found = {r.rideid: r.next and r.next.created for r in next_ride(rides).collect()}
    ordered = sorted(rows[:900], key=lambda r: (r[2], r[0]))
    assert {r[0]: found[r[0]] for r in ordered} == {r[0]: n[2] if n else None for r, n in zip(ordered, [*ordered[1:], None])}
    assert found["a"] is None and found["b"] == at and found["c"] is None
    # Only some rides may be the next one.
    wanted = {r.rideid: r.next and r.next.rideid for r in next_ride(rides, F.col("rideid").endswith("7")).collect()}
    ids = [r[0] for r in ordered]
    assert {i: wanted[i] for i in ids} == {i: next((j for j in ids[n + 1 :] if j.endswith("7")), None) for n, i in enumerate(ids)}


def test_rides_whose_outcome_is_open_are_left_out(spark, sf001):
    data = FareData(spark, sf001)
    latest = data.tables.details.agg(F.max("created")).first()[0]
    for days in (5, 30):
        rides = sum(r.rides for r in churn.churn_after_shock(spark, data, days=days).collect())
        closed = data.scored(*data.window()).where(F.col("passengerid").isNotNull() & (F.col("created") <= F.lit(latest - dt.timedelta(days=days)).cast("timestamp_ntz")))
        assert rides == closed.count()
