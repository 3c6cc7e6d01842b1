"""Net shock reports against reference SQL; backfill against day-by-day headlines; rerun safety."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.operators import spillover
from farewise.plans import spillover as S

from oracle import assert_matches, at_day

CASES = [
    (S.net_shock_headline, S.NET_SHOCK_HEADLINE_SQL),
    (S.net_cause_mix, S.NET_CAUSE_MIX_SQL),
    (S.spillover_monitor, S.SPILLOVER_MONITOR_SQL),
    (S.recovery_lag_profile, S.RECOVERY_LAG_PROFILE_SQL),
    (S.spillover_baseline, S.SPILLOVER_BASELINE_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert_matches(func(spark, location), location, sql)


DAY_CASES = [c for c in CASES if c[0] not in (S.recovery_lag_profile, S.spillover_baseline)]


@pytest.mark.parametrize("func,sql", DAY_CASES, ids=[c[0].__name__ for c in DAY_CASES])
@pytest.mark.parametrize("day", ["2026-06-06", "2026-05-20", "2026-05-31"])
def test_matches_reference_sql_on_other_days(spark, sf001, day, func, sql):
    assert assert_matches(func(spark, sf001, day), sf001, at_day(sql, day)) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_backfill_and_latest_runs(spark, request, which):
    location = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="backfill-")
    df = S.backfill_headline(spark, location, output=out)
    assert_matches(df, location, S.BACKFILL_HEADLINE_SQL)
    # A rerun of an overlapping range replaces its dates and leaves no duplicates.
    S.backfill_headline(spark, location, start="2026-07-01", end="2026-07-10", output=out)
    again = spark.read.parquet(out)
    assert again.count() == again.select("report_date", "country").distinct().count()
    assert_matches(again.select(*S.HEADLINE_COLUMNS), location, S.BACKFILL_HEADLINE_SQL)


def test_backfill_equals_daily_headline(spark, sf001):
    out = tempfile.mkdtemp(prefix="backfill-")
    got = S.backfill_headline(spark, sf001, start="2026-06-20", end="2026-06-23", output=out)
    for day in [dt.date(2026, 6, 20), dt.date(2026, 6, 23)]:
        a = sorted(map(tuple, got.filter(F.col("report_date") == day).collect()))
        b = sorted(map(tuple, S.net_shock_headline(spark, sf001, day).collect()))
        assert a == b


def _rides(spark, rows):
    schema = "rideid string, passengerid string, created timestamp_ntz, createddate date, outstandingbalance decimal(12,2)"
    return spark.createDataFrame(rows, schema)


def test_previous_ride_orders_by_time_then_id(spark):
    t = dt.datetime
    rows = [
        ("r3", "p1", t(2026, 5, 1, 10, 0), dt.date(2026, 5, 1), D("0.50")),
        ("r1", "p1", t(2026, 5, 1, 9, 59), dt.date(2026, 5, 1), D("0.20")),
        ("r2", "p1", t(2026, 5, 1, 10, 0), dt.date(2026, 5, 1), None),
        ("r4", "p1", t(2026, 5, 3, 8, 0), dt.date(2026, 5, 3), D("1.00")),
        ("r5", None, t(2026, 5, 3, 8, 0), dt.date(2026, 5, 3), D("1.00")),
        ("r6", "p1", None, dt.date(2026, 5, 1), D("0.07")),
    ]
    got = {r.rideid: (r.prev_rideid, r.prev_outs) for r in spillover.previous_balance(_rides(spark, rows)).collect()}
    assert got == {
        "r6": (None, D("0.00")),
        "r1": ("r6", D("0.07")),
        "r2": ("r1", D("0.20")),
        "r3": ("r2", D("0.00")),
        "r4": ("r3", D("0.50")),
        "r5": (None, D("0.00")),
    }


def test_previous_ride_matches_plain_lag_on_hot_passenger(spark):
    # One passenger with many rides spread over many hour buckets, plus others.
    import random

    rnd = random.Random(7)
    base = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(3000):
        p = "hot" if i % 3 else f"p{i % 17}"
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        rows.append((f"r{i:05d}", p, ts, (ts + dt.timedelta(hours=3)).date(), D(rnd.randrange(0, 300)) / 100))
    df = _rides(spark, rows)
    from pyspark.sql import Window

    w = Window.partitionBy("passengerid").orderBy("created", "rideid")
    plain = {r.rideid: r.p for r in df.select("rideid", F.lag("rideid").over(w).alias("p")).collect()}
    split = {r.rideid: r.prev_rideid for r in spillover.previous_balance(df).collect()}
    assert plain == split


@pytest.mark.parametrize(
    "prev,fine,expected",
    [(None, "0.50", False), ("0.50", "0.48", True), ("0.50", "0.52", True), ("0.50", "0.53", False), ("0.02", None, True)],
)
def test_recovery_rule(spark, prev, fine, expected):
    df = spark.createDataFrame([(prev and D(prev), fine and D(fine))], "p decimal(12,2), f decimal(12,2)")
    assert df.select(spillover.is_recovery(F.col("p"), F.col("f")).alias("x")).first().x is expected


def test_spillover_baseline_is_the_sum_of_daily_headlines(spark, sf001):
    base = S.spillover_baseline(spark, sf001, "2026-06-30", days=5)
    out = tempfile.mkdtemp(prefix="backfill-")
    daily = S.backfill_headline(spark, sf001, start="2026-06-26", end="2026-06-30", output=out)
    sums = daily.groupBy("country").agg(
        F.sum("completed_rides").alias("c"), F.sum("shocks_gross").alias("g"),
        F.sum("spillover_excluded").alias("x"), F.sum("shocks_net").alias("n"),
    )
    want = {r.country: (r.c, r.g, r.x, r.n) for r in sums.collect()}
    got = {r.country: (r.completed_rides, r.shocks_gross, r.shocks_counted_twice, r.shocks_net) for r in base.collect()}
    assert got == want and all(v[2] > 0 for v in got.values())
