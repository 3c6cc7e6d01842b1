"""Streaming forms against their batch forms, with out-of-order arrivals, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from farewise.operators import offers, spillover
from farewise.plans import daily as daily_plans
from farewise.plans.context import FareData
from farewise.sources.schemas import RIDE_DETAILS, RIDE_EVENTS
from farewise.streaming import balances
from farewise.streaming import daily as stream_daily
from farewise.streaming import offers as stream_offers
from farewise.streaming.changelog import compact_changelog, run_to_completion


def _rows(df):
    return Counter(map(tuple, df.collect()))


def t(h: int, m: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1, h, m)


def ts(d: int, h: int) -> dt.datetime:
    return dt.datetime(2026, 6, d, h)


def _details(spark, rows):
    """Made-up rides: (rideid, passengerid, area_code, created, createddate, outstandingbalance)."""
    full = []
    for rid, pid, area, created, day, bal in rows:
        rec = {f.name: None for f in RIDE_DETAILS.fields}
        rec.update(rideid=rid, passengerid=pid, area_code=area, created=created, createddate=day, outstandingbalance=bal)
        full.append(tuple(rec[f.name] for f in RIDE_DETAILS.fields))
    return spark.createDataFrame(full, RIDE_DETAILS)


def test_passenger_balance_stream_handles_out_of_order_rides(spark, sf001):
    data = FareData(spark, sf001)
    day = dt.date(2026, 6, 1)
    # Made-up rides of two passengers in a market area; p1 has three rides in one hour.
    first = [
        ("r03", "p1", "RUH", t(10, 40), day, D("0.50")),
        ("r05", "p1", "RUH", t(12, 0), day, None),
        ("r10", "p2", "RUH", t(9, 0), day, D("1.00")),
    ]
    second = [
        ("r01", "p1", "RUH", t(10, 5), day, D("0.20")),
        ("r02", "p1", "RUH", t(10, 20), day, D("0.00")),
        ("r00", "p1", "RUH", None, day, D("2.00")),
        ("r04", "p1", "RUH", t(10, 40), day, D("0.30")),
        ("r11", None, "RUH", t(9, 30), day, D("0.10")),
        ("r12", "p2", "XXX", t(9, 45), day, D("0.10")),
        ("r13", "p2", "RUH", t(11, 0), dt.date(2026, 6, 2), D("0.10")),
    ]
    root = tempfile.mkdtemp(prefix="stream-balance-")
    src, out, ckpt, snap = (os.path.join(root, n) for n in ("src", "out", "ckpt", "snap"))
    for i, batch in enumerate((first, second, first)):
        _details(spark, batch).write.mode("append").parquet(src)
        run_to_completion(balances.passenger_balance_stream(data, src, out, ckpt, day, day, 1))
        if i == 0:
            assert compact_changelog(spark, out, ["rideid"], snap) is not None
    got = balances.passenger_balance_table(spark, out)
    assert _rows(balances.passenger_balance_table(spark, out, snap)) == _rows(got)

    everything = _details(spark, first + second).join(
        data.tables.areas.filter(F.col("country_code").isin("SA", "JO")).select("area_code"), "area_code"
    ).filter(F.col("createddate") == day)
    want = spillover.previous_balance(everything.withColumn("country", F.lit("SA")))
    assert _rows(got) == _rows(want)
    chain = {r.rideid: r.prev_rideid for r in got.collect()}
    assert chain == {
        "r00": None, "r01": "r00", "r02": "r01", "r03": "r02", "r04": "r03", "r05": "r04",
        "r10": None, "r11": None,
    }


def test_first_offer_stream_ignores_order_and_repeats(spark, sf001):
    data = FareData(spark, sf001)
    # Made-up offer events: a repeat, an invalid pin, a tie on time, and one after the grace days.
    rows = [
        ("a", "ride_offered", ts(2, 9), 24.7, 46.6),
        ("a", "ride_offered", ts(2, 8), 0.0, 0.0),
        ("a", "ride_offered", ts(2, 8), 24.8, 46.7),
        ("a", "ride_offered", ts(2, 8), 24.8, 46.7),
        ("b", "ride_offered", ts(3, 10), 24.9, 46.1),
        ("b", "ride_offered", ts(3, 10), 24.5, 46.9),
        ("b", "Ride_Offered", ts(3, 1), 24.1, 46.1),
        ("c", "ride_offered", ts(9, 1), 24.1, 46.1),
        ("c", "ride_offered", ts(2, 23), 95.0, 46.1),
    ]
    events = spark.createDataFrame(rows, RIDE_EVENTS)
    root = tempfile.mkdtemp(prefix="stream-offer-")
    src, out, ckpt, snap = (os.path.join(root, n) for n in ("src", "out", "ckpt", "snap"))
    start, end = dt.date(2026, 6, 1), dt.date(2026, 6, 5)
    for part in (events.filter(F.col("id") != "a"), events.filter(F.col("id") == "a"), events):
        part.write.mode("append").parquet(src)
        run_to_completion(stream_offers.first_offer_stream(spark, src, out, ckpt, start, end, data.cfg, 1))
        compact_changelog(spark, out, ["id"], snap)
    got = stream_offers.first_offer_table(spark, out, snap)
    assert _rows(stream_offers.first_offer_table(spark, out)) == _rows(got)
    want = offers.first_offer(offers.offer_events(events, start, end, data.cfg))
    assert _rows(got) == _rows(want)
    assert {r.id: (r.location_lat, r.location_lng) for r in got.collect()} == {"a": (24.8, 46.7), "b": (24.5, 46.9)}


def test_daily_series_stream_equals_batch_series(spark, sf001):
    data = FareData(spark, sf001)
    start, end = dt.date(2026, 6, 1), dt.date(2026, 6, 20)
    root = tempfile.mkdtemp(prefix="stream-daily-")
    split = F.lit(dt.datetime(2026, 6, 12)).cast("timestamp_ntz")
    newer = F.coalesce(F.col("receipttime") >= split, F.lit(False))
    receipts = data.tables.receipts
    # Newer receipts arrive first, then the older ones, so past days are restated.
    for grain, batch in (("country", daily_plans.daily_country_kpis), ("city", daily_plans.daily_city_kpis)):
        src, out, ckpt, ctx = (os.path.join(root, grain, n) for n in ("src", "out", "ckpt", "ctx"))
        for part in (receipts.filter(newer), receipts.filter(~newer)):
            part.repartition(2).write.mode("append").parquet(src)
            run_to_completion(stream_daily.daily_kpi_stream(data, src, out, ckpt, ctx, start, end, 1, grain=grain))
        got = stream_daily.daily_kpi_table(spark, out, grain)
        want = batch(spark, sf001, start, end)
        assert got.columns == want.columns
        assert _rows(got) == _rows(want)
        keys = ["createddate", "country"] + (["city_bucket"] if grain == "city" else [])
        assert got.count() == got.select(*keys).distinct().count()
