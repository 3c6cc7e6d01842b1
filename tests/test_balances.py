"""Balances followed to the ride that collects them, and refunds that no run repeats."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.plans import balances
from farewise.plans.context import FareData
from farewise.sources.schemas import RIDE_DETAILS, RIDE_RECEIPTS
from oracle import assert_matches


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_equal_to_sql(spark, request, which):
    location = request.getfixturevalue(which)
    assert assert_matches(balances.trace_unpaid_balances(spark, location), location, balances.TRACE_UNPAID_BALANCES_SQL) > 0
    assert assert_matches(balances.refund_overcharges(spark, location), location, balances.REFUND_OVERCHARGES_SQL) > 0


def test_one_fine_settles_one_balance(spark, sf001):
    """Made-up rides of one passenger, an hour apart: (id, balance left, fine charged or None without a receipt)."""
    rides = [("a", "0.50", "0.00"), ("b", "0.50", None), ("c", "0.51", None), ("d", None, "0.50"), ("e", "0.70", "0.00"), ("f", "0.90", "0.60"), ("g", "1.00", None)]
    at = dt.datetime(2026, 6, 1, 8)

    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    details = [dict(rideid=i, passengerid="p", area_code="RUH", created=at + dt.timedelta(hours=n), createddate=at.date(), outstandingbalance=b and D(b)) for n, (i, b, _) in enumerate(rides)]
    details.append(dict(rideid="x", area_code="RUH", created=at, createddate=at.date(), outstandingbalance=D("3.00")))
    receipts = [dict(rideid=i, cancellationfine=D(f)) for i, _, f in rides if f is not None]
    tables = dataclasses.replace(FareData(spark, sf001).tables, details=table(RIDE_DETAILS, details), receipts=table(RIDE_RECEIPTS, receipts))
    found = {r.rideid: (r.status, r.collected_by, r.hours_open) for r in balances.trace_unpaid_balances(spark, FareData(spark, "made-up", tables=tables)).collect()}
    assert found == {
        "a": ("missed", None, 6), "b": ("missed", None, 5), "c": ("collected", "d", 1), "e": ("missed", None, 2),
        "f": ("open", None, 1), "g": ("open", None, 0), "x": ("open", None, 6),
    }


def test_no_ride_is_refunded_twice(spark, sf001, tmp_path, monkeypatch):
    data, ledger = FareData(spark, sf001), f"{tmp_path}/refunds"
    early = data.tables.receipts.where(F.col("rideid").substr(-1, 1) < "8")
    partly = FareData(spark, "early receipts", tables=dataclasses.replace(data.tables, receipts=early))

    def paid(rows):
        return sum(r.rides for r in rows), sum(r.refund_amount for r in rows)

    def stopped(*args):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as patched:
        patched.setattr(balances, "publish", stopped)
        with pytest.raises(RuntimeError):
            balances.refund_overcharges(spark, partly, "2026-06-01", "2026-07-15", ledger)
    runs = [
        balances.refund_overcharges(spark, partly, "2026-06-01", "2026-07-15", ledger, "first").collect(),
        balances.refund_overcharges(spark, data, "2026-06-20", "2026-07-29", ledger).collect(),  # overlaps, and late receipts are there
        balances.refund_overcharges(spark, data, ledger=ledger).collect(),
    ]
    assert balances.refund_overcharges(spark, data, ledger=ledger).collect() == []
    assert all(runs)
    total = paid(balances.refund_overcharges(spark, data).collect())
    assert tuple(map(sum, zip(*map(paid, runs)))) == total
    again = balances.refund_overcharges(spark, data, ledger=ledger, run="first")
    assert _rows(again) == Counter(map(tuple, runs[0]))
